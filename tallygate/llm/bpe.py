"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved by a minimal perfect hash. The rest are
merged using a heap over a linked list of their bytes, which is O(n log n) in the pre-token length.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallygate.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from tallygate.llm.batches import sanitize_text, apply_arrow_udf
from tallygate.llm.perfect_hash import PerfectHash
from tallygate.llm.pretokens import split_pretokens
from tallygate.llm.rows import with_struct_fields

MAX_VOCABULARY_BYTES = 64 * 2**20

_SLICE_BYTES = 2 * 2**20
_ID_BYTES = 4
# Each worker caches merged pre-tokens in two generations. The entry limit applies per generation.
_CACHE_MAX_ENTRIES = 2**18
_CACHE_MAX_PRETOKEN_BYTES = 32


class Vocabulary:
    """A ranked BPE vocabulary. A token's rank is its id, and lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for each byte")
        if (
            sum(map(len, ranks)) + _ID_BYTES * max(ranks.values())
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError("the vocabulary is too large to send to every worker")
        self._ranks = dict(ranks)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.fromiter(ranks.values(), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Workers don't need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids, looking up each distinct pre-token once per batch."""
        pretokens = split_pretokens(texts)
        dict_array = pretokens.strings().dictionary_encode()
        vocab_indices = self._whole_tokens.find(dict_array.dictionary)
        encodings = binary_array(
            self._ids[vocab_indices], np.arange(len(vocab_indices) + 1)
        )

        misses = dict_array.dictionary.filter(vocab_indices < 0).to_numpy(
            zero_copy_only=False
        )
        merged = [
            self._recent.get(pretoken) or self._recall(pretoken) for pretoken in misses
        ]
        encodings = pc.replace_with_mask(
            encodings, vocab_indices < 0, pa.array(merged, pa.binary())
        )
        ids, offsets = to_byte_buffer(encodings.take(dict_array.indices))
        return list_array(ids.view(np.int32), offsets[pretokens.offsets] // _ID_BYTES)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        list_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False, writable=True)
        is_valid[np.searchsorted(list_offsets, unknown_indices, "right") - 1] = False
        data, byte_offsets = to_byte_buffer(tokens)
        return pc.if_else(
            is_valid, binary_array(data, byte_offsets[list_offsets]), None
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids.

        Each segment is identified by its start offset, and `ends` links it to the next. A heap
        entry is stale once either segment has changed, which is detected by its end offset.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[previous[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, previous[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(pretoken[start:end])
            for start, end in enumerate(ends[:size])
            if end
        ]

    def _recall(self, pretoken: bytes) -> bytes:
        ids = self._older.get(pretoken) or array("i", self.merge(pretoken)).tobytes()
        if len(self._recent) >= _CACHE_MAX_ENTRIES:
            self._recent, self._older = {}, self._recent
        if len(pretoken) <= _CACHE_MAX_PRETOKEN_BYTES:
            self._recent[pretoken] = ids
        return ids


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each full text into an `ids` column, without special tokens or a shuffle.

    Null and empty texts produce no ids. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    ids = _apply_with_vocabulary(
        docs, vocabulary, Vocabulary.encode, sanitize_text(text_column), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a binary `decoded` column. A null list or any unknown id gives null."""
    decoded = _apply_with_vocabulary(
        df, vocabulary, Vocabulary.decode, col(ids_column), "binary"
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run `encode` followed by `decode` in a single Python UDF."""
    return_type = "struct<ids: array<int>, decoded: binary>"
    return with_struct_fields(
        docs,
        _apply_with_vocabulary(
            docs, vocabulary, _round_trip_batch, sanitize_text(text_column), return_type
        ),
    )


def _round_trip_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = vocabulary.encode(texts)
    return struct_array(ids=ids, decoded=vocabulary.decode(ids))


def _apply_with_vocabulary(
    df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Vocabulary, pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return apply_arrow_udf(
        lambda batch: func(broadcast_vocab.value, batch),
        column,
        return_type,
        _SLICE_BYTES,
    )
