"""Detect benchmark contamination in documents, including paraphrased items.

Document and benchmark passages are projected into a shared latent semantic space. For each pair
with high cosine similarity, the surrounding window of words is compared with the full item and its
answer by longest common subsequence (LCS). Cosine similarity can miss an item, so an exact-match
search for verbatim copies runs as well.
"""

import functools
import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tallygate.llm import latent
from tallygate.llm.arrays import roll_left
from tallygate.llm.batches import sanitize_text, apply_arrow_udf
from tallygate.llm.latent import PASSAGE_WORDS, LatentSpace, Passages, term_slots
from tallygate.llm.phrases import PhraseMatcher
from tallygate.llm.rows import unique_column_name
from tallygate.llm.words import Words, split_terms
from tallygate.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: int, similarity: double, has_answer: boolean>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int32(),
        "similarity": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_COSINE_BATCH_SIZE = 2**19
_CANDIDATE_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class MatchOptions:
    """Thresholds and settings for leak detection.

    The similarity of an item to a text window is the fraction of its words in their longest common
    subsequence, capped at the fraction of its IDF weight found in the window so that common words
    alone cannot cause a match. An item has leaked if its similarity reaches `verbatim`, or if its
    question and answer each reach `paraphrase`. If no answer is provided, the item's last
    `answer_words` words are used. By default, the latent space `rank` scales with benchmark size.

    Items shorter than `min_words`, which are common in scripts without spaces, require an exact
    match. Such an item is skipped, with a warning, only if it is also shorter than `min_bytes` and
    its words are expected to co-occur in the corpus by chance. The benchmark is broadcast in blocks
    of about `block_bytes`; the block size does not affect the result.
    """

    rank: int | None = None
    min_cosine: float = 0.5
    verbatim: float = 0.75
    paraphrase: float = 0.5
    answer_words: int = 5
    min_words: int = 8
    block_bytes: int = 4 * 2**20
    min_bytes: int = 15

    def __post_init__(self) -> None:
        if not 0 < self.answer_words < self.min_words:
            raise ValueError(
                "the shortest item must have words for both a question and an answer"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions = MatchOptions(),
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Add a `leaks` column of the `benchmark` items (`item_id`, `text`) found in each full text.

    Each leak has an `item_id`, an approximate word offset `start`, `similarity` and `has_answer`.
    Leaks are sorted by id. Matching ignores case and ASCII punctuation. A null or empty text, or an
    empty benchmark, produces no leaks. Items are deduplicated, null items never match, and null ids
    are reported as null. Documents are never shuffled.
    """
    return _with_leaks(docs, "leaks", benchmark, options, text_column, answer_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions = MatchOptions(),
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    leaks_column = unique_column_name(docs, "leaks")
    annotated_docs = _with_leaks(
        docs, leaks_column, benchmark, options, text_column, answer_column
    )
    return annotated_docs.filter(size(leaks_column) == 0).drop(leaks_column)


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length, packing each DP table row into one integer.

    See Crochemore et al., "A fast and practical bit-vector algorithm for the LCS problem" (2001).
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = 2 ** len(first) - 1
    for matches in filter(None, map(match_masks.get, second)):
        row = (row + (row & matches) | row & ~matches) & full_mask
    return len(first) - row.bit_count()


def _with_leaks(
    docs: DataFrame,
    leaks_column: str,
    benchmark: DataFrame,
    options: MatchOptions,
    text_column: str,
    answer_column: str | None,
) -> DataFrame:
    answer = sanitize_text(answer_column or lit(""))
    items = benchmark.select(col("item_id").cast("long"), sanitize_text("text"), answer)
    items = materialize(items.toDF("item_id", "text", "answer").distinct())
    text = sanitize_text(text_column)
    space = latent.fit(
        docs.select(text.alias("text")), items.select("text"), options.rank
    )

    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / options.block_bytes)
    docs = docs.withColumn(leaks_column, array().cast(_LEAKS_SCHEMA))
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("text"), lit(num_blocks)) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_items, space, options)
        )
        block_leaks = apply_arrow_udf(
            functools.partial(_search_index, index=index), text, _LEAKS_SCHEMA
        )
        # Materialize between blocks so that a task holds only one block at a time.
        docs = materialize(docs) if block_id else docs
        docs = docs.withColumn(
            leaks_column, sort_array(concat(leaks_column, block_leaks))
        )
    return docs


def _search_index(texts: pa.Array, index: Broadcast) -> pa.Array:
    return index.value.leaks(texts)


def _filter_informative_items(
    items: pa.Table, space: LatentSpace, options: MatchOptions
) -> pa.Table:
    """Keep the items that are long or rare enough for a match to indicate a leak."""
    words = split_terms(items["text"].combine_chunks())
    byte_lengths = np.diff(words.joined()[1][words.offsets]) - 1
    idf_sums = np.bincount(
        words.owners, space.idf[term_slots(words.fingerprints())], len(items)
    )
    # Words whose total IDF exceeds an unseen word's are expected to co-occur in under one passage.
    is_rare = idf_sums > space.idf.max()
    is_informative = (
        (words.counts >= options.min_words)
        | (byte_lengths >= options.min_bytes)
        | is_rare
    )
    if (
        skipped := items["item_id"]
        .filter(~is_informative & (words.counts > 0))
        .to_pylist()
    ):
        warnings.warn(
            f"benchmark items too short and common to prove a leak: {skipped}"
        )
    return items.filter(is_informative)


class _BenchmarkIndex:
    """A search index over one block of benchmark items and their normalized passage embeddings."""

    def __init__(self, items: pa.Table, space: LatentSpace, options: MatchOptions):
        items = _filter_informative_items(items, space, options)
        words = split_terms(items["text"].combine_chunks())
        answers = split_terms(items["answer"].combine_chunks())
        fingerprints = words.fingerprints()
        self._space = space
        self._matching = options
        self._ids = items["item_id"].to_pylist()
        self._items = np.split(fingerprints, words.offsets[1:-1])
        answer_fingerprints = np.split(answers.fingerprints(), answers.offsets[1:-1])
        self._questions_and_answers = [
            (item, answer) if len(answer) else np.split(item, [-options.answer_words])
            for item, answer in zip(self._items, answer_fingerprints)
        ]
        self._phrases = PhraseMatcher(words)
        self._holds_answer = (answers.counts == 0).tolist()

        long_item_positions = np.flatnonzero(
            words.counts[words.owners] >= options.min_words
        )
        words = words.only(long_item_positions)
        slots = term_slots(fingerprints[long_item_positions])
        passages = Passages.of(words, slots)
        self._owners = words.owners[passages.starts]
        self._starts = words.places(passages.starts)
        self._directions = _l2_normalize(space.project(passages)).T.copy()
        self._slots = _gather_passage_slots(slots, passages.starts)
        weights = space.idf[self._slots] * (
            np.arange(PASSAGE_WORDS)[:, None] < passages.lengths
        )
        self._shares = weights / weights.sum(axis=0)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best match for each leaked item in each text."""
        words = split_terms(texts)
        fingerprints = words.fingerprints()
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]

        def get_window(text_idx: int, item_idx: int, start: int) -> list[int]:
            text_fingerprints = fingerprints[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            end = start + len(self._items[item_idx]) + PASSAGE_WORDS
            return text_fingerprints[max(0, start - PASSAGE_WORDS) : end].tolist()

        def record_leak(
            text_idx: int,
            item_idx: int,
            start: int,
            similarity: float,
            has_answer: bool,
        ) -> None:
            leak = (self._ids[item_idx], max(0, start), similarity, has_answer)
            best_matches[text_idx][item_idx] = max(
                best_matches[text_idx].get(item_idx, leak), leak, key=lambda x: x[2:]
            )

        for text_idx, item_idx, start in sorted(
            set(self._candidates(words, term_slots(fingerprints)))
        ):
            window = get_window(text_idx, item_idx, start)
            similarity = self._similarity(self._items[item_idx], window)
            has_question, has_answer = (
                self._similarity(part, window) >= self._matching.paraphrase
                for part in self._questions_and_answers[item_idx]
            )
            if similarity >= self._matching.verbatim or has_question and has_answer:
                record_leak(text_idx, item_idx, start, similarity, has_answer)
        for text_idx, item_idx, start in sorted(self._phrases.find(words)):
            _, answer = self._questions_and_answers[item_idx]
            has_answer = self._holds_answer[item_idx] or (
                self._similarity(answer, get_window(text_idx, item_idx, start))
                >= self._matching.paraphrase
            )
            record_leak(text_idx, item_idx, start, 1.0, has_answer)
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_ARROW_TYPE)
        )

    def _candidates(
        self, words: Words, slots: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start word) for each pair of similar passages.

        Pairs whose IDF-weighted overlap is too low for a paraphrase are pruned.
        """
        for starts, item_passages in self._neighbours(words, slots):
            text_slots = _gather_passage_slots(slots, starts)
            item_slots = self._slots.take(item_passages, axis=1)
            is_present = np.zeros(item_slots.shape, bool)
            for row in text_slots:
                is_present |= item_slots == row
            overlap = (is_present * self._shares.take(item_passages, axis=1)).sum(
                axis=0
            )
            is_candidate = overlap >= self._matching.paraphrase / 2
            starts = starts[is_candidate]
            item_passages = item_passages[is_candidate]
            match_starts = words.places(starts) - self._starts[item_passages]
            text_indices = words.owners[starts]
            item_indices = self._owners[item_passages]
            yield from zip(
                text_indices.tolist(), item_indices.tolist(), match_starts.tolist()
            )

    def _neighbours(
        self, words: Words, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text passage starts, item passage indices) with high cosine similarity.

        Text passages overlap by half, so items that span a boundary are not missed. Each half is
        also compared separately, so that surrounding words dilute a short item's score less.
        """
        halves = Passages.of(words, slots, PASSAGE_WORDS // 2)
        half_vectors = self._space.project(halves)
        text_indices = words.owners[halves.starts]
        full_vectors = half_vectors.copy()
        full_vectors[:-1] += (
            half_vectors[1:] * (text_indices == roll_left(text_indices, 1))[:-1, None]
        )
        batch_size = max(1, _COSINE_BATCH_SIZE // max(1, len(self._owners)))
        for start in range(0, len(halves), batch_size):
            batches = (
                _l2_normalize(rows[start : start + batch_size])
                for rows in (full_vectors, half_vectors)
            )
            cosines = np.maximum(*(batch @ self._directions for batch in batches))
            hits = np.flatnonzero(cosines >= self._matching.min_cosine)
            for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                rows, item_passages = np.divmod(
                    hits[offset:][:_CANDIDATE_BATCH_SIZE], len(self._owners)
                )
                yield halves.starts[start + rows], item_passages

    def _similarity(self, item: np.ndarray, window: list[int]) -> float:
        item_words = item.tolist()
        window_words = set(window)
        weights = self._space.idf[term_slots(item)]
        idf_coverage = (
            weights[[word in window_words for word in item_words]].sum() / weights.sum()
        )
        return min(
            float(idf_coverage), lcs_length(item_words, window) / len(item_words)
        )


def _gather_passage_slots(slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Gather `PASSAGE_WORDS` term slots from each start offset, with one column per passage."""
    return slots.take(starts + np.arange(PASSAGE_WORDS)[:, None], mode="clip").astype(
        np.int32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]
