"""Count a corpus's distinct terms and sum per-term values for each document.

The vocabulary grows with the corpus, so it can't be broadcast, and its most frequent terms would
skew a shuffle join. A size-bounded set of frequent terms (the head) is therefore broadcast, and
only the remaining terms (the tail) are shuffled.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, log2

from tallygate.llm.batches import Batches, map_batches, slice_batches
from tallygate.llm.words import Words, hash_strings

HEAD_BYTES = 8 * 2**20

Splitter = Callable[[pa.Array], Words]

_SLICE_BYTES = 2 * 2**20
_MAX_BUFFER_BYTES = 16 * 2**20
_BYTES_PER_VALUE = 8


def count_terms(df: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `term` in the `text` column with its number of `occurrences`.

    Every other column is treated as a boolean flag. The output column of the same name counts
    the term's occurrences in rows where that flag is true.
    """
    flags = df.drop("text").columns
    count_cols = ["occurrences", *flags]
    schema = ", ".join(["term binary", *(f"{name} long" for name in count_cols)])
    counts = map_batches(
        df, partial(_count_partition, split=split, flags=flags), schema
    )
    return (
        counts.repartition("term")
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )


def sum_over_terms(
    df: DataFrame, split: Splitter, vocabulary: DataFrame, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return the term count (`terms`) and the sums of term values for each `key` in `df`.

    `vocabulary` is a materialized table of `term`, `occurrences` and numeric value columns. Rows
    with the same key must have the same text and produce one output row. The most frequent terms,
    up to `head_bytes`, are joined map-side; the rest by shuffling per-document term frequencies.
    """
    value_cols = vocabulary.drop("term", "occurrences").columns
    head = df.sparkSession.sparkContext.broadcast(
        _collect_frequent_terms(vocabulary, head_bytes)
    )
    schema = "key long, term binary, frequency long, copies long, terms long"
    schema += "".join(f", head_{name} double" for name in value_cols)
    partials = map_batches(
        df.select("key", "text"),
        partial(_compute_term_frequencies, split=split, head=head),
        schema,
    )
    # A document's summary row has a null term. Join it on the document key to avoid null-key skew;
    # it never picks up a vocabulary value, even if the key happens to match a term.
    partials = partials.withColumn(
        "term", coalesce("term", col("key").cast("string").cast("binary"))
    )
    joined = partials.join(vocabulary.drop("occurrences"), "term", "left")
    sums = {
        name: F.sum(coalesce(f"head_{name}", col("frequency") * col(name)))
        / F.sum("copies")
        for name in value_cols
    }
    return joined.groupBy("key").agg(
        F.max("terms").alias("terms"),
        *(total.alias(name) for name, total in sums.items()),
    )


def _count_partition(batches: Batches, split: Splitter, flags: list[str]) -> Batches:
    buffer = []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        terms = split(batch["text"])
        encoded = terms.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        counts = {
            "term": encoded.dictionary,
            "occurrences": np.bincount(term_ids, minlength=size),
        }
        for flag in flags:
            mask = (
                batch[flag]
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
                .repeat(terms.counts)
            )
            counts[flag] = np.bincount(term_ids[mask], minlength=size)
        buffer.append(pa.record_batch(counts))
        if sum(buffered.nbytes for buffered in buffer) > _MAX_BUFFER_BYTES:
            yield _merge_term_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_term_counts(buffer)


def _merge_term_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    counts = pa.concat_batches(batches)
    encoded = counts["term"].dictionary_encode()
    sums = {
        name: np.bincount(encoded.indices, counts[name].to_numpy()).astype(np.int64)
        for name in counts.schema.names[1:]
    }
    return pa.record_batch({"term": encoded.dictionary, **sums})


def _collect_frequent_terms(vocabulary: DataFrame, head_bytes: int) -> pa.RecordBatch:
    """Collect as many whole frequency buckets as fit in `head_bytes`, most frequent first."""
    frequency_bucket = floor(2 * log2("occurrences"))
    row_bytes = length("term") + _BYTES_PER_VALUE * (len(vocabulary.columns) - 1)
    head_buckets = []
    bucket_sizes = vocabulary.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    for bucket, size in sorted(bucket_sizes, reverse=True):
        head_bytes -= size
        if head_bytes >= 0:
            head_buckets.append(bucket)
    head = (
        vocabulary.filter(frequency_bucket.isin(head_buckets))
        .drop("occurrences")
        .toArrow()
    )
    return pa.record_batch(
        {name: head[name].combine_chunks() for name in head.column_names}
    )


def _compute_term_frequencies(
    batches: Batches, split: Splitter, head: Broadcast
) -> Batches:
    """For each document, yield a summary row of head sums and a frequency row per tail term."""
    head_values = head.value.drop_columns("term")
    lookup = _StringIndex(head.value["term"])
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        terms = split(batch["text"])
        encoded = terms.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        head_indices = lookup.find(encoded.dictionary)[term_ids]
        in_head = head_indices >= 0
        doc_indices = terms.owners[in_head]
        head_indices = head_indices[in_head]
        summary = {"copies": np.ones(len(batch), np.int64), "terms": terms.counts}
        for name in head_values.schema.names:
            sums = np.bincount(
                doc_indices, head_values[name].to_numpy()[head_indices], len(batch)
            )
            summary[f"head_{name}"] = sums.astype(np.float64)

        packed_keys = terms.owners[~in_head] << 32 | term_ids[~in_head]
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        tail = {
            "term": encoded.dictionary.take(packed_keys & (2**32 - 1)),
            "frequency": frequencies,
        }
        tables = [
            pa.table({"key": batch["key"].take(packed_keys >> 32), **tail}),
            pa.table({"key": batch["key"], **summary}),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


class _StringIndex:
    """Hash index over a fixed array of distinct strings. Matches are verified byte for byte."""

    def __init__(self, strings: pa.Array):
        hashes = hash_strings(strings)
        self._strings = strings
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index, or -1 if it isn't found.

        If two indexed strings have the same hash, one isn't found and falls back to the tail join.
        """
        if not len(self._strings):
            return np.full(len(strings), -1)
        positions = np.searchsorted(self._sorted, hash_strings(strings))
        indices = self._order.take(positions, mode="clip")
        is_match = pc.equal(self._strings.take(indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, indices, -1)
