"""Minimiser selection and span removal shared by suffix array and suffix tree deduplication.

A window is a fixed number of consecutive words. Both algorithms report unique windows as ranges of
start positions, and every other window is a duplicate. This lets a passage with millions of copies
be aggregated before the search, without joining the result back to each copy.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    when,
)

from tallygate.llm.arrays import (
    roll_left,
    ranges_to_mask,
    list_array,
    lengths_to_offsets,
    runs,
    struct_array,
)
from tallygate.llm.batches import map_text_batches
from tallygate.llm.rows import row_key
from tallygate.llm.words import Words, ngram_hashes, split_words
from tallygate.scratch import materialize

UNIQUE_WINDOWS_SCHEMA = "key long, start int, end int"
REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Minimisers, each with its position, seed hash and the range of windows that selected it."""

    position: np.ndarray
    seed: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


def find_anchors(words: Words, window: int) -> Anchors:
    """Select each window's minimiser: the leftmost seed with the smallest hash.

    A seed is an n-gram one third the length of a window. Selection depends only on the window's
    words, so identical windows select the same seed at the same offset, and adjacent windows
    usually share a minimiser.
    """
    seed_length = -(-window // 3)
    seeds = ngram_hashes(words.fingerprints(), seed_length)
    rolling_min = seeds & ~_LOW_32_BITS_MASK | np.arange(len(words), dtype=np.uint64)
    seeds_per_window = window - seed_length + 1
    n_covered = 1
    while n_covered < seeds_per_window:
        step = min(n_covered, seeds_per_window - n_covered)
        rolling_min = np.minimum(rolling_min, roll_left(rolling_min, step))
        n_covered += step
    starts = np.flatnonzero(words.remaining >= window)
    positions = (rolling_min[starts] & _LOW_32_BITS_MASK).view(np.int64)
    run_starts, window_counts = runs(positions)
    return Anchors(
        positions[run_starts],
        seeds[positions[run_starts]].view(np.int64),
        starts[run_starts],
        window_counts,
    )


def candidate_window_mask(
    rows: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return a mask of the words that start a window not yet known to be unique."""

    def to_batch_indices(positions: pa.Array) -> np.ndarray:
        counts = pc.list_value_length(positions).fill_null(0).to_numpy()
        return words.offsets[:-1].repeat(counts) + positions.flatten().to_numpy()

    is_unique = ranges_to_mask(
        to_batch_indices(rows["starts"]), to_batch_indices(rows["ends"]), len(words)
    )
    return (words.remaining >= window) & ~is_unique


@dataclass(frozen=True)
class Corpus:
    """Documents and their minimiser seeds, prepared for deduplication.

    `rows` holds `key`, `text` and the other input columns, renamed by position.
    `seeds` holds each seed's `count` and the window ranges of seeds that occur only once.
    """

    rows: DataFrame
    seeds: DataFrame
    window: int
    columns: list[str]

    @classmethod
    def of(
        cls, docs: DataFrame, window: int, id_column: str, text_column: str
    ) -> "Corpus":
        """Build a corpus, counting seeds in one pass over the documents."""
        if window < 1:
            raise ValueError("a window has at least one word")
        key = row_key(docs, id_column, text_column)
        internal_names = [
            "text" if name == text_column else f"column_{index}"
            for index, name in enumerate(docs.columns)
        ]
        rows = docs.select("*", key).toDF(*internal_names, "key")
        rows = rows.withColumn("text", col("text").cast("string"))
        anchors = map_text_batches(
            rows.select("key", "text"),
            partial(_build_anchor_batch, window=window),
            f"seed long, {UNIQUE_WINDOWS_SCHEMA}",
        )
        seeds = anchors.groupBy("seed").agg(
            count("*").alias("count"),
            *(F.min(c).alias(c) for c in ("key", "start", "end")),
        )
        seeds = seeds.withColumn("seed", when(col("count") > 1, col("seed")))
        return cls(rows, materialize(seeds), window, docs.columns)

    def screened(self) -> DataFrame:
        """Return the rows with the `starts` and `ends` of windows proven unique by their seed.

        Callers should read all of these columns, as `without_repeats` does, so that Spark can
        reuse the exchange and shuffle the texts only once.
        """
        return self.rows.join(
            _group_windows_by_document(self.seeds.filter("count = 1")), "key", "left"
        )

    def without_repeats(self, unique_windows: DataFrame) -> DataFrame:
        """Remove the words of every candidate window that is not in `unique_windows`."""
        windows_by_doc = _group_windows_by_document(unique_windows).toDF(
            "key", "more_starts", "more_ends"
        )
        empty_array = array().cast("array<int>")
        rows = self.screened().join(windows_by_doc, "key", "left")
        for name in ("starts", "ends"):
            merged = concat(
                coalesce(name, empty_array), coalesce(f"more_{name}", empty_array)
            )
            rows = rows.withColumn(name, merged).drop(f"more_{name}")

        input_schema = self.rows.drop("key").schema
        result = map_text_batches(
            rows,
            partial(_remove_repeated_spans, window=self.window),
            f"{input_schema.toDDL()}, {REMOVAL_SCHEMA}",
        )
        added_columns = result.columns[len(input_schema) :]
        renames = zip(input_schema.names, self.columns)
        return result.select(
            *(result[c].alias(n) for c, n in renames if n.lower() not in added_columns),
            *added_columns,
        )


def _group_windows_by_document(unique_windows: DataFrame) -> DataFrame:
    return (
        unique_windows.repartition("key")
        .groupBy("key")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )


def _build_anchor_batch(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(rows["text"])
    anchors = find_anchors(words, window)
    starts = words.places(anchors.first_window)
    return pa.record_batch(
        {
            "seed": anchors.seed,
            "key": rows["key"].take(words.owners[anchors.position]),
            "start": starts,
            "end": starts + anchors.windows.astype(np.int32),
        }
    )


def _remove_repeated_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(rows["text"])
    duplicate_starts = np.flatnonzero(candidate_window_mask(rows, words, window))
    is_removed = ranges_to_mask(duplicate_starts, duplicate_starts + window, len(words))
    run_starts, run_lengths = runs(words.owners, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    row_indices = words.owners[run_starts]
    span_starts = words.places(run_starts)
    spans = struct_array(
        start=span_starts, end=span_starts + run_lengths.astype(np.int32)
    )
    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(rows)))
    n_removed = np.bincount(row_indices, run_lengths, len(rows)).astype(np.int64)

    is_changed = n_removed > 0
    cleaned_texts = pa.array(
        [
            _join_remaining_words(words, is_removed, i)
            for i in np.flatnonzero(is_changed)
        ],
        pa.binary(),
    )
    texts = pc.replace_with_mask(
        rows["text"].cast(pa.string()), is_changed, cleaned_texts.view(pa.string())
    )
    columns = {name: rows[name] for name in rows.schema.names} | {"text": texts}
    columns |= {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": list_array(spans, span_offsets),
    }
    return pa.record_batch(columns).drop_columns(["key", "starts", "ends"])


def _join_remaining_words(
    words: Words, is_removed: np.ndarray, row_index: int
) -> bytes:
    """Join a text's remaining words, keeping the original whitespace after all but the last."""
    start, end = words.offsets[row_index : row_index + 2]
    byte_offsets = np.append(words.starts[start:end], words.ends[end - 1])
    segments = (
        words.data[
            byte_offsets[run_start] : byte_offsets[run_start + run_length]
        ].tobytes()
        for run_start, run_length in zip(*runs(is_removed[start:end]))
        if not is_removed[start + run_start]
    )
    return b"".join(segments).rstrip()
