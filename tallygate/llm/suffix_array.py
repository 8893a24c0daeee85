"""Deduplication of long passages using a sparse suffix array.

Only suffixes at minimiser positions are indexed, about one in eighteen. Counting seeds filters out
those with a unique prefix. The rest are sorted and compared with their neighbours, and matches are
extended word by word in both directions. Hashes are used only for bucketing: a passage is removed
only after an exact comparison of its words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    sequence,
    size,
    split,
    xxhash64,
)

from tallygate.llm.arrays import isin_sorted, concat_ranges, runs
from tallygate.llm.batches import map_small_groups, map_text_batches
from tallygate.llm.repeats import (
    UNIQUE_WINDOWS_SCHEMA,
    Anchors,
    Corpus,
    find_anchors,
    candidate_window_mask,
)
from tallygate.llm.words import split_words

MIN_WORDS = 50
BUCKET_SIZE = 2000
MAX_LISTED_SEEDS = 2**20

# `context` spans all windows that selected the suffix, which starts `offset` words into it.
_SUFFIX_SCHEMA = (
    "bucket long, offset int, context string, crowded boolean, key long, start int"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    bucket_size: int = BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once.

    All occurrences are removed, including those within one text or across duplicate rows. Words are
    split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed` and `removed_spans`,
    the half-open ranges of removed word positions. Texts with nothing to remove, including null and
    empty ones, are unchanged. Ids may be null or duplicated.

    Seeds with more than `bucket_size` suffixes are split across tasks without affecting the result.
    """
    corpus = Corpus.of(docs, min_words, id_column, text_column)
    skewed_seeds = docs.sparkSession.sparkContext.broadcast(
        _find_skewed_seeds(corpus, bucket_size)
    )
    suffixes = map_text_batches(
        corpus.screened(),
        partial(_build_sparse_suffixes, window=min_words, crowded=skewed_seeds),
        _SUFFIX_SCHEMA,
    )
    distinct_suffixes = _deduplicate_suffixes(suffixes.withColumn("copies", lit(1)))
    rebucketed = _deduplicate_suffixes(
        _explode_windows(distinct_suffixes.filter("crowded"), min_words)
    )
    unique_windows = map_small_groups(
        distinct_suffixes.filter("NOT crowded").unionByName(rebucketed),
        "bucket",
        partial(_find_unique_windows, window=min_words),
        UNIQUE_WINDOWS_SCHEMA,
    )
    return corpus.without_repeats(unique_windows)


def _find_skewed_seeds(corpus: Corpus, bucket_size: int) -> np.ndarray | None:
    """Return the sorted seeds that have more than `bucket_size` suffixes.

    Returns None if there are too many to collect, in which case every seed is treated as skewed.
    """
    seeds = corpus.seeds.filter(col("count") > bucket_size).select("seed")
    if seeds.count() > MAX_LISTED_SEEDS:
        return None
    return np.sort(seeds.toArrow()["seed"].to_numpy())


def _build_sparse_suffixes(
    rows: pa.RecordBatch, window: int, crowded: Broadcast
) -> pa.RecordBatch:
    words = split_words(rows["text"])
    is_candidate = candidate_window_mask(rows, words, window)
    word_indices = np.flatnonzero(
        np.isin(words.owners, words.owners[is_candidate], kind="table")
    )
    words, is_candidate = words.only(word_indices), is_candidate[word_indices]
    anchors = find_anchors(words, window)
    anchors = Anchors(*(field[is_candidate[anchors.first_window]] for field in anchors))
    contexts = words.phrases(anchors.first_window, anchors.windows + window - 1)
    skewed_seeds = np.sort(anchors.seed) if crowded.value is None else crowded.value
    return pa.record_batch(
        {
            "bucket": anchors.seed,
            "offset": (anchors.position - anchors.first_window).astype(np.int32),
            "context": pa.array(contexts, pa.binary()).view(pa.string()),
            "crowded": isin_sorted(anchors.seed, skewed_seeds),
            "key": rows["key"].take(words.owners[anchors.position]),
            "start": words.places(anchors.first_window),
        }
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Deduplicate by suffix and context. `key` and `start` are meaningful only if `copies` is 1."""
    return suffixes.groupBy("bucket", "offset", "context").agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in ("crowded", "key", "start")),
    )


def _explode_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Explode contexts into one row per window, bucketed by a hash of the whole window."""
    with_words = suffixes.withColumn("words", split("context", " "))
    exploded = with_words.withColumn(
        "shift", explode(sequence(lit(0), size("words") - window))
    )
    context = array_join(F.slice("words", col("shift") + 1, window), " ")
    shifted_columns = {
        "context": context,
        "offset": col("offset") - col("shift"),
        "start": col("start") + col("shift"),
    }
    return exploded.withColumns(shifted_columns).withColumn(
        "bucket", xxhash64("context")
    )


class _SortedSuffixes:
    """Lexicographic ranks and longest common prefix (LCP) array for rows of word ids."""

    def __init__(self, buckets: np.ndarray, words: np.ndarray):
        rows = np.ascontiguousarray(np.column_stack([buckets, words]), np.int32)
        order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel())
        prefix_matches = np.logical_and.accumulate(
            rows[order[1:]] == rows[order[:-1]], axis=1
        )
        self._shared = np.append(-1, prefix_matches.sum(axis=1) - 1)
        self._ranks = np.argsort(order)

    def intervals(self, length: int) -> np.ndarray:
        """Return interval ids, equal for rows with the same bucket and first `length` words."""
        return np.cumsum(self._shared < length)[self._ranks]


def _find_unique_windows(suffixes: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the windows that occur only once in a batch of complete buckets.

    A window starting `n_left` words before its suffix is a duplicate if another suffix is in the
    same suffix array interval for the words to the right and also matches that far to the left.
    """
    words = split_words(suffixes["context"])
    offsets = suffixes["offset"].to_numpy()
    copies = suffixes["copies"].to_numpy()
    aligned = np.full((len(suffixes), 2 * window), -1, np.int32)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    aligned[words.owners, concat_ranges(window - offsets, words.counts)] = word_ids
    _, bucket_sizes = runs(suffixes["bucket"].to_numpy())
    buckets = np.arange(len(bucket_sizes), dtype=np.int32).repeat(bucket_sizes)
    forward_index = _SortedSuffixes(buckets, aligned[:, window:])
    backward_index = _SortedSuffixes(buckets, aligned[:, window - 1 :: -1])

    is_unique = np.zeros((len(suffixes), window + 1), bool)
    for n_left in range(offsets.max() + 1):
        row_indices = np.flatnonzero(
            (n_left <= offsets) & (offsets - n_left + window <= words.counts)
        )
        match_ids = forward_index.intervals(
            window - n_left
        ) << 32 | backward_index.intervals(n_left)
        _, match_ids = np.unique(match_ids[row_indices], return_inverse=True)
        unique_rows = row_indices[
            np.bincount(match_ids, copies[row_indices])[match_ids] == 1
        ]
        is_unique[unique_rows, offsets[unique_rows] - n_left] = True

    row_indices, boundaries = np.nonzero(np.diff(is_unique, axis=1, prepend=False))
    boundaries = (suffixes["start"].to_numpy()[row_indices] + boundaries).astype(
        np.int32
    )
    keys = suffixes["key"].take(row_indices[::2])
    return pa.record_batch(
        {"key": keys, "start": boundaries[::2], "end": boundaries[1::2]}
    )
