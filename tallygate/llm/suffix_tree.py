"""Substring deduplication using a prefix-partitioned suffix tree.

Partitioning follows Mansour et al., "ERA" (VLDB 2011). A prefix with too many suffixes is extended
until its subtree fits in memory, small subtrees are grouped together, and each group is built
top-down in ranges that grow with depth. The tree is truncated at the window length. An internal
node at that depth (a deep node) is a duplicate window, and duplicate windows at consecutive
positions merge into maximal repeats.

Two optimizations reduce the shuffle size. Suffixes with a unique minimiser must branch earlier, so
they are pruned without affecting any deep node. Each edge also stores a fingerprint of the path to
its end instead of the words: 16 bits for each of the four upper edges and 64 for the last.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygate.llm import packed
from tallygate.llm.arrays import (
    chain,
    ranges_to_mask,
    isin_sorted,
    mix64,
    runs,
    hash_to_slot,
)
from tallygate.llm.batches import (
    Batches,
    map_batches,
    map_large_groups,
    map_text_batches,
    slice_batches,
)
from tallygate.llm.packed import Records
from tallygate.llm.repeats import UNIQUE_WINDOWS_SCHEMA, Corpus, candidate_window_mask
from tallygate.llm.words import Words, ngram_hashes, split_words
from tallygate.scratch import materialize
from tallygate.session import get_shuffle_partitions

WINDOW = 35
GROUP_SIZE = 2**20
MAX_LISTED_PREFIXES = 2**19

_UPPER_DEPTHS = (1, 2, 4, 16)
_UPPER_EDGE_BITS = 16
_SUBTREES_PER_GROUP = 8
_PROBES_PER_GROUP = 2048

# A leaf represents one suffix, or several known duplicates if its `start` is this sentinel.
_DUPLICATE_SENTINEL = -1
_LEAF_FIELDS = {
    "upper_edges": np.uint64,
    "last_edge": np.uint64,
    "key": np.int64,
    "start": np.int32,
}


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    group_size: int = GROUP_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the input.

    All occurrences are removed, including those within one text or across duplicate rows. Words are
    split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed` and `removed_spans`,
    the half-open ranges of removed word positions. Texts with nothing to remove, including null and
    empty ones, are unchanged. Ids may be null or duplicated.

    Each task builds about `group_size` leaves at a time. This setting does not affect the result.
    """
    corpus = Corpus.of(docs, window, id_column, text_column)
    plan = PrefixPlan.of(corpus.rows.select("key", "text"), window, group_size)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(plan)
    leaves = map_batches(
        corpus.screened(),
        partial(_partition_leaves, plan=broadcast_plan),
        packed.schema(_LEAF_FIELDS),
    )
    unique_windows = map_large_groups(
        leaves, "group", _find_unique_windows, UNIQUE_WINDOWS_SCHEMA
    )
    return corpus.without_repeats(unique_windows)


def path_fingerprints(
    words: Words, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the prefix fingerprints of the suffixes at `starts` for each branching depth."""
    word_indices = np.flatnonzero(ranges_to_mask(starts, starts + window, len(words)))
    start_indices = np.searchsorted(word_indices, starts)
    hashes = words.only(word_indices).fingerprints()
    previous_depth = 1
    paths = []
    for depth in (*_UPPER_DEPTHS, window):
        depth = min(depth, window)
        hashes = ngram_hashes(hashes, depth, previous_depth)
        previous_depth = depth
        paths.append(hashes[start_indices])
    return paths


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan listing the prefixes to extend at each upper depth (None means all)."""

    window: int
    groups: int
    lengthened: list[np.ndarray | None]

    @classmethod
    def of(cls, rows: DataFrame, window: int, group_size: int) -> "PrefixPlan":
        """Build a plan by estimating subtree sizes from a uniform sample of suffixes.

        Sampling affects only load balancing, not correctness.
        """
        stride = max(1, group_size // _PROBES_PER_GROUP)
        sample_batch = partial(_sample_prefixes, window=window, stride=stride)
        samples = map_text_batches(rows, sample_batch, "level long, prefix long")
        prefix_counts = materialize(samples.groupBy("level", "prefix").count())
        n_samples = (
            prefix_counts.filter("level = 0").agg(F.sum("count")).first()[0] or 0
        )
        n_groups = max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(n_samples * stride / group_size),
        )

        skewed_prefixes = prefix_counts.filter(
            col("count") > max(1, n_samples / n_groups / _SUBTREES_PER_GROUP)
        )
        level_counts = skewed_prefixes.groupBy("level").count().collect()
        overflow_levels = [
            level for level, count in level_counts if count > MAX_LISTED_PREFIXES
        ]
        prefix_table = skewed_prefixes.filter(
            ~col("level").isin(overflow_levels)
        ).toArrow()
        levels = prefix_table["level"].to_numpy()
        prefixes = prefix_table["prefix"].to_numpy().view(np.uint64)
        prefixes_to_extend = [
            None if level in overflow_levels else np.sort(prefixes[levels == level])
            for level in range(len(_UPPER_DEPTHS))
        ]
        return cls(window, n_groups, prefixes_to_extend)

    def groups_of(self, paths: list[np.ndarray]) -> np.ndarray:
        """Assign each suffix to a group by hashing its shortest prefix that needs no extension."""
        prefixes = paths[0].copy()
        active_indices = np.arange(len(paths[0]))
        for prefixes_to_extend, next_prefixes in zip(self.lengthened, paths[1:]):
            if prefixes_to_extend is not None:
                active_indices = active_indices[
                    isin_sorted(prefixes[active_indices], prefixes_to_extend)
                ]
            prefixes[active_indices] = next_prefixes[active_indices]
        return hash_to_slot(mix64(prefixes), self.groups).astype(
            np.min_scalar_type(self.groups)
        )


def _sample_prefixes(rows: pa.RecordBatch, window: int, stride: int) -> pa.RecordBatch:
    words = split_words(rows["text"])
    keys = rows["key"].to_numpy().view(np.uint64).repeat(words.counts)
    is_sampled = hash_to_slot(chain(keys, words.remaining.view(np.uint64)), stride) == 0
    starts = np.flatnonzero(is_sampled & (words.remaining >= window))
    upper_paths = path_fingerprints(words, starts, window)[:-1]
    levels = np.arange(len(upper_paths)).repeat(len(starts))
    return pa.record_batch(
        {"level": levels, "prefix": np.concatenate(upper_paths).view(np.int64)}
    )


def _build_leaves(rows: pa.RecordBatch, plan: PrefixPlan) -> Records:
    words = split_words(rows["text"])
    starts = np.flatnonzero(candidate_window_mask(rows, words, plan.window))
    paths = path_fingerprints(words, starts, plan.window)
    upper_edges = np.zeros(len(starts), np.uint64)
    for path in paths[:-1]:
        upper_edges = upper_edges << _UPPER_EDGE_BITS | path >> (64 - _UPPER_EDGE_BITS)
    return {
        "group": plan.groups_of(paths),
        "upper_edges": upper_edges,
        "last_edge": paths[-1],
        "key": rows["key"].to_numpy()[words.owners[starts]],
        "start": words.places(starts),
    }


def _partition_leaves(batches: Batches, plan: Broadcast) -> Batches:
    for chunk in packed.coalesce_records(
        _build_leaves(batch, plan.value) for batch in slice_batches(batches, "text")
    ):
        yield packed.pack(_collapse_deep_nodes(chunk), _LEAF_FIELDS)


def _find_deep_nodes(leaves: Records) -> tuple[np.ndarray, np.ndarray]:
    """Build subtrees level by level; return the leaf indices under deep nodes and their node ids.

    Sorting by path makes the leaves under each node contiguous. At each level, a node's leaves are
    split among its children by their next edge, and any leaf with a unique edge is pruned.
    """
    upper_edges = leaves["upper_edges"]
    last_edges = leaves["last_edge"]
    leaf_indices = np.argsort(upper_edges)
    node_ids = np.zeros(len(leaf_indices), np.int64)
    for shift in range(64 - _UPPER_EDGE_BITS, -1, -_UPPER_EDGE_BITS):
        leaf_indices, node_ids = _descend_level(
            leaf_indices, node_ids, upper_edges[leaf_indices] >> shift
        )
    order = np.lexsort([last_edges[leaf_indices], node_ids])
    return _descend_level(
        leaf_indices[order], node_ids[order], last_edges[leaf_indices[order]]
    )


def _descend_level(
    leaf_indices: np.ndarray, node_ids: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Descend one level; return the leaf indices still under internal nodes and their node ids."""
    child_ids, sizes = runs(node_ids, edges)
    is_internal = np.repeat(sizes > 1, sizes)
    return leaf_indices[is_internal], child_ids.repeat(sizes)[is_internal]


def _collapse_deep_nodes(leaves: Records) -> Records:
    """Collapse each deep node's leaves into one so that frequent passages can't skew a group."""
    duplicate_indices, node_ids = _find_deep_nodes(leaves)
    representatives = duplicate_indices[runs(node_ids)[0]]
    keep_mask = np.ones(len(leaves["start"]), bool)
    keep_mask[duplicate_indices] = False
    keep_mask[representatives] = True
    starts = leaves["start"].copy()
    starts[representatives] = _DUPLICATE_SENTINEL
    return packed.take(leaves | {"start": starts}, keep_mask)


def _find_unique_windows(_group: int, batches: Batches) -> Batches:
    leaves = packed.reduce_batches(batches, _LEAF_FIELDS, _collapse_deep_nodes)
    unique_leaves = packed.take(leaves, leaves["start"] != _DUPLICATE_SENTINEL)
    yield pa.record_batch(
        {
            "key": unique_leaves["key"],
            "start": unique_leaves["start"],
            "end": unique_leaves["start"] + 1,
        }
    )
