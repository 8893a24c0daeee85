"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016):
any two fingerprints within the Hamming radius are equal under at least one mask.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallygate.llm.arrays import concat_ranges, runs
from tallygate.llm.batches import map_small_groups, apply_arrow_udf
from tallygate.llm.rows import join_results, row_key, unique_column_name
from tallygate.llm.words import split_words
from tallygate.operators.components import connected_components
from tallygate.operators.joins import lookup_join, skew_join
from tallygate.scratch import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BYTES_PER_SKEWED_BUCKET = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, with no false
    negatives. `block_size` bounds how many are compared per tile and does not affect the result.

    A text with no words has fingerprint zero and is matched like any other. A text shorter than a
    shingle counts as one shingle. Duplicate rows get identical results. Null ids are ignored when
    choosing `component_id`, so it is null only if every id in the component is null.
    """
    key = row_key(docs, id_column, text_column)
    fingerprints = _fingerprint_documents(
        docs, key, id_column, text_column, shingle_words
    )
    clustered = _with_representatives(fingerprints, max_distance, block_size)
    return join_results(
        docs,
        key,
        clustered.select(
            "key", "fingerprint", clustered.leader.id.alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each `find_near_duplicates` component."""
    key = row_key(docs, id_column, text_column)
    temp_name = unique_column_name(docs, "key")
    fingerprints = _fingerprint_documents(
        docs, key, id_column, text_column, shingle_words
    )
    representatives = _with_representatives(
        fingerprints, max_distance, block_size
    ).filter("key = leader.key")
    representative_docs = docs.withColumn(temp_name, key).join(
        representatives.select(col("key").alias(temp_name)), temp_name, "semi"
    )
    row_number = F.row_number().over(Window.partitionBy(temp_name).orderBy(temp_name))
    return (
        representative_docs.withColumn(temp_name, row_number)
        .filter(col(temp_name) == 1)
        .drop(temp_name)
    )


def covering_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any `max_distance` bits are all cleared by at least one mask.

    Each bit is assigned a non-zero vector over GF(2) with `max_distance + 1` dimensions. Each
    non-zero vector `v` defines a mask of the bits whose vectors have an odd dot product with `v`.
    The vectors of the differing bits can't span the space, so some `v` is orthogonal to them all.
    """
    n_vectors = 2 ** (max_distance + 1) - 1
    return [
        sum(
            ((bit % n_vectors + 1) & vector).bit_count() % 2 << bit
            for bit in range(BITS)
        )
        for vector in range(1, n_vectors + 1)
    ]


def _compute_simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, lower=True)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], shingle_counts),
        shingle_lengths.repeat(shingle_counts),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _fingerprint_documents(
    docs: DataFrame, key: Column, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    simhash = partial(_compute_simhash, shingle_words=shingle_words)
    fingerprint = apply_arrow_udf(simhash, col(text_column).cast("string"), "long")
    fingerprints = docs.select(
        key.alias("key"), col(id_column).alias("id"), fingerprint
    )
    return materialize(fingerprints.toDF("key", "id", "fingerprint").distinct())


def _with_representatives(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add each row's component representative as `leader`. Equal fingerprints share one node."""
    sort_key = struct(isnull("id").alias("unnamed"), "id", "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    local_components = map_small_groups(
        _assign_tiles(nodes, max_distance, block_size),
        "tile",
        partial(_find_local_components, max_distance=max_distance),
        "item long, group long",
    )
    components = connected_components(local_components).withColumnRenamed(
        "item", "fingerprint"
    )
    nodes = materialize(nodes.join(components, "fingerprint", "left"))
    connected_nodes = nodes.filter(isnotnull("component"))
    representatives = connected_nodes.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    assignments = skew_join(
        connected_nodes.drop("leader"), representatives, ["component"]
    )
    assignments = assignments.unionByName(nodes.filter(isnull("component"))).drop(
        "component"
    )
    return skew_join(fingerprints, assignments, ["fingerprint"])


def _assign_tiles(nodes: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Assign fingerprints to tiles so that every pair in an LSH bucket shares a tile.

    A normal bucket is one tile. A skewed bucket is split into blocks, with one tile per block pair.
    """
    masks = np.array(covering_masks(max_distance), np.uint64).view(np.int64).tolist()
    with_masks = nodes.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    entries = with_masks.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"))
    estimated_bytes = _BYTES_PER_SKEWED_BUCKET * skewed_buckets.count()
    entries = lookup_join(
        entries, skewed_buckets, ["bucket"], estimated_bytes, "left"
    ).fillna({"blocks": 1})
    block_id = pmod(xxhash64("fingerprint"), col("blocks"))
    replicated = entries.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    return replicated.select(tile.alias("tile"), "fingerprint")


def _find_local_components(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Map matched fingerprints to their local component's minimum to avoid emitting every edge."""
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    tile_starts, tile_sizes = runs(tiles["tile"].to_numpy())
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)

    roots = np.arange(len(distinct))
    indices = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        indices = indices[indices + offset < tile_ends[indices]]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= max_distance
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    has_match = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"item": distinct[has_match], "group": distinct[roots[has_match]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each edge's endpoints using union-find with path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
