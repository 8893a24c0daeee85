"""Exact top-k search by inner product with the three-phase uniform threshold algorithm.

See Cao and Wang, "Efficient top-K query calculation in distributed networks" (PODC 2004). The
dimensions are split into parts, so a score is the sum of one partial score from each part's list.

1. Each candidate block emits the top entries of its lists. The k-th best score is a safe cutoff.
2. A candidate that reaches the cutoff scores at least `cutoff / parts` in some list, so only
   entries that reach this uniform threshold are collected.
3. Their remaining partial scores are looked up, and totals that reach the cutoff are ranked.

One task holds all of a block's lists, so there is no shuffle between the last two phases. Scores
can be negative, so phase one computes full scores instead of treating missing entries as zero.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallygate.llm.arrays import concat_ranges, runs
from tallygate.llm.batches import Batches, map_batches
from tallygate.scratch import materialize

PARTS = 2
# Target number of vector components per query or candidate block.
BLOCK_COMPONENTS = 2**19

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_SCORE_BATCH_SIZE = 2**21
_INT64_INFO = np.iinfo(np.int64)

# Maps a block's partial scores and the query cutoffs to a mask of candidates to score per query.
_Collector = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def quantise(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    parts: int = PARTS,
    block_components: int = BLOCK_COMPONENTS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors hold integers, and shorter ones are zero-padded. Ties go to the smaller id. Rows with
    a null id, vector or component are ignored, and duplicate ids use their smallest vector.
    Scores are clamped to the range of a long. Either input may be empty.

    `parts` and `block_components` control how the work is partitioned and don't affect the result.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries, num_query_blocks = _assign_blocks(
        queries, id_column, vector_column, block_components
    )
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, block_components
    )
    candidate_copies = _replicate_blocks(candidates, num_query_blocks).toDF(
        "column", "candidates", "row"
    )

    def search(query_df: DataFrame, collect: _Collector) -> DataFrame:
        query_copies = _replicate_blocks(query_df, num_candidate_blocks).toDF(
            "row", "queries", "column"
        )
        tiles = query_copies.join(
            candidate_copies.hint("shuffle_merge"), ["row", "column"]
        )
        search_fn = partial(
            _search_tiles, collect=collect, k=k, parts=parts, exclude_own=exclude_own_id
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        scores = map_batches(
            tiles.select("queries", "candidates"), search_fn, _SCORES_SCHEMA
        )
        return scores.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    unbounded_queries = queries.withColumn("cutoff", lit(None).cast("long"))
    kth_best = search(
        unbounded_queries, partial(_top_candidates_mask, length=k + exclude_own_id)
    ).filter(col("rank") == k)
    cutoffs = materialize(kth_best.select("query_id", "score").toDF("id", "cutoff"))
    results = search(queries.join(cutoffs, "id", "left"), _above_threshold_mask)
    return results.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_components: int
) -> tuple[DataFrame, int]:
    typed_df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    valid_df = typed_df.toDF("id", "vector").filter(
        isnotnull("id") & ~exists("vector", isnull)
    )
    vectors = materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    count, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    num_blocks = max(1, math.ceil(count * (dimensions or 1) / block_components))
    return (
        vectors.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")),
        num_blocks,
    )


def _replicate_blocks(df: DataFrame, num_copies: int) -> DataFrame:
    """Aggregate each block into one row and replicate it for each block on the other join side."""
    blocks = df.groupBy("block").agg(collect_list(struct(*df.drop("block").columns)))
    return blocks.withColumn("copy", explode(sequence(lit(0), lit(num_copies - 1))))


def _to_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Convert vector arrays to matrices, using the fastest dtype that keeps products exact."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    dimensions = int(max(vector_lengths.max() for vector_lengths in lengths))
    matrices, bound = [], dimensions
    for vectors, vector_lengths in zip(arrays, lengths):
        matrix = np.zeros((len(vectors), dimensions), np.int64)
        matrix[np.arange(dimensions) < vector_lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        matrices.append(matrix)
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _search_tiles(
    batches: Batches, collect: _Collector, k: int, parts: int, exclude_own: bool
) -> Batches:
    for batch in batches:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            vec_ids = candidates.values.field("id").to_numpy()
            for query_batch, partial_scores in _compute_partial_scores(
                queries.values, candidates.values, parts
            ):
                cutoffs = (
                    query_batch.field("cutoff").fill_null(_INT64_INFO.min).to_numpy()
                )
                rows, columns, scores = _compute_exact_scores(
                    partial_scores, collect(partial_scores, cutoffs)
                )
                query_ids = query_batch.field("id").to_numpy()[rows]
                mask = (scores >= cutoffs[rows]) & ~(
                    exclude_own & (query_ids == vec_ids[columns])
                )
                yield _select_local_top_k(
                    query_ids[mask], vec_ids[columns[mask]], scores[mask], k
                )


def _compute_partial_scores(
    queries: pa.Array, candidates: pa.Array, parts: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield batches of queries with their per-part scores against every candidate in the block."""
    left, right = _to_matrices(queries.field("vector"), candidates.field("vector"))
    part_pairs = list(
        zip(np.array_split(left, parts, axis=1), np.array_split(right, parts, axis=1))
    )
    batch_size = max(1, _SCORE_BATCH_SIZE // (parts * len(right)))
    for start in range(0, len(left), batch_size):
        rows = slice(start, start + batch_size)
        yield queries[rows], [
            left_part[rows] @ right_part.T for left_part, right_part in part_pairs
        ]


def _top_candidates_mask(
    lists: list[np.ndarray], _cutoffs: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of candidates in the top `length` of any list, including ties."""
    kth = max(0, lists[0].shape[1] - length)
    return np.any(
        [scores >= np.partition(scores, kth)[:, [kth]] for scores in lists], axis=0
    )


def _above_threshold_mask(lists: list[np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
    """Return a mask of candidates whose partial score reaches the uniform threshold in any list."""
    threshold = (cutoffs // len(lists)).astype(lists[0].dtype)[:, None]
    mask = np.any([scores >= threshold for scores in lists], axis=0)
    mask[cutoffs == _INT64_INFO.min] = True
    return mask


def _compute_exact_scores(
    lists: list[np.ndarray], mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the partial scores selected by `mask` and return their rows, columns and exact scores."""
    flat_indices = np.flatnonzero(mask)
    scores = sum(partial_scores.ravel()[flat_indices] for partial_scores in lists)
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    return *np.divmod(flat_indices, mask.shape[1]), scores.astype(np.int64)


def _select_local_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Keep at most `k` candidates per query before the shuffle, regardless of ties."""
    order = np.lexsort([vec_ids, ~scores, query_ids])
    order = order[concat_ranges(0, runs(query_ids[order])[1]) < k]
    columns = {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    return pa.record_batch({name: values[order] for name, values in columns.items()})
