"""Aggregate by high-cardinality keys with a bounded number of rows per task.

Spark sizes shuffle partitions by a fixed count or by compressed bytes. Rows take many times their
compressed size when sorted or hashed, so this module derives the task count from the row count.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, xxhash64, zeroifnull

from tallygate import filesystem
from tallygate.operators.joins import SAMPLE_FRACTION

ROWS_PER_TASK = 400_000

# Inputs up to this total file size don't justify a sampling job to estimate the task count.
SMALL_INPUT_BYTES = 16 * 2**20


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn`, which must treat each key independently, in tasks of bounded size.

    Large file inputs are sampled eagerly, which affects only partitioning, never the result. Hot
    keys that would fill a task skip the repartition and rely on Spark's map-side aggregation.
    """
    file_sizes = (
        filesystem.file_size(rows.sparkSession, file) for file in rows.inputFiles()
    )
    if all(total_bytes <= SMALL_INPUT_BYTES for total_bytes in accumulate(file_sizes)):
        return aggregate_fn(rows)

    key_hash = xxhash64(*keys)
    num_tasks, hot_keys = _estimate_tasks_and_hot_keys(rows, key_hash)
    if num_tasks <= 1:
        return aggregate_fn(rows)
    num_tasks = max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    if not hot_keys:
        return aggregate_fn(rows.repartition(num_tasks, *keys))
    is_hot = key_hash.isin(hot_keys)
    non_hot_rows = rows.filter(~is_hot).repartition(num_tasks, *keys)
    return aggregate_fn(non_hot_rows).unionByName(aggregate_fn(rows.filter(is_hot)))


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*keys).agg(*aggregates)` using `aggregate_in_bounded_tasks`."""
    return aggregate_in_bounded_tasks(
        rows, keys, lambda df: df.groupBy(*keys).agg(*aggregates)
    )


def _estimate_tasks_and_hot_keys(rows: DataFrame, key: Column) -> tuple[int, list[int]]:
    """Estimate from a sample the task count for non-hot keys and which keys each fill a task."""
    sampled_per_task = ROWS_PER_TASK * SAMPLE_FRACTION
    counts = (
        rows.select(key.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    is_hot = col("count") >= sampled_per_task
    non_hot_row_count, hot_keys = counts.agg(
        zeroifnull(F.sum(when(~is_hot, col("count")))),
        collect_set(when(is_hot, col("key"))),
    ).first()
    return math.ceil(non_hot_row_count / sampled_per_task), sorted(hot_keys)
