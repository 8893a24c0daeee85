"""Distributed two-sum: find a bucket's unique integer pair for a total without a self-join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
)

from tallygate.operators.joins import skew_join
from tallygate.operators.reshape import union_all
from tallygate.session import distribute_library

TILE_BLOCK_SIZE = 4096

_SUMS_PER_BATCH = 2**20


def find_unique_sum_pairs(
    parts: DataFrame, totals: DataFrame, block_size: int = TILE_BLOCK_SIZE
) -> DataFrame:
    """Return `low` and `high` for each (`bucket`, `total`) that exactly one pair of parts sums to.

    `parts` must be materialized, with one row per `bucket` and `value` and its occurrence `count`.

    Each bucket's values are partitioned by remainder into blocks of about `block_size`. A pair of
    blocks (a tile) receives only the totals whose remainder matches the sum of theirs, and each
    total takes one lookup per value within a task. Work therefore scales with distinct totals times
    distinct values, but pairs are never held in task memory or shuffled.
    """
    # The last digits of prices are skewed, so keep the block count coprime with ten.
    block_count = (floor((count("*") - 1) / block_size / 10 + 0.9) * 10 + 1).alias(
        "blocks"
    )
    moduli = parts.groupBy("bucket").agg(block_count)
    targets = totals.select("bucket", "total").distinct()
    parts_and_targets = union_all([parts.select("bucket", "value", "count"), targets])
    other_block = explode(sequence(lit(0), col("blocks") - 1))
    block = pmod(coalesce("value", col("total") - col("other")), "blocks")
    distribute_library(parts.sparkSession)
    tile_matches = (
        skew_join(parts_and_targets, moduli, ["bucket"])
        .withColumn("other", other_block)
        .filter(isnull("total") | (block <= col("other")))
        .withColumn(
            "tile", least(block, "other") * col("blocks") + greatest(block, "other")
        )
        .groupBy("bucket", "tile")
        .applyInArrow(_search_tile, "bucket long, total long, ways long, low long")
    )
    return (
        tile_matches.groupBy("bucket", "total")
        .agg(F.sum("ways").alias("ways"), F.min("low").alias("low"))
        .filter("ways = 1")
        .selectExpr("bucket", "total", "low", "total - low AS high")
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return each matched total with its pair count (capped at two) and one pair's lower value."""
    parts = tile.filter(tile["value"].is_valid()).sort_by("value")
    targets = tile.filter(tile["total"].is_valid())
    values = parts["value"].to_numpy()
    counts = np.minimum(parts["count"].to_numpy(), 3)
    totals = targets["total"].to_numpy()
    match_counts, low_values = np.zeros((2, len(totals)), np.int64)
    batch_size = max(1, _SUMS_PER_BATCH // max(1, len(values)))
    for start in range(0, len(totals) if len(values) else 0, batch_size):
        complements = totals[start : start + batch_size, None] - values
        indices = np.searchsorted(values, complements).clip(max=len(values) - 1)
        pair_counts = np.where(
            complements == values, counts * (counts - 1) // 2, counts * counts[indices]
        )
        pair_counts *= (values[indices] == complements) & (complements >= values)
        match_counts[start : start + batch_size] = np.minimum(
            pair_counts.sum(axis=1), 2
        )
        low_values[start : start + batch_size] = values[pair_counts.argmax(axis=1)]
    result = {
        "bucket": targets["bucket"],
        "total": totals,
        "ways": match_counts,
        "low": low_values,
    }
    return pa.table(result).filter(match_counts > 0)
