"""Skew-resistant equi-joins that spread each hot key across multiple tasks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallygate.scratch import materialize
from tallygate.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50
SALTS_PER_PARTITION = 8
MAX_BROADCAST_BYTES = 64 * 2**20

_SALT = "_salt"

# Maps each hot key's hash to its number of salt values.
HotKeys = Mapping[int, int]


def sample_frequent_values(df: DataFrame, column: Column) -> DataFrame:
    """Return each `value` that may be too frequent for one task, with its sampled `count`.

    The result size is capped at the shuffle partition count, since no more values than that can
    each exceed the average partition size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.select(column.alias("value"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("value")
        .count()
        .filter(col("count") >= max(MIN_SAMPLED_ROWS, num_partitions))
        .orderBy(desc("count"))
        .limit(num_partitions)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return salt counts, by key hash, for keys that are too frequent for one task.

    These affect only partitioning, never the join result. A fixed salt budget is allocated by
    frequency, which bounds right-side replication regardless of how many keys are hot.
    """
    sampled_counts = dict(sample_frequent_values(df, xxhash64(*keys)).collect())
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = sum(sampled_counts.values()) / total_salts
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in sampled_counts.items()
    }


def _salt_count(keys: Sequence[str], hot: HotKeys) -> Column:
    if not hot:
        return lit(1)
    key_hash = xxhash64(*keys)
    salt_counts = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
    return when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(
            "join keys must have the same types on both sides, to hash alike"
        )
    if not hot:
        return left.join(right, list(keys), how)

    num_salts = _salt_count(keys, hot)
    # Unlike a random salt, a hash is deterministic across task retries. The leading columns usually
    # identify a row, and the input partition id also spreads exact duplicates.
    row_hash = xxhash64(spark_partition_id(), *left.drop(*keys).columns[:2])
    salted = left.withColumn(_SALT, pmod(row_hash, num_salts).cast("int"))
    replicated = right.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, handling key skew on the left side.

    Rows with a hot key are salted, and matching rows in `right` are replicated once per salt.
    Spark's adaptive skew handling is not enough here: it doesn't apply when one side comes from
    an aggregation on the join key, as a deduplicated table does.

    `left` is sampled eagerly unless `hot` is given. If it is expensive to compute, pass the result
    of `find_hot_keys` on a materialized table with a similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched right rows"
        )
    hot = find_hot_keys(left, keys) if hot is None else hot
    return _salted_join(left, right, keys, how, hot)


def find_unmatched_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched rows of each side using one join. Keys in `right` must be unique.

    A right row with a `hot` key is replicated per salt and is unmatched only if no replica matches.
    """

    def pack_values(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(*keys, struct(*df.drop(*keys).columns).alias(struct_col))

    joined = _salted_join(
        pack_values(left, "_large"), pack_values(right, "_unique"), keys, "full", hot
    )
    unmatched = materialize(joined.filter(isnull("_large") | isnull("_unique")))
    replica_counts = (
        unmatched.filter(isnull("_large")).groupBy(*keys, "_unique").count()
    )
    return (
        unmatched.filter(isnull("_unique")).select(*keys, "_large.*"),
        replica_counts.filter(col("count") == _salt_count(keys, hot)).select(
            *keys, "_unique.*"
        ),
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join `lookup` if its maximum size, `lookup_bytes`, allows; else use `skew_join`."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return skew_join(df, lookup, keys, how)
