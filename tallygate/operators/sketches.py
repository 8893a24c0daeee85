"""Space-efficient sketches and Bloom filters for approximate queries over large datasets."""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from tallygate.functions import ColumnOrName
from tallygate.operators.joins import lookup_join

# A distinct count from 2^14 registers has a standard error of 0.8%.
DISTINCT_LOG_SIZE = 14

# Quantile rank error is below 0.1% with 99% confidence.
QUANTILE_SIZE = 4096

# 64 shards of 2^12 hashes estimate set cardinality with a standard error of 0.2%.
SET_SHARDS = 64
SET_LOG_SIZE = 12

# These Bloom filter settings give a false positive rate of about 1%.
BLOOM_BITS_PER_KEY = 12
BLOOM_NUM_HASHES = 5
BLOOM_MIN_WORDS = 512
BLOOM_ROW_BYTES = 24


def distinct_sketches(
    df: DataFrame, column: str, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Compute the `value_count` and a HyperLogLog `sketch` of the non-null values per group."""
    return df.groupBy(*group_cols).agg(
        count(column).alias("value_count"),
        hll_sketch_agg(column, DISTINCT_LOG_SIZE).alias("sketch"),
    )


def distinct_estimates(
    sketches: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Roll up `distinct_sketches` into a `value_count` and `distinct_estimate` per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("value_count").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def quantiles(
    df: DataFrame,
    column: ColumnOrName,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate an integer column's `quantile` per group and `percentile`, with its `row_count`.

    The quantile is always one of the input values. `percentile_approx` can't guarantee that for
    large integers because it stores them as doubles.
    """
    sketches = df.groupBy(*group_cols).agg(
        count(column).alias("row_count"),
        kll_sketch_agg_bigint(column, QUANTILE_SIZE).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return sketches.filter(col("row_count") > 0).select(
        *group_cols, "row_count", explode(by_percentile).alias("percentile", "quantile")
    )


def frequent_values(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return each `value` making up at least `1 / inverse_support` of a column's non-null values.

    The first pass keeps `2 * inverse_support` counters, which rules out false negatives. The second
    counts only those candidates, giving their `occurrences` and the column's `value_count`.
    """
    values = df.select(col(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], 1 / (2 * inverse_support)).select(
        explode("value_freqItems").alias("candidate")
    )
    return (
        values.join(broadcast(candidates), col("value") == col("candidate"), "left")
        .groupBy(col("candidate").alias("value"))
        .agg(count("*").alias("occurrences"))
        .withColumn("value_count", F.sum("occurrences").over(Window.partitionBy()))
        .filter(
            isnotnull("value")
            & (col("occurrences") * inverse_support >= col("value_count"))
        )
    )


def set_sketch(df: DataFrame, column: str) -> DataFrame:
    """Build Theta sketches of a column's distinct values, sharded by hash for parallel merging."""
    shard = pmod(xxhash64(column), lit(SET_SHARDS)).alias("shard")
    return df.groupBy(shard).agg(theta_sketch_agg(column, SET_LOG_SIZE).alias("sketch"))


def set_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Estimate the overlap of two `set_sketch` results.

    Returns one row of cardinalities: `a`, `b`, `shared`, `only_a` and `only_b`.
    """
    shards = a.withColumnRenamed("sketch", "a").join(
        b.withColumnRenamed("sketch", "b"), "shard", "full"
    )

    def estimate_cardinality(sketch: ColumnOrName) -> Column:
        return coalesce(F.sum(theta_sketch_estimate(sketch)), lit(0))

    return shards.agg(
        estimate_cardinality("a").alias("a"),
        estimate_cardinality("b").alias("b"),
        estimate_cardinality(theta_intersection("a", "b")).alias("shared"),
        estimate_cardinality(coalesce(theta_difference("a", "b"), "a")).alias("only_a"),
        estimate_cardinality(coalesce(theta_difference("b", "a"), "b")).alias("only_b"),
    )


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(key, lit(1))
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_NUM_HASHES)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a table of 64-bit words, so it can scale beyond one machine.

    All bits for a key are in the same word, so a lookup is a single equi-join.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, path: str) -> "KeyFilter":
        """Build a filter from the `key` column and write it to a new path."""
        key_count = df.agg(approx_count_distinct(key)).first()[0]
        word_count = max(
            BLOOM_MIN_WORDS, math.ceil(key_count * BLOOM_BITS_PER_KEY / 64)
        )
        words = df.groupBy(_word_index(key, word_count).alias("word_number")).agg(
            bit_or(_bit_mask(key)).alias("word"),
            lit(word_count).cast("long").alias("word_count"),
        )
        # Parquet v2 delta-encodes the sorted word numbers, so they take almost no space.
        sorted_words = words.sortWithinPartitions("word_number")
        sorted_words.write.option("parquet.writer.version", "v2").parquet(path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        """Load a filter from `path`."""
        df = spark.read.schema("word_number long, word long, word_count long").parquet(
            path
        )
        first_row = df.first()
        return cls(df.drop("word_count"), first_row.word_count if first_row else 1)

    def certainly_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely not in the filter. False positives are missed."""
        probes = df.withColumn("word_number", _word_index(key, self.word_count))
        size_bytes = self.word_count * BLOOM_ROW_BYTES
        joined = lookup_join(probes, self.words, ["word_number"], size_bytes, "left")
        mask = _bit_mask(key)
        return joined.filter(~col("word").bitwiseAND(mask).eqNullSafe(mask)).select(
            *df.columns
        )
