"""Test correctness and partition balance when a hot key accounts for a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif, spark_partition_id, when

from tallygate.operators import joins, ordered
from tallygate.operators.keys import flag_duplicates
from tests.support import assert_rows_equal, get_physical_plan, rows, setting

ROWS, TASKS = 48_000, 12
MEAN_ROWS_PER_TASK = ROWS / TASKS


@pytest.fixture
def skewed(spark):
    with (
        setting(spark, "spark.sql.shuffle.partitions", TASKS),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        key = when(col("id") % 3 == 0, 0).otherwise(nullif(col("id") % 5000, lit(7)))
        yield spark.range(ROWS, numPartitions=TASKS).withColumn("k", key)


def create_join_df(spark, min_key=0):
    return spark.range(min_key, 4000).select(col("id").alias("k"), explode(lit([1, 2])))


def max_partition_size(df):
    return max(size for _, size in rows(df.groupBy(spark_partition_id()).count()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key_has_partners", [True, False])
def test_salted_join_matches_unsalted_join(spark, skewed, how, hot_key_has_partners):
    right_df = create_join_df(spark, 0 if hot_key_has_partners else 1)
    salted_df = joins.skew_join(skewed, right_df, ["k"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows_equal(rows(salted_df), rows(skewed.join(right_df, "k", how)))


@pytest.mark.parametrize("hot_key_is_matched", [True, False])
def test_replicated_row_is_unmatched_only_if_no_replica_matches(
    spark, skewed, hot_key_is_matched
):
    hot_keys = joins.find_hot_keys(skewed, ["k"])
    large_df = skewed.filter(
        ~col("k").eqNullSafe(0) | ((col("id") == 3) & hot_key_is_matched)
    )
    unique_df = spark.range(-5, 4000).select(col("id").alias("k"), lit("x").alias("v"))

    left_unmatched_df, right_unmatched_df = joins.find_unmatched_rows(
        large_df, unique_df, ["k"], hot_keys
    )
    assert_rows_equal(
        rows(left_unmatched_df), rows(large_df.join(unique_df, "k", "left_anti"))
    )
    assert_rows_equal(
        rows(right_unmatched_df), rows(unique_df.join(large_df, "k", "left_anti"))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    unique_df = create_join_df(spark).groupBy("k").count()
    assert max_partition_size(skewed.join(unique_df, "k")) > 4 * MEAN_ROWS_PER_TASK
    assert (
        max_partition_size(joins.skew_join(skewed, unique_df, ["k"]))
        < 2 * MEAN_ROWS_PER_TASK
    )
    assert (
        max_partition_size(
            joins.skew_join(skewed.repartition(3, "k"), unique_df, ["k"])
        )
        < 2 * MEAN_ROWS_PER_TASK
    )


def test_salts_are_allocated_by_hot_key_frequency(skewed):
    key = when(col("id") % 3 == 0, "third").otherwise("two thirds")
    min_salts, max_salts = sorted(
        joins.find_hot_keys(skewed.withColumn("k", key), ["k"]).values()
    )
    assert min_salts < max_salts
    assert min_salts + max_salts - TASKS * joins.SALTS_PER_PARTITION in (0, 1)


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(skewed, create_join_df(spark), ["k"], "full")
    with pytest.raises(ValueError, match="same types"):
        joins.skew_join(
            skewed, create_join_df(spark).select(col("k").cast("int")), ["k"]
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    def is_broadcast(size_bytes):
        return "Broadcast" in get_physical_plan(
            joins.lookup_join(skewed, create_join_df(spark), ["k"], size_bytes)
        )

    assert is_broadcast(joins.MAX_BROADCAST_BYTES)
    assert not is_broadcast(joins.MAX_BROADCAST_BYTES + 1)


@pytest.mark.parametrize("keys", [["k"], []])
def test_scan_distributes_large_group_across_partitions(skewed, keys):
    scanned_df = ordered.scan(skewed, keys, ["id"], place=ordered.running_count())
    assert (
        max_partition_size(scanned_df.filter(col("place") > 0)) < 2 * MEAN_ROWS_PER_TASK
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    assert_rows_equal(rows(scanned_df), rows(skewed.select("*", row_number)))


def test_duplicates_are_flagged_without_partition_skew(skewed):
    key = when(col("id") % 3 == 0, -1).when(col("id") < 3, 0).otherwise(col("id"))
    duplicates_df = flag_duplicates(skewed.withColumn("k", key), ["k"]).filter(
        "is_repeated"
    )
    assert sorted(row.id for row in rows(duplicates_df)) == sorted(
        [1, 2, *range(0, ROWS, 3)]
    )
    assert max_partition_size(duplicates_df) < 2 * MEAN_ROWS_PER_TASK
