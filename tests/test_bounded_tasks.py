"""Test that per-key operations scale by task count, not task size, without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tallygate.jobs.incremental import LatestOrders
from tallygate.operators import grouping
from tallygate.plans import revenue, staging
from tallygate.queries import money
from tallygate.rules import ORDERS, PAYMENTS
from tallygate.scratch import materialize
from tests.support import (
    assert_rows_equal,
    rows,
    collect_stage_metrics,
    run_named_statement,
)

ROWS, ROWS_PER_TASK = 40_000, 2000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(grouping, "SMALL_INPUT_BYTES", 0)


def create_raw_feed(spark, feed):
    """Create a synthetic raw feed with a unique ID per row."""
    key = format_string("K%07d", "id")
    timestamp = timestamp_seconds(col("id") * 100)
    columns = [key, key, timestamp, lit("PAID"), lit("10"), timestamp]
    raw_df = spark.range(ROWS, numPartitions=2).select(columns)
    return materialize(raw_df.toDF(*feed.columns, "loaded_ts"))


def max_partition_size(df):
    return max(size for _, size in rows(df.groupBy(spark_partition_id()).count()))


def count_shuffled_records(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_net_revenue_shuffles_large_input_once_for_all_grains(spark, small_tasks):
    payments_df = materialize(staging.clean_payments(create_raw_feed(spark, PAYMENTS)))
    assert (
        count_shuffled_records(spark, lambda: rows(revenue.net_revenue(payments_df)))
        < 1.1 * ROWS
    )


def test_clean_payments_bounds_partition_size(spark, small_tasks):
    assert (
        max_partition_size(staging.clean_payments(create_raw_feed(spark, PAYMENTS)))
        < 2 * ROWS_PER_TASK
    )


def test_net_revenue_matches_reference_with_small_partitions(
    spark, shop_folder, small_tasks
):
    actual = rows(money.net_revenue_rollup(spark, shop_folder))
    assert_rows_equal(actual, run_named_statement(shop_folder, "net_revenue_rollup"))


def test_order_merge_and_read_bound_partition_size(spark, tmp_path, small_tasks):
    raw_df = create_raw_feed(spark, ORDERS)
    orders = LatestOrders(spark, str(tmp_path))
    older_df = raw_df.withColumns(
        {"order_ts": timestamp_seconds(lit(-1)), "amount": lit("1")}
    )
    for batch_df in (older_df, raw_df):
        rows_per_file_df = orders.merge(batch_df).groupBy(input_file_name()).count()
        assert max(size for _, size in rows(rows_per_file_df)) < 2 * ROWS_PER_TASK

    assert max_partition_size(orders.read()) < 2 * ROWS_PER_TASK
    assert_rows_equal(
        rows(orders.read(), *ORDERS.columns), rows(staging.clean_orders(raw_df))
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_partially_aggregated_before_shuffle(
    spark, tmp_path, small_tasks, hot_key
):
    path = str(tmp_path / "100% a+b")
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    spark.range(ROWS).withColumn("k", key).write.parquet(path)
    df = spark.read.parquet(path)

    sums_df = grouping.aggregate_per_key(df, ["k"], F.sum("id"))
    assert count_shuffled_records(spark, lambda: rows(sums_df)) < 0.51 * ROWS
    assert_rows_equal(rows(sums_df), rows(df.groupBy("k").agg(F.sum("id"))))
