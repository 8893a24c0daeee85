"""Test invariants that must hold for any input, using the edge-case dataset."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from tallygate.plans import balances, reconcile, revenue, staging
from tallygate.plans.ledger import Ledger
from tallygate.queries.common import read_raw
from tests.support import assert_rows_equal, rows


@pytest.fixture(scope="module")
def raw(spark, tangled_folder):
    return read_raw(spark, tangled_folder)


def test_cleaning_ignores_row_order_and_partitioning(raw):
    shuffled_dfs = (
        df.repartition(7).sortWithinPartitions(F.hash(*df.columns)) for df in raw
    )
    ledger = Ledger.from_raw(*raw)
    shuffled_ledger = Ledger.from_raw(*shuffled_dfs)
    assert_rows_equal(rows(shuffled_ledger.orders), rows(ledger.orders))
    assert_rows_equal(rows(shuffled_ledger.payments), rows(ledger.payments))


def test_clean_orders_is_idempotent(raw):
    clean_df = staging.clean_orders(raw[0])
    string_amount_df = clean_df.withColumn("amount", col("amount").cast("string"))
    assert_rows_equal(
        rows(staging.clean_orders(string_amount_df.union(string_amount_df))),
        rows(clean_df),
    )


def test_orders_reconcile_with_exactly_matching_payments(raw):
    orders_df = staging.clean_orders(raw[0])
    payments_df = orders_df.withColumns(
        {"payment_id": md5("order_id"), "paid_ts": col("order_ts")}
    )
    ledger = Ledger(orders_df, payments_df)
    assert rows(ledger.orphans()) == []
    assert set(
        rows(reconcile.daily_metrics(reconcile.daily_totals(ledger)), "delta")
    ) == {(0,)}


def test_larger_tolerance_never_adds_failures(raw):
    totals_df = reconcile.daily_totals(Ledger.from_raw(*raw))
    results_by_date = defaultdict(list)
    for row in sorted(
        rows(reconcile.tolerance_sweep(totals_df, [0, 100, 5_000, 90_000]))
    ):
        results_by_date[row.metric_date].append(row.passed)
        assert row.passed >= row.passed_strict
    assert all(results == sorted(results) for results in results_by_date.values())
    assert any(len(set(results)) == 2 for results in results_by_date.values())


def test_revenue_from_metrics_matches_daily_revenue(raw):
    ledger = Ledger.from_raw(*raw)
    metrics_df = reconcile.daily_metrics(reconcile.daily_totals(ledger))
    expected_df = revenue.daily_revenue(ledger.payments)
    assert_rows_equal(rows(revenue.revenue_from_metrics(metrics_df)), rows(expected_df))


def test_result_is_recoverable_after_losing_shuffle_and_cached_data(spark, raw):
    balances_df = balances.customer_balances(Ledger.from_raw(*raw))
    expected = rows(balances_df)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_rows_equal(rows(balances_df), expected)
