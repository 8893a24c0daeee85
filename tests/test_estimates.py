"""Test that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, md5

from tallygate.functions.times import SECOND
from tallygate.operators import sketches
from tallygate.queries import estimates
from tallygate.rules import FEEDS
from tests.support import run_duckdb_sql, rows, started, run_named_statement


@pytest.fixture(scope="module")
def result_of(spark, folder):
    queries = [
        estimates.approx_distinct_keys,
        estimates.approx_amount_quantiles,
        estimates.approx_payment_lag,
        estimates.approx_hot_keys,
        estimates.approx_key_overlap,
        estimates.approx_orphan_screen,
    ]
    with started(queries, spark, folder) as result_of:
        yield result_of


def id_values(folder):
    """Return (feed, column, month, value) for each non-null value in the raw ID columns."""
    sql = "SELECT strftime(loaded_ts, '%Y-%m'), {0} FROM {1}_raw WHERE {0} IS NOT NULL"
    return [
        (feed.name, column, *row)
        for feed in FEEDS
        for column in (feed.key, feed.ref)
        for row in run_duckdb_sql(folder, sql.format(column, feed.name))
    ]


def assert_percentiles(actual, groups, percentiles):
    """Assert that each (*group, percentile, count, value) row is within 0.5% rank error."""
    assert sorted(row[:-2] for row in actual) == sorted(
        (*g, p) for g in groups for p in percentiles
    )
    for *group, percentile, count, value in actual:
        values = groups[tuple(group)]
        rank_tolerance = 0.005 * count + 1
        assert count == len(values)
        assert value in values
        assert (
            sum(other < value for other in values)
            <= percentile / 100 * count + rank_tolerance
        )
        assert (
            sum(other <= value for other in values)
            >= percentile / 100 * count - rank_tolerance
        )


def test_distinct_keys(result_of, folder):
    groups = defaultdict(list)
    for feed, column, month, value in id_values(folder):
        for period in (month, "all") if value else ():
            groups[feed, column, period].append(value)

    actual = {
        row[:3]: row[3:] for row in result_of(estimates.approx_distinct_keys).rows
    }
    assert actual == {
        group: (len(values), pytest.approx(len(set(values)), rel=0.05, abs=3))
        for group, values in groups.items()
    }


def test_amount_quantiles(result_of, folder):
    groups = defaultdict(list)
    for feed in FEEDS:
        for row in run_named_statement(folder, f"paid_{feed.name}"):
            groups[feed.name, row.day.replace(day=1)].append(row.amount)
    actual = result_of(estimates.approx_amount_quantiles).rows
    assert_percentiles(actual, groups, (1, 25, 50, 75, 99))


def test_payment_lag(result_of, folder):
    order_ts_by_id = {
        order.order_id: order.order_ts
        for order in run_named_statement(folder, "paid_orders")
    }
    groups = defaultdict(list)
    for payment in run_named_statement(folder, "paid_payments"):
        if payment.order_id in order_ts_by_id:
            lag_seconds = (payment.paid_ts - order_ts_by_id[payment.order_id]) // SECOND
            groups[(payment.day.replace(day=1),)].append(lag_seconds)
    assert_percentiles(
        result_of(estimates.approx_payment_lag).rows, groups, (50, 90, 99)
    )


def test_hot_keys(result_of, folder):
    values = id_values(folder)
    totals = Counter(row[:2] for row in values)
    key_counts = Counter((feed, column, value) for feed, column, _, value in values)
    hot_keys = {
        (*key, n, totals[key[:2]])
        for key, n in key_counts.items()
        if n * 200 >= totals[key[:2]]
    }
    assert sorted(result_of(estimates.approx_hot_keys).rows) == sorted(hot_keys)


def test_key_overlap(result_of, folder):
    sql = "SELECT order_id FROM {}_raw WHERE order_id <> ''"
    a, b = (set(run_duckdb_sql(folder, sql.format(feed.name))) for feed in FEEDS)
    cardinalities = tuple(map(len, (a, b, a & b, a - b, b - a)))
    (actual,) = result_of(estimates.approx_key_overlap).rows
    assert tuple(actual) == pytest.approx(cardinalities, rel=0.03, abs=2)


def test_orphan_screen(result_of, folder):
    exact_sql = """
        SELECT order_id, count(*), min(payment_id)
        FROM payments_raw ANTI JOIN orders_raw USING (order_id)
        WHERE payment_id <> '' AND order_id <> '' AND upper(status) = 'PAID'
        GROUP BY order_id"""
    orphans = set(run_duckdb_sql(folder, exact_sql))
    actual = set(result_of(estimates.approx_orphan_screen).rows)
    assert actual <= orphans
    assert len(orphans - actual) <= max(3, 0.05 * len(orphans))


def test_overlap_of_sets_exceeding_sketch_capacity(spark):
    left_sketch = sketches.set_sketch(spark.range(2_000_000), "id")
    right_sketch = sketches.set_sketch(spark.range(1_000_000, 3_500_000), "id")
    (actual,) = rows(sketches.set_overlap(left_sketch, right_sketch))
    assert tuple(actual) == pytest.approx((2e6, 2.5e6, 1e6, 1e6, 1.5e6), rel=0.015)


def test_saved_key_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    def create_keys_df(count):
        return spark.range(count).select(
            "id", md5(col("id").cast("string")).alias("key")
        )

    sketches.KeyFilter.build(create_keys_df(100_000), "key", str(tmp_path / "filter"))
    key_filter = sketches.KeyFilter.load(spark, str(tmp_path / "filter"))
    absent_rows = rows(
        key_filter.certainly_absent(create_keys_df(200_000), "key"), "id"
    )

    assert min(absent_rows).id >= 100_000
    assert len(absent_rows) > 98_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * 100_000
    )
