"""Tests for data quality checks, comparisons and key operators on generic tables."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from tallygate.operators import checks, compare, keys, reshape
from tallygate.operators.compare import Tolerance
from tallygate.session import create_local_dataframe
from tests.support import assert_rows_equal, parse_utc, get_physical_plan, rows


def test_each_check_type_counts_its_violations(spark):
    parts_df = create_local_dataframe(
        spark, [("a", 1), ("a", -1), ("", None), (None, 2)], "sku string, stock int"
    )
    suite = [
        checks.unique("unique", "sku"),
        checks.not_null("not_null", "sku"),
        checks.not_blank("not_blank", "sku"),
        checks.accepted_values("known", "sku", ["a", ""]),
        checks.satisfies("in_stock", col("stock") > 0),
    ]
    assert rows(
        checks.run_checks(parts_df, suite), "test_name", "passed", "details"
    ) == [
        ("unique", False, "total=4, distinct=2"),
        ("not_null", False, "bad_rows=1"),
        ("not_blank", False, "bad_rows=2"),
        ("known", True, "bad_rows=0"),
        ("in_stock", False, "bad_rows=1"),
    ]


def test_checks_pass_for_listed_group_without_rows(spark):
    parts_df = create_local_dataframe(
        spark, [("north", None)], "depot string, sku string"
    )
    depots_df = create_local_dataframe(spark, [("north",), ("south",)], "depot string")
    results_df = checks.run_checks(
        parts_df, [checks.not_null("has_sku", "sku")], ["depot"], depots_df
    )
    assert_rows_equal(
        rows(results_df, "depot", "passed"), [("north", False), ("south", True)]
    )


@pytest.mark.parametrize(
    ("value", "baseline", "tolerance", "delta_pct", "passed"),
    [
        ("101.00", "100", Tolerance(Decimal("0.01")), 0.01, True),
        ("101.01", "100", Tolerance(Decimal("0.01")), 0.0101, False),
        ("-99", "-100", Tolerance(Decimal("0.01")), -0.01, True),
        ("100000000000000000000.01", "1e20", Tolerance(), 1e-22, False),
        ("5", "0", Tolerance(), 0.0, True),
        ("5", "0", Tolerance(pass_zero_baseline=False), 0.0, False),
        ("5", "0", None, None, False),
    ],
)
def test_comparison_is_exact_at_boundary(
    spark, value, baseline, tolerance, delta_pct, passed
):
    totals = [(Decimal(value), Decimal(baseline))]
    totals_df = create_local_dataframe(
        spark, totals, "a decimal(28,2), b decimal(28,2)"
    )
    comparison_df = totals_df.select(compare.comparison_columns("a", "b", tolerance))
    assert_rows_equal(rows(comparison_df, "delta_pct", "passed"), [(delta_pct, passed)])


@pytest.mark.parametrize("fraction", ["-0.01", "10", "0.000000001"])
def test_tolerance_rejects_unsupported_range_or_scale(fraction):
    with pytest.raises(ValueError, match="tolerance"):
        Tolerance(Decimal(fraction))


def test_align_totals_keeps_keys_from_both_sides(spark):
    left_df = create_local_dataframe(
        spark, [("x", 1), ("x", 2), ("y", 0)], "k string, amount int"
    )
    right_df = create_local_dataframe(
        spark, [("x", 3), ("z", 4)], "k string, amount int"
    )
    expected = [("x", 3, 2, 3, 1), ("y", 0, 1, 0, 0), ("z", 0, 0, 4, 1)]
    assert_rows_equal(rows(compare.align_totals(left_df, right_df, ["k"])), expected)


def test_diff_snapshots_is_null_safe(spark):
    old_df = create_local_dataframe(
        spark, [(1, None), (2, None), (3, None)], "k int, v string"
    )
    new_df = create_local_dataframe(
        spark, [(1, None), (2, ""), (4, None)], "k int, v string"
    )
    changes = dict(
        rows(compare.diff_snapshots(old_df, new_df, ["k"]), "k", "change_type")
    )
    assert changes == {1: "unchanged", 2: "updated", 3: "deleted", 4: "inserted"}


@pytest.mark.parametrize("latest", [keys.latest_per_key, keys.latest_with_aggregates])
def test_latest_row_is_independent_of_input_order(spark, latest):
    rng = random.Random(0)
    timestamps = [None, parse_utc("1960-01-01"), parse_utc("2024-01-01")]
    strings = [None, "", "B", "a", "é"]
    versions = [
        (
            rng.randrange(150),
            rng.choice(timestamps),
            rng.choice(strings),
            rng.choice(strings),
        )
        for _ in range(600)
    ]

    def sort_key(version):
        _, ts, *values = version
        return (
            -ts.timestamp() if ts else -1e18,
            [(v is None, v or "") for v in values],
        )

    expected = {row[0]: row for row in sorted(versions, key=sort_key, reverse=True)}
    versions_df = create_local_dataframe(
        spark, versions, "k int, ts timestamp, a string, b string"
    ).repartition(3)
    assert_rows_equal(
        rows(latest(versions_df, ["k"], "ts", ["a", "b"])), expected.values()
    )


def test_latest_per_key_deduplicates_before_shuffle(spark):
    versions_df = (
        spark.range(100).select(col("id") % 3, timestamp_seconds("id")).toDF("k", "ts")
    )
    plan = get_physical_plan(keys.latest_per_key(versions_df, ["k"], "ts", []))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_null_foreign_key_is_neither_matched_nor_orphaned(spark):
    child_df = create_local_dataframe(
        spark, [(1,), (1,), (7,), (7,), (8,), (None,)], "ref int"
    )
    parent_df = create_local_dataframe(spark, [(1,), (2,), (None,)], "id int")
    audit_df = keys.audit_foreign_key(child_df, "ref", parent_df, "id")
    assert rows(audit_df) == [("ref", 6, 1, 3, 2, 2, False)]


def test_gaps_in_a_daily_series_are_filled_with_zeros(spark):
    daily_df = create_local_dataframe(
        spark, [(date(2024, 3, 1), 2), (date(2024, 2, 28), 1)], "day date, n int"
    )
    expected = [(date(2024, 2, 28), 1), (date(2024, 2, 29), 0), (date(2024, 3, 1), 2)]
    assert_rows_equal(rows(reshape.fill_calendar(daily_df)), expected)
