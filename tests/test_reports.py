"""Test that reports are consistent and their plans avoid unnecessary scans and shuffles."""

import re

import pytest

from tallygate.queries import cleaning, history, money, reconciliation, runs
from tallygate.queries.common import read_ledger
from tests import tangled
from tests.support import (
    assert_rows_equal,
    parse_utc,
    get_physical_plan,
    rows,
    run_named_statement,
)


def test_drift_report_formats_failing_metrics(spark, tangled_folder):
    report = rows(reconciliation.drift_report(spark, tangled_folder))
    failing_metrics = [
        row[:6]
        for row in run_named_statement(tangled_folder, "recon_summary")
        if not row.passed
    ]
    assert failing_metrics
    assert_rows_equal([row[:6] for row in report], failing_metrics)

    for day, name, *values, delta_pct, line in report:
        a, b, delta = values if name == "paid_amount_daily" else map(int, values)
        prefix, _, formatted_pct = line.partition(" delta_pct=")
        assert prefix == f"{name} {day}: payments={a} orders={b} delta={delta}"
        assert (formatted_pct == "") == (delta_pct is None)
        assert float(formatted_pct or 0) == pytest.approx(
            delta_pct or 0, rel=1e-7, abs=0
        )


def test_root_causes_and_order_differences_each_sum_to_drift(spark, shop_folder):
    daily_drift = rows(reconciliation.drift_root_causes(spark, shop_folder))
    orders = rows(money.order_level_recon(spark, shop_folder))
    assert all(delta == sum(causes) for _, delta, *causes in daily_drift)
    assert sum(day.delta for day in daily_drift) == sum(
        order.difference for order in orders
    )


def test_backfill_matches_point_in_time_runs(spark, tangled_folder, tmp_path):
    def compute_expected_run(day):
        tables = tangled.generate_tables(seed=1)
        as_of = parse_utc(str(day))
        snapshot = {
            name: [row for row in tables[name] if row[-1] < as_of]
            for name in ("orders_raw", "payments_raw", "recon_exceptions")
        }
        # The SQL evaluates expiry at a fixed time, so shift the expiry timestamps instead.
        snapshot["recon_exceptions"] = [
            (mismatch_type, key, expiry + (tangled.NOW - as_of), *rest)
            for mismatch_type, key, expiry, *rest in snapshot["recon_exceptions"]
        ]
        (run,) = run_named_statement(
            tangled.write_tables(tmp_path, snapshot), "quarantine_run"
        )
        return (day, *run[:6], run.quarantined_count)

    expected = [compute_expected_run(day) for day in runs.PERIOD_ENDS]
    assert_rows_equal(rows(runs.backfill_runs(spark, tangled_folder)), expected)


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan \w+ \[(.*?)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in scans]


def test_daily_volumes_read_one_column_of_each_feed(spark, shop_folder):
    plan = get_physical_plan(cleaning.volume_anomalies(spark, shop_folder))
    assert get_scanned_columns(plan) == [["order_ts"], ["paid_ts"]]


def test_daily_metrics_scan_each_feed_once_without_joins(spark, shop_folder):
    plan = get_physical_plan(reconciliation.drift_report(spark, shop_folder))
    assert [len(columns) for columns in get_scanned_columns(plan)] == [5, 5]
    assert "Join" not in plan


def test_orphans_use_anti_join_with_predicate_pushdown(spark, shop_folder):
    plan = get_physical_plan(read_ledger(spark, shop_folder).orphans())
    assert "LeftAnti" in plan
    assert re.findall(r"PushedFilters: \[IsNotNull\((\w+)", plan) == [
        "payment_id",
        "order_id",
    ]


@pytest.mark.parametrize("query", [history.recent_mismatches, history.run_history])
def test_top_n_queries_avoid_full_sort(spark, shop_folder, query):
    plan = get_physical_plan(query(spark, shop_folder))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
