"""Test that incremental table updates are idempotent, order-independent and safe to retry."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, pmod

from tallygate import schemas
from tallygate.jobs.audit_table import STAGING_COUNTERS, AuditTable
from tallygate.jobs.history_table import append_mismatch_history
from tallygate.jobs.incremental import DailyTotals, LatestOrders, RevenueMart
from tallygate.jobs.registry import ExceptionRegistry
from tallygate.session import create_local_dataframe
from tallygate.sources.inputs import read_input, read_inputs
from tallygate.sources.table import Table
from tests.support import (
    assert_rows_equal,
    parse_utc,
    raw_orders,
    raw_payments,
    count_records_read,
    rows,
    run_named_statement,
)


def split_out_of_order(raw_df, parts):
    """Split rows into batches by hashing `loaded_ts`, so batches are independent of arrival order."""
    return [
        raw_df.filter(pmod(F.hash("loaded_ts"), lit(parts)) == part)
        for part in range(parts)
    ]


def test_order_merge_handles_out_of_order_and_replayed_batches(
    spark, tangled_folder, tmp_path
):
    batches = split_out_of_order(read_input(spark, tangled_folder, "orders_raw"), 3)
    orders = LatestOrders(spark, str(tmp_path))
    for batch_df in batches:
        orders.merge(batch_df)

    assert rows(orders.merge(batches[0])) == []
    assert_rows_equal(
        rows(orders.read()),
        run_named_statement(tangled_folder, "incremental_order_merge"),
    )


def test_incremental_mart_refresh_matches_full_rebuild(spark, tangled_folder, tmp_path):
    batches = split_out_of_order(read_input(spark, tangled_folder, "payments_raw"), 3)
    mart = RevenueMart(spark, str(tmp_path))
    for batch_index in (0, 1, 2, 1):
        mart.refresh(batches[batch_index], f"delivery_{batch_index}")
    assert_rows_equal(
        rows(mart.read()), run_named_statement(tangled_folder, "revenue_mart")
    )


def test_small_batch_read_cost_does_not_scale_with_history_size(spark, tmp_path):
    timestamp = parse_utc("2024-05-06")
    batch = [
        (f"K{n:07}", "x", timestamp, "PAID", "10", timestamp)
        for n in (7, 15_000, 999_999)
    ]

    def measure_records_read(history_size):
        history_df = spark.range(history_size, numPartitions=2).select(
            format_string("K%07d", "id"), *map(lit, batch[0][1:])
        )
        orders = LatestOrders(spark, f"{tmp_path}/{history_size}/orders")
        mart = RevenueMart(spark, f"{tmp_path}/{history_size}/mart")
        new_orders_df = raw_orders(spark, *batch)
        new_payments_df = raw_payments(spark, *batch)
        orders.merge(history_df.toDF(*new_orders_df.columns))
        mart.refresh(history_df.toDF(*new_payments_df.columns), "history")
        merge_records_read = count_records_read(
            spark, lambda: orders.merge(new_orders_df)
        )
        return merge_records_read + count_records_read(
            spark, lambda: mart.refresh(new_payments_df, "new")
        )

    assert measure_records_read(200_000) < 1.2 * measure_records_read(20_000)


def test_retry_completes_interrupted_refresh(spark, tmp_path, monkeypatch):
    def make_payment(payment_id, day):
        return (
            payment_id,
            "A1",
            parse_utc(f"2024-05-0{day}"),
            "PAID",
            "10",
            parse_utc("2024-05-09"),
        )

    def raise_os_error(*_):
        raise OSError("made to fail")

    mart = RevenueMart(spark, str(tmp_path))
    mart.refresh(
        raw_payments(spark, make_payment("B1", 1), make_payment("B2", 2)), "first"
    )
    second_batch_df = raw_payments(spark, make_payment("B1", 1), make_payment("B3", 3))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(DailyTotals, "add", raise_os_error)
        mart.refresh(second_batch_df, "second")
    assert sorted(day.day for day, *_ in rows(mart.read())) == [1, 2]

    mart.refresh(second_batch_df, "second")
    assert_rows_equal(
        rows(mart.read()), [(date(2024, 5, 2), 10, 1), (date(2024, 5, 3), 10, 1)]
    )
    assert sorted(
        day.day for day, *_ in rows(mart.days.table.read_tagged("second"))
    ) == [1, 3]


def test_exception_upsert_is_idempotent(spark, tangled_folder, tmp_path):
    entries_df, requests_df = read_inputs(
        spark, tangled_folder, "recon_exceptions", "exception_requests"
    )
    registry = ExceptionRegistry(spark, str(tmp_path))
    registry.entries.replace(entries_df)
    registry.apply(requests_df)
    registry.apply(requests_df)

    assert_rows_equal(
        rows(registry.entries.read()),
        run_named_statement(tangled_folder, "upsert_exceptions"),
    )
    incomplete_request_ids = {
        (request.request_id,)
        for request in rows(requests_df)
        if None
        in (
            request.mismatch_type,
            request.mismatch_key,
            request.ticket_id,
            request.reason,
        )
    }
    assert_rows_equal(
        rows(registry.rejected.read(), "request_id"), incomplete_request_ids
    )


def test_run_update_merge_is_idempotent(spark, tangled_folder, tmp_path):
    runs_df, updates_df = read_inputs(spark, tangled_folder, "run_audit", "run_updates")
    audit = AuditTable(spark, str(tmp_path))
    audit.record(runs_df)
    audit.merge(updates_df)
    audit.merge(updates_df)
    merged_rows = rows(audit.read().drop(*STAGING_COUNTERS))
    assert_rows_equal(
        merged_rows, run_named_statement(tangled_folder, "merge_run_updates")
    )


def test_v1_schema_history_defaults_to_unsuppressed(spark, tmp_path):
    old_row = ("r1", "missing", "B1", "", parse_utc("2024-01-01"))
    new_row = (
        "r2",
        "missing",
        "B1",
        "",
        parse_utc("2024-05-01"),
        True,
        "T1",
        parse_utc("2024-06-01"),
    )
    old_schema = schemas.ROW_MISMATCHES_V1
    Table(spark, str(tmp_path), old_schema).append(
        create_local_dataframe(spark, [old_row], old_schema)
    )

    new_df = create_local_dataframe(spark, [new_row], schemas.ROW_MISMATCHES)
    for _ in range(2):
        history_df = append_mismatch_history(str(tmp_path), new_df)
        assert_rows_equal(rows(history_df), [(*old_row, False, None, None), new_row])
