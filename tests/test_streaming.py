"""Tests for streaming jobs across micro-batches, restarts and mid-batch failures."""

import os
import re
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallygate import filesystem, schemas
from tallygate.queries import streams
from tallygate.rules import ORDERS
from tallygate.session import run_concurrently, create_local_dataframe
from tallygate.sources import inputs
from tallygate.streaming.deadlines import PaymentDeadlines
from tallygate.streaming.files import FileIngest
from tallygate.streaming.orders import LiveOrders, LiveReconciliation
from tallygate.streaming.payments import ClosedRevenue, PaymentIntake
from tests.support import (
    assert_rows_equal,
    parse_utc,
    raw_payments,
    rows,
    started,
    run_named_statement,
    write_dataset,
)

MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)


def timestamp_at_hour(hour):
    return parse_utc(str(MONDAY)) + timedelta(hours=hour)


def record(
    record_id, reference_id, event_hour, loaded_hour, amount="10", status="PAID"
):
    return (
        record_id,
        reference_id,
        timestamp_at_hour(event_hour),
        status,
        amount,
        timestamp_at_hour(loaded_hour),
    )


def backdate_files(directory):
    """Set the access and modification times of a directory's files to 2020-01-01."""
    for path in directory.iterdir():
        os.utime(path, (parse_utc("2020-01-01").timestamp(),) * 2)


class LandingZone:
    """Test harness that appends raw records to source directories and restarts a job on them."""

    def __init__(self, spark, base_dir, job_class, *source_schemas):
        self.spark = spark
        self.new_job = partial(job_class, spark, f"{base_dir}/job")
        self.sources = {
            f"{base_dir}/source_{i}": schema for i, schema in enumerate(source_schemas)
        }

    def deliver(self, *records_per_source):
        for (path, schema), records in zip(
            self.sources.items(), records_per_source, strict=True
        ):
            create_local_dataframe(self.spark, records, schema).write.mode(
                "append"
            ).parquet(path)
        return self.restart()

    def restart(self):
        job = self.new_job()
        sources = self.sources.items()
        job.catch_up(
            *(self.spark.readStream.schema(ddl).parquet(path) for path, ddl in sources)
        )
        return job


@pytest.fixture
def killed_before_writing(monkeypatch):
    """Run an action with a failure injected just before the job commits to the named table."""
    original_touch = filesystem.touch

    def run_with_failure(table_name, action):
        def failing_touch(spark, path):
            if f"/{table_name}/_commits/" in path:
                raise OSError("made to fail")
            original_touch(spark, path)

        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "touch", failing_touch)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                action()

    return run_with_failure


def test_streamed_orders_match_clean_orders(spark, folder):
    assert_rows_equal(
        rows(streams.stream_latest_orders(spark, folder)),
        run_named_statement(folder, "clean_orders"),
    )


def test_results_are_independent_of_restarts_and_batch_boundaries(
    spark, tangled_folder
):
    queries = [
        streams.stream_payment_intake,
        streams.stream_daily_recon,
        streams.stream_orphan_alerts,
        streams.stream_payment_deadline,
        streams.stream_check_windows,
    ]
    num_batches = 3
    with started(queries, spark, tangled_folder, num_batches) as get_result:
        for query in queries:
            assert_rows_equal(
                get_result(query).rows,
                run_named_statement(tangled_folder, query.__name__),
            )


def test_resumed_job_ingests_files_regardless_of_age(spark, tangled_folder, tmp_path):
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    queries = {
        streams.stream_payment_intake: "stream_payment_intake",
        streams.stream_latest_orders: "clean_orders",
        streams.stream_revenue_mart: "stream_revenue_mart",
        streams.stream_daily_recon: "stream_daily_recon",
        streams.stream_payment_deadline: "stream_payment_deadline",
        streams.stream_check_windows: "stream_check_windows",
        streams.stream_late_payments: "stream_late_payments",
        streams.stream_orphan_alerts: "stream_orphan_alerts",
    }
    # Orphan alerts use a static orders table, so that job gets all orders up front.
    static_dir = tmp_path / "fixed"
    static_dir.mkdir()
    (static_dir / "payments_raw.parquet").symlink_to(input_dir / "payments_raw.parquet")
    for name in ("orders_raw.parquet", "recon_exceptions.parquet"):
        (static_dir / name).symlink_to(f"{tangled_folder}/{name}")
    query_dirs = dict.fromkeys(queries, input_dir) | {
        streams.stream_orphan_alerts: static_dir
    }

    def append_and_run(condition, backdate):
        for name in ("orders_raw", "payments_raw"):
            batch_df = inputs.read_input(spark, tangled_folder, name).filter(condition)
            batch_df.write.mode("append").parquet(f"{input_dir}/{name}.parquet")
            if backdate:
                backdate_files(input_dir / f"{name}.parquet")
        calls = (
            partial(query, spark, str(path), output=output_dir)
            for query, path in query_dirs.items()
        )
        return run_concurrently(spark, *calls)

    append_and_run("loaded_ts < '2024-08-01'", backdate=False)
    for result_df, name in zip(
        append_and_run("loaded_ts >= '2024-08-01'", backdate=True), queries.values()
    ):
        assert_rows_equal(rows(result_df), run_named_statement(tangled_folder, name))


def test_splitting_backlog_by_size_does_not_mark_on_time_payments_late(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_PARTITION", 1)
    for file_id in "abc":
        interleaved = [
            record(f"{file_id}1", "A1", 1, 2),
            record(f"{file_id}2", "A2", 25, 500),
        ]
        writer = raw_payments(spark, *interleaved).write.mode("append")
        writer.parquet(f"{tmp_path}/payments_raw.parquet")
    daily_df = streams.stream_late_payments(
        spark, str(tmp_path), output=f"{tmp_path}/output"
    )
    assert_rows_equal(rows(daily_df), [(MONDAY, 30, 3, 0, 0), (TUESDAY, 0, 0, 30, 3)])
    assert any(tmp_path.rglob("batch_2")), "the backlog was not cut"


def test_invalid_latest_version_retracts_order_despite_late_older_version(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, LiveOrders, schemas.ORDERS_RAW)
    assert landing.deliver([record("A1", "ann", 1, 1)]).orders.read().count() == 1

    landing.deliver([record("A1", "ann", 3, 3, amount="ten")])
    job = landing.deliver([record("A1", "ann", 2, 4)])
    assert rows(job.orders.read()) == []
    assert rows(job.orders.quarantine(), "record_id", "reason") == [
        ("A1", "bad_amount")
    ]


def test_payment_ingest_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, killed_before_writing
):
    landing = LandingZone(spark, tmp_path, PaymentIntake, schemas.PAYMENTS_RAW)
    first_batch = [
        record("B1", "A1", 1, 1),
        record("B1", "A1", 1, 2),
        record("B2", None, 1, 1),
    ]
    killed_before_writing("quarantine", lambda: landing.deliver(first_batch))

    job = landing.deliver(
        [record("B1", "A1", 1, 9000, "10.00", "paid"), record("B1", "A2", 1, 3)]
    )
    assert_rows_equal(
        rows(job.accepted.read(), "payment_id", "order_id"),
        [("B1", "A1"), ("B1", "A2")],
    )
    assert rows(job.quarantine.read(), "payment_id", "reason") == [
        ("B2", "null_required")
    ]
    assert any(tmp_path.rglob("*.changelog")), "the state is not kept in RocksDB"


def test_deduplicates_across_batches_with_same_timestamp(
    spark, tmp_path, killed_before_writing
):
    landing = LandingZone(spark, tmp_path, PaymentIntake, schemas.PAYMENTS_RAW)
    landing.deliver([record("B1", "A1", 1, 1)])
    second_batch = [record("B1", "A1", 1, 2), record("B2", "A2", 1, 2)]
    killed_before_writing("accepted", lambda: landing.deliver(second_batch))

    # Spark replays the second batch with its offset log timestamp; set that to the first batch's.
    offsets_dir = tmp_path / "job" / "checkpoint" / "offsets"
    ts_pattern = re.compile(r'"batchTimestampMs":\d+')
    patched_log = ts_pattern.sub(
        ts_pattern.search((offsets_dir / "0").read_text())[0],
        (offsets_dir / "1").read_text(),
    )
    (offsets_dir / "1").write_text(patched_log)
    (offsets_dir / ".1.crc").unlink()
    assert_rows_equal(
        rows(landing.restart().accepted.read(), "payment_id"), [("B1",), ("B2",)]
    )


def test_order_date_change_is_applied_exactly_once_after_crash(
    spark, tmp_path, killed_before_writing
):
    landing = LandingZone(
        spark, tmp_path, LiveReconciliation, schemas.ORDERS_RAW, schemas.PAYMENTS_RAW
    )
    job = landing.deliver([record("A1", "ann", 1, 1)], [])
    assert_rows_equal(
        rows(job.summary.read(), "metric_date", "delta"), [(MONDAY, -10), (MONDAY, -1)]
    )

    second_batch = [record("A1", "ann", 30, 30, "12")], [
        record("B1", "A1", 31, 31, "12")
    ]
    killed_before_writing("totals", lambda: landing.deliver(*second_batch))
    summary = rows(
        landing.restart().summary.read(), "metric_date", "system_b_value", "passed"
    )
    assert_rows_equal(summary, [(TUESDAY, 12, True), (TUESDAY, 1, True)])


def test_closed_day_changes_only_through_adjustments(
    spark, tmp_path, killed_before_writing
):
    landing = LandingZone(spark, tmp_path, ClosedRevenue, schemas.PAYMENTS_RAW)
    first_batch = [record("B1", "A1", 1, 71), record("B2", "A2", 1, 72, "5")]
    killed_before_writing("days", lambda: landing.deliver(first_batch))
    landing.restart()

    job = landing.deliver([record("B1", "A1", 1, 99), record("B3", "A3", 1, 2, "1")])
    assert rows(job.days.read()) == [(MONDAY, 10, 1, 6, 2)]
    assert_rows_equal(rows(job.adjustments.read(), "payment_id"), [("B2",), ("B3",)])


def test_late_arriving_payment_retracts_deadline_alert(spark, tmp_path):
    landing = LandingZone(
        spark, tmp_path, PaymentDeadlines, schemas.ORDERS_RAW, schemas.PAYMENTS_RAW
    )

    def get_alerted_order_ids(job):
        return sorted(alert.order_id for alert in rows(job.result()))

    assert (
        get_alerted_order_ids(
            landing.deliver([record(key, "ann", 1, 1) for key in ("A1", "A2")], [])
        )
        == []
    )
    assert get_alerted_order_ids(landing.deliver([record("A3", "bo", 40, 40)], [])) == [
        "A1",
        "A2",
    ]

    job = landing.deliver([], [record("B1", "A1", 25, 41), record("B2", "A2", 26, 41)])
    assert get_alerted_order_ids(job) == ["A2"]
    job.close()
    assert get_alerted_order_ids(job) == ["A2", "A3"]


def test_running_ingest_discovers_new_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # The second line has a deliberately invalid timestamp so that it is rejected.
    lines = ["A1,ann,2024-05-06T09:00:00Z,PAID,1", "A2,bo,soon,PAID,1"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileIngest(spark, str(tmp_path / "job"), str(landing_dir))
    query = job.start()
    try:
        for dataset in ("north", "south"):
            write_dataset(tmp_path / dataset, lines, [])
            if dataset == "south":
                backdate_files(tmp_path / dataset)
            (tmp_path / dataset).rename(landing_dir / dataset)
            query.processAllAvailable()
    finally:
        query.stop()

    assert_rows_equal(
        rows(job.raw(ORDERS), "dataset", "order_id"), [("north", "A1"), ("south", "A1")]
    )
    assert_rows_equal(
        rows(job.refused(), "dataset", "line_no"), [("north", 3), ("south", 3)]
    )
