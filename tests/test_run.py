"""Tests for quality gate results and published tables. The invalid input rows are synthetic."""

import gzip
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallygate import schemas
from tallygate.jobs.backfill import run_backfill
from tallygate.jobs.run import RunBatch, RunOptions, run_files
from tallygate.jobs.warehouse import Warehouse
from tallygate.operators.compare import Tolerance
from tallygate.queries.runs import restart_after_stop
from tallygate.rules import MISSING_ORDER
from tallygate.session import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    parse_utc,
    raw_orders,
    raw_payments,
    rows,
    write_dataset,
)

MON = "2024-05-06T09:00:00Z"
TUE = "2024-05-07T09:00:00Z"
NOW = parse_utc("2024-06-01")
ORDER = f"A1,ann,{MON},PAID,80"
PAYMENT = f"B1,A1,{MON},PAID,80.00"

EXCEPTIONS = [
    (MISSING_ORDER, "LIVE", NOW + timedelta(microseconds=1), "T1", "", NOW),
    (MISSING_ORDER, "EXPIRED", NOW, "T2", "", NOW),
    ("another_type", "OTHER", NOW + timedelta(days=1), "T3", "", NOW),
]

# Each scenario is (orders, payments, expected result). The result holds the status, whether the
# checks pass, and the counts of active mismatches, suppressed mismatches and failing metrics.
SUCCESS = ("SUCCESS", True, 0, 0, 0)
ERROR = ("ERROR", None, None, None, None)
SCENARIOS = {
    "feeds agree": ([ORDER], [PAYMENT], SUCCESS),
    "only headers": ([], [], SUCCESS),
    "order delivered twice": ([ORDER, ORDER], [PAYMENT], SUCCESS),
    "later version cancels": ([f"A1,ann,{TUE},cancelled,80", ORDER], [], SUCCESS),
    "superseded version is faulty": (
        [f"A1,ann,{MON},PAID,x", f"A1,,{TUE},CANCELLED"],
        [],
        SUCCESS,
    ),
    "rows without an id": ([f",ann,{MON},PAID,x"], [f",A9,{MON},PAID,5"], SUCCESS),
    "refund without an order": ([], [f"B1,A9,{MON},REFUND,-5"], SUCCESS),
    "offset names another day": (
        [ORDER],
        ["B1,A1,2024-05-07T03:00:00+07:00,PAID,80"],
        SUCCESS,
    ),
    "orphan with a ticket": (
        [ORDER],
        [f"LIVE,A9,{MON},PAID,80"],
        ("SUCCESS", True, 0, 1, 0),
    ),
    "ticket does not excuse drift": (
        [ORDER],
        [f"LIVE,A9,{MON},PAID,85"],
        ("FAIL", True, 0, 1, 1),
    ),
    "ticket expires now": (
        [ORDER],
        [f"EXPIRED,A9,{MON},PAID,80"],
        ("FAIL", True, 1, 0, 0),
    ),
    "ticket of another type": (
        [ORDER],
        [f"OTHER,A9,{MON},PAID,80"],
        ("FAIL", True, 1, 0, 0),
    ),
    "unpaid order hides an orphan in the count": (
        [ORDER, f"A2,bo,{MON},PAID,"],
        [PAYMENT, f"B2,a1,{MON},paid, +20.0"],
        ("FAIL", True, 1, 0, 1),
    ),
    "paid a day late": ([ORDER], [f"B1,A1,{TUE},PAID,80"], ("FAIL", True, 0, 0, 3)),
    "cancelled order is paid": (
        [f"A1,ann,{MON},CANCELLED,80"],
        [PAYMENT],
        ("FAIL", True, 0, 0, 1),
    ),
    "padded status": ([f"A1,ann,{MON}, PAID,80"], [], ("FAIL", False, 0, 0, 0)),
    "payment names no order": (
        [ORDER],
        [f"B1,,{MON},PAID,80"],
        ("FAIL", False, 1, 0, 0),
    ),
    "payment delivered twice": ([ORDER], [PAYMENT, PAYMENT], ERROR),
    "line ends before the status": ([f"A1,ann,{MON}"], [], ERROR),
    "version without a time wins": ([ORDER, "A1,ann"], [PAYMENT], ERROR),
    "malformed amount": ([ORDER], [f"B1,A1,{MON},PAID,80.001"], ERROR),
    "empty time on a row without an id": ([ORDER, ",ann,,PAID,1"], [PAYMENT], ERROR),
}
COUNTERS = ("mismatch_count", "suppressed_mismatch_count", "failing_metric_count")
RUN_RESULT_COLUMNS = ("status", "tests_ok", *COUNTERS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Run one batch with a dataset per scenario and return the published tables."""
    root = tmp_path_factory.mktemp("scenarios")
    folders = {
        name: write_dataset(root / name, *lines)
        for name, (*lines, _) in SCENARIOS.items()
    }
    shared_warehouse = Warehouse(spark, str(root / "warehouse"))
    shared_warehouse.exceptions.entries.replace(
        create_local_dataframe(spark, EXCEPTIONS, schemas.EXCEPTIONS)
    )
    run_files(
        shared_warehouse,
        folders | {"absent": f"{root}/absent"},
        RunOptions(as_of=NOW, git_sha="v1"),
    )
    return shared_warehouse.published()


def of(dataset, df, *columns):
    return rows(df.filter(df.data_dir == dataset), *columns)


def test_each_dataset_has_expected_run_result(published):
    results = {
        run[0]: run[1:]
        for run in rows(published.runs(), "data_dir", *RUN_RESULT_COLUMNS)
    }
    assert results == {name: case[2] for name, case in SCENARIOS.items()} | {
        "absent": ERROR
    }


def test_audit_rows_record_run_metadata_and_errors(published):
    runs = rows(published.runs())
    assert len({run.run_id for run in runs}) == len(runs)
    assert all(run.git_sha == "v1" and run.started_ts < run.finished_ts for run in runs)
    assert all((run.status == "ERROR") == bool(run.error_message) for run in runs)

    messages = {run.data_dir: run.error_message for run in runs}
    assert (
        "duplicate_key in payments record 'B1'" in messages["payment delivered twice"]
    )
    assert "bad_timestamp in line 3" in messages["empty time on a row without an id"]
    assert "no payments file" in messages["absent"]


def test_failed_run_stores_results_and_still_publishes_revenue(published):
    dataset = "unpaid order hides an orphan in the count"
    assert_rows_equal(
        of(dataset, published.test_results(), "details"),
        [("total=2, distinct=2",)] + [("bad_rows=0",)] * 3,
    )
    mismatches = of(
        dataset, published.recon_row_mismatches(), "mismatch_key", "details"
    )
    assert mismatches == [("B2", "order_id=a1, amount=20.0")]
    assert_rows_equal(
        of(
            dataset,
            published.recon_summary(),
            "system_a_value",
            "delta",
            "delta_pct",
            "passed",
        ),
        [(100, 20, 0.25, False), (2, 0, None, True)],
    )
    revenue = of(
        dataset, published.fact_revenue_daily(), "day", "paid_amount", "paid_count"
    )
    assert revenue == [(date(2024, 5, 6), 100, 2)]


@pytest.mark.parametrize(
    "table", ["test_results", "recon_row_mismatches", "recon_summary"]
)
def test_results_reference_completed_run_id_and_start_time(published, table):
    completed_runs = rows(
        published.runs().filter("status <> 'ERROR'"), "run_id", "started_ts"
    )
    assert (
        set()
        < set(rows(published.table(table), "run_id", "run_ts"))
        <= set(completed_runs)
    )


@pytest.mark.parametrize(
    "table", ["orders_raw", "payments_clean", "fact_revenue_daily"]
)
def test_errored_run_publishes_no_data(published, table):
    datasets = {row.data_dir for row in rows(published.table(table))}
    assert "feeds agree" in datasets
    assert all(SCENARIOS[name][2] != ERROR for name in datasets)


def test_run_options_control_tolerance_time_zone_and_quarantine(warehouse, tmp_path):
    payments = {
        "within tolerance": [f"B1,A1,{MON},PAID,80.80"],
        "beyond tolerance": [f"B1,A1,{MON},PAID,80.81"],
        "same local day": ["B1,A1,2024-05-07T03:59:59Z,PAID,80"],
        "day without orders": [PAYMENT, f"B2,A1,{TUE},PAID,1"],
        "quarantined row": [PAYMENT, f"B2,A1,{MON},PAID,x"],
    }
    folders = {
        name: write_dataset(tmp_path / name, [ORDER], lines)
        for name, lines in payments.items()
    }
    tolerance = Tolerance(Decimal("0.01"), pass_zero_baseline=False)
    options = RunOptions(
        strict=False, tolerance=tolerance, time_zone="America/New_York"
    )
    runs_df = run_files(warehouse, folders, options)
    assert_rows_equal(
        rows(runs_df, "data_dir", "exit_code", "failing_metric_count"),
        [
            ("within tolerance", 0, 0),
            ("beyond tolerance", 1, 1),
            ("same local day", 0, 0),
            ("day without orders", 1, 2),
            ("quarantined row", 1, 0),
        ],
    )
    quarantined = rows(
        warehouse.published().quarantined_rows(), "record_id", "amount", "reason"
    )
    assert quarantined == [("B2", "x", "bad_amount")]


def test_only_completed_runs_replace_published_tables(warehouse, tmp_path, monkeypatch):
    def run_with_amount(amount):
        folder = write_dataset(
            tmp_path / "shop", [ORDER], [f"B1,A1,{MON},PAID,{amount}"]
        )
        return rows(run_files(warehouse, {"shop": folder}))[0]

    def run_with_error(error):
        def raise_error(*_):
            raise error

        with monkeypatch.context() as patch:
            patch.setattr(RunBatch, "finish", raise_error)
            return run_with_amount(999)

    def get_published_state():
        tables = warehouse.published()
        return (
            rows(tables.fact_revenue_daily(), "paid_amount"),
            tables.test_results().count(),
        )

    first_run = run_with_amount(80)
    crashed_run = run_with_error(OSError("disk full"))
    with pytest.raises(SystemExit):
        run_with_error(SystemExit())
    assert (crashed_run.exit_code, crashed_run.error_message) == (
        2,
        "OSError: disk full",
    )
    assert get_published_state() == ([(80,)], 4)

    run_with_amount(70)
    assert get_published_state() == ([(70,)], 8)
    history = rows(warehouse.audit.read().orderBy("started_ts"))
    assert [run.status for run in history] == ["SUCCESS", "ERROR", "RUNNING", "FAIL"]

    superseded = warehouse.superseded_folders()
    reader = warehouse.spark.read.schema("run_id string").option(
        "recursiveFileLookup", True
    )
    assert set(rows(reader.parquet(*superseded))) == {
        (first_run.run_id,),
        (crashed_run.run_id,),
    }

    assert Warehouse(warehouse.spark, str(tmp_path / "warehouse")).prune() == []
    assert len(warehouse.prune()) == len(superseded)
    assert set(rows(warehouse.raw.read_all(), "run_id")) == {
        (run.run_id,) for run in history[2:]
    }
    assert get_published_state() == ([(70,)], 8)


def test_unreadable_file_fails_only_its_own_dataset(warehouse, tmp_path):
    names = ["sound", "no archive", "cut short"]
    folders = {
        name: write_dataset(tmp_path / name, [ORDER], [PAYMENT]) for name in names
    }
    large_csv = "\n".join(f"A{i},ann,{MON},PAID,1" for i in range(50_000))
    (tmp_path / "no archive" / "orders.csv.gz").write_bytes(b"corrupted for the test")
    (tmp_path / "cut short" / "orders.csv.gz").write_bytes(
        gzip.compress(large_csv.encode())[:-999]
    )

    runs = {run.data_dir: run for run in rows(run_files(warehouse, folders))}
    assert [runs[name].exit_code for name in names] == [0, 2, 2]
    assert all(
        "cannot read the orders" in runs[name].error_message for name in names[1:]
    )


def test_warehouse_persists_initial_decimal_scale(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    payments = [
        f"B1,A9,{MON},PAID,80.0005",
        f"B2,A1,{MON},PAID,1.00001",
        "B3,A1,,PAID,1",
    ]
    folders = {"shop": write_dataset(tmp_path / "shop", [ORDER], payments)}
    runs_df = run_files(
        Warehouse(spark, root, decimals=4), folders, RunOptions(strict=False)
    )
    assert rows(runs_df, "status", "quarantined_count") == [("FAIL", 2)]

    published = Warehouse(spark, root).published()
    assert rows(published.fact_revenue_daily(), "paid_amount") == [
        (Decimal("80.0005"),)
    ]
    assert rows(published.recon_summary().filter("NOT passed"), "delta") == [
        (Decimal("0.0005"),)
    ]
    assert rows(published.recon_row_mismatches(), "details") == [
        ("order_id=A9, amount=80.0005",)
    ]
    with pytest.raises(ValueError, match="4 decimals"):
        Warehouse(spark, root, decimals=2)


def test_backfill_uses_point_in_time_data_and_skips_completed_dates(spark, warehouse):
    dates = [date(2024, month, 1) for month in range(5, 9)]
    may_1, june_1, july_1, august_1 = dates
    sale_ts = parse_utc("2024-05-06")
    orders_df = raw_orders(
        spark, ("A1", "ann", sale_ts, "PAID", "80", parse_utc("2024-07-01"))
    )
    payments_df = raw_payments(spark, ("B1", "A1", sale_ts, "PAID", "80", sale_ts))
    exception_row = (
        MISSING_ORDER,
        "B1",
        parse_utc("2025-01-01"),
        "T1",
        "",
        parse_utc("2024-06-01"),
    )
    warehouse.exceptions.entries.replace(
        create_local_dataframe(spark, [exception_row], schemas.EXCEPTIONS)
    )

    run_backfill(warehouse, "shop", orders_df, payments_df, [june_1])
    runs_df = run_backfill(warehouse, "shop", orders_df, payments_df, dates)
    assert {
        run[0]: run[1:] for run in rows(runs_df, "as_of_date", *RUN_RESULT_COLUMNS)
    } == {
        may_1: SUCCESS,
        june_1: ("FAIL", True, 1, 0, 1),
        july_1: ("FAIL", True, 0, 1, 1),
        august_1: SUCCESS,
    }
    assert warehouse.audit.read().count() == 4


def test_restart_simulation_uses_isolated_warehouse(spark, tangled_folder, tmp_path):
    restart_after_stop(spark, tangled_folder, output=str(tmp_path))
    (warehouse_path,) = tmp_path.glob("*/*/warehouse")
    statuses = rows(Warehouse(spark, str(warehouse_path)).published().runs(), "status")
    assert_rows_equal(statuses, [("RUNNING",), ("FAIL",)])
    assert not (tmp_path / "warehouse").exists()
