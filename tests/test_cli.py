"""End-to-end CLI tests covering on-call workflows."""

import os
import re
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

import tallygate
from tallygate import cli, schemas
from tallygate.cli.commands import VIEWS
from tallygate.queries.catalog import all_queries
from tallygate.session import run_concurrently
from tallygate.sources.table import Table
from tests.support import (
    assert_rows_equal,
    parse_utc,
    raw_payments,
    rows,
    run_named_statement,
    write_dataset,
)

ORDER = "A1,ann,2024-05-06T09:00:00Z,PAID,80"
ORPHAN_PAYMENT = "B1,A9,2024-05-06T09:05:00Z,PAID,80.40"


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_run_investigate_suppress_and_rerun(command, tmp_path):
    shop_dir = write_dataset(tmp_path / "shop", [ORDER], [ORPHAN_PAYMENT])
    exit_code, report = command("run", shop_dir)
    assert exit_code == 1
    assert "payment_order_missing B1: order_id=A9, amount=80.40" in report
    assert (
        "paid_amount_daily 2024-05-06: payments=80.40 orders=80.00 delta=0.40" in report
    )

    first_run_id = re.search(r"\(run (.+)\)", report)[1]
    assert (
        command("suppress", "B1", "--ticket", "FIN-7", "--reason", "typing error")[0]
        == 0
    )
    exit_code, report = command("run", shop_dir, "--tolerance", "0.005")
    assert exit_code == 0
    assert "0 active, 1 suppressed" in report

    expected_patterns = {
        "runs": r"SUCCESS.*\n.*FAIL",
        "checks": "total=1, distinct=1",
        "metrics": r"paid_amount_daily.*false.*\n.*paid_amount_daily.*true",
        "mismatches": r"FIN-7.*\n.*false",
        "revenue": "80.40",
        "exceptions": "typing error",
    }
    for view in VIEWS:
        assert re.search(expected_patterns[view], command("show", view)[1]), view
    assert "|ann " in command("sql", "SELECT customer_id FROM orders_clean")[1]
    finding_types = re.findall(
        r"\|(test|mismatch|metric) *\|", command("report", first_run_id)[1]
    )
    assert finding_types == [
        "metric",
        "mismatch",
        "metric",
        "test",
        "test",
        "test",
        "test",
    ]


def test_run_returns_highest_exit_code_and_faults_lists_invalid_rows(command, tmp_path):
    # The invalid lines are synthetic test data.
    datasets = [
        write_dataset(tmp_path / "a", [ORDER.replace("PAID", "LOST")], []),
        write_dataset(tmp_path / "b", ["A2,bo,yesterday,PAID,1"], []),
        write_dataset(tmp_path / "c", [], [ORPHAN_PAYMENT] * 2),
    ]
    exit_code, report = command("run", *datasets)
    assert exit_code == 2
    assert "orders_status_accepted: bad_rows=1" in report

    load_error_run_id, duplicate_key_run_id = re.findall(
        r"ERROR .* \(run (.+)\)", report
    )
    assert "A2,bo,yesterday" in command("faults", load_error_run_id)[1]
    assert command("faults", duplicate_key_run_id)[1].count("duplicate_key") == 2
    assert command("superseded") == (0, "")


def test_run_and_backfill_support_parquet_tables(command, tangled_folder):
    (expected,) = run_named_statement(tangled_folder, "quarantine_run")
    exception_args = [
        f"--exceptions={tangled_folder}/recon_exceptions.parquet",
        "--as-of=2025-01-15",
    ]
    exit_code, report = command(
        "run", tangled_folder, "--parquet", "--quarantine", *exception_args
    )
    assert exit_code == 1
    assert (
        f"{expected.mismatch_count} active, {expected.suppressed_mismatch_count} supp"
        in report
    )
    assert report.count("payment_order_missing") == 20

    exit_code, backfill_report = command(
        "backfill", tangled_folder, "2020-01-01", "2025-01-01"
    )
    assert exit_code == 2
    assert re.search(r"2020-01-01.*SUCCESS.*\n.2025-01-01.*ERROR", backfill_report)


def test_stream_resumes_from_checkpoint(spark, command, tmp_path):
    def append_and_stream(*payment_ids):
        payments = [
            (key, "A1", parse_utc("2024-05-06"), "PAID", "10", parse_utc("2024-05-07"))
            for key in payment_ids
        ]
        table_path = str(tmp_path / "payments_raw.parquet")
        raw_payments(spark, *payments).write.mode("append").parquet(table_path)
        return command("stream", "revenue", str(tmp_path))[1]

    assert "|2024-05-06|10.00" in append_and_stream("B1")
    assert "|2024-05-06|20.00" in append_and_stream("B1", "B2")


@pytest.mark.parametrize("option", ["--tolerance", "--time-zone", "--as-of"])
def test_invalid_option_is_rejected_before_any_write(command, tmp_path, option):
    with pytest.raises(SystemExit, match="2"):
        command("run", "shop", option, "nonsense")
    assert not (tmp_path / "warehouse").exists()


def test_crash_exits_as_error_not_gate_failure(command):
    assert command("sql", "SELECT * FROM nowhere")[0] == 2


def test_builtin_query_result_can_be_saved(spark, tangled_folder, tmp_path):
    result_path = str(tmp_path / "funnel")
    assert cli.main(["query", "row_funnel", tangled_folder, "--save", result_path]) == 0
    assert_rows_equal(
        rows(spark.read.parquet(result_path)),
        run_named_statement(tangled_folder, "row_funnel"),
    )


def test_reruns_into_same_output_dir_overwrite_append_or_resume(
    spark, tangled_folder, tmp_path
):
    def assert_rerun_matches(name):
        result_paths = [
            f"{tmp_path}/{attempt}/{name}" for attempt in ("first", "second")
        ]
        for result_path in result_paths:
            output_args = ["--output", str(tmp_path), "--save", result_path]
            assert cli.main(["query", name, tangled_folder, *output_args]) == 0
        assert_rows_equal(
            *(rows(spark.read.parquet(result_path)) for result_path in result_paths)
        )

    query_names = [
        "revenue_mart",
        "check_suite",
        "stream_revenue_mart",
        "stream_file_ingest",
    ]
    run_concurrently(
        spark, *(partial(assert_rerun_matches, name) for name in query_names)
    )
    mart = Table(spark, f"{tmp_path}/fact_revenue_daily", schemas.REVENUE_DAILY)
    assert_rows_equal(
        rows(mart.read()), run_named_statement(tangled_folder, "revenue_mart")
    )
    assert (
        Table(spark, f"{tmp_path}/test_results", schemas.TEST_RESULTS).read().count()
        == 2 * 4
    )


def test_every_builtin_query_is_documented():
    query_docs = (
        Path(tallygate.__file__).parents[1] / "docs" / "queries.md"
    ).read_text()
    assert set(re.findall(r"### `(\w+)`", query_docs)) == set(all_queries())


def test_module_entry_point_propagates_exit_code(tmp_path):
    write_dataset(tmp_path / "shop", [ORDER], [ORPHAN_PAYMENT])
    result = subprocess.run(
        [sys.executable, "-m", "tallygate", "run", "shop", "--warehouse", "warehouse"],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(tallygate.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (result.returncode, result.stdout[:9]) == (1, "FAIL shop")
