"""End-to-end runs over the raw tables, and drills that simulate reruns, failures and crashes.

Each drill needs an empty warehouse, so it creates one under `output`, isolated from real runs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, when

from tallygate.functions.money import total
from tallygate.jobs.audit_table import STAGING_COUNTERS
from tallygate.jobs.backfill import run_backfill
from tallygate.jobs.run import RunBatch, RunOptions, only_dataset, run_tables
from tallygate.jobs.warehouse import Published, Warehouse
from tallygate.operators.ordered import top_rows
from tallygate.operators.reshape import (
    CounterSpec,
    aggregate_counters,
    union_with_label,
)
from tallygate.plans import corrections
from tallygate.plans.audit import RUN_ORDER, current_runs
from tallygate.plans.ledger import Ledger
from tallygate.queries.common import AS_OF, new_version_path, output_path, read_raw
from tallygate.sources.inputs import read_input

PERIOD_ENDS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), AS_OF.date())

_VERDICT_COLUMNS = (
    "status",
    "tests_ok",
    "recon_ok",
    "mismatch_count",
    "suppressed_mismatch_count",
    "failing_metric_count",
)


class _GateRunner:
    """Runs the gate on a folder's raw tables as a single dataset, writing to a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None,
        output: str | None = None,
    ) -> None:
        self.dataset = folder
        self.raw = read_raw(spark, folder)
        self.warehouse = Warehouse(spark, output_path(spark, output, "warehouse"))
        exceptions = read_input(spark, folder, "recon_exceptions")
        self.options = RunOptions(strict=False, as_of=as_of, exceptions=exceptions)

    def run(self, **overrides: object) -> Published:
        """Run once, in quarantine mode by default, and return the published tables."""
        run_tables(
            self.warehouse, self.dataset, *self.raw, replace(self.options, **overrides)
        )
        return self.warehouse.published()


def _with_row_counts(runs: DataFrame, published: Published, **tables: str) -> DataFrame:
    """Add one column per table with the number of published rows for each run."""
    specs = [
        CounterSpec(published.table(table), **{name: True})
        for name, table in tables.items()
    ]
    counts = aggregate_counters(specs, ["run_id"])
    return runs.join(counts, "run_id", "left").fillna(0, list(tables))


def _get_run_pair(published: Published) -> DataFrame:
    """Return the audit rows for a drill's two runs, with `run_no` and `is_current` added."""
    current = current_runs(published.runs()).select(
        "run_id", lit(True).alias("is_current")
    )
    numbered = top_rows(published.runs(), RUN_ORDER, 2).withColumnRenamed(
        "position", "run_no"
    )
    return numbered.join(current, "run_id", "left").fillna({"is_current": False})


def quarantine_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run the full gate, quarantining rows that violate a constraint; return status and counts.

    Large feeds almost always have a few invalid rows, which would abort a strict run with no
    results. Here every stage runs on the valid rows, and the status is FAIL if any row was
    quarantined.
    """
    runner = _GateRunner(spark, folder, as_of, output)
    run_result = run_tables(
        runner.warehouse, runner.dataset, *runner.raw, runner.options
    )
    return run_result.select("run_id", *_VERDICT_COLUMNS, *STAGING_COUNTERS)


def rerun_same_input(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run twice and count rows per table: staging and mart are overwritten, results appended."""
    tables = (
        "orders_clean",
        "payments_clean",
        "fact_revenue_daily",
        "test_results",
        "recon_row_mismatches",
        "recon_summary",
        "runs",
    )
    runner = _GateRunner(
        spark, folder, as_of, new_version_path(spark, output, "drills")
    )
    first, second = runner.run(), runner.run()

    def count_rows(table: str) -> DataFrame:
        first_spec = CounterSpec(first.table(table), rows_after_first=True)
        return aggregate_counters(
            [first_spec, CounterSpec(second.table(table), rows_after_second=True)]
        )

    return union_with_label(
        "table_name", {table: count_rows(table) for table in tables}
    )


def error_run_rollback(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run in quarantine mode, then in strict mode, where an ERROR preserves the earlier results."""
    runner = _GateRunner(
        spark, folder, as_of, new_version_path(spark, output, "drills")
    )
    snapshots = {1: runner.run(), 2: runner.run(strict=True)}
    mart_aggs = [
        count("*").alias("mart_days"),
        total("paid_amount").alias("mart_amount"),
    ]
    marts = {
        n: snapshot.fact_revenue_daily().agg(*mart_aggs)
        for n, snapshot in snapshots.items()
    }
    count_cols = {
        "test_rows": "test_results",
        "mismatch_rows": "recon_row_mismatches",
        "metric_rows": "recon_summary",
    }
    runs = _with_row_counts(_get_run_pair(snapshots[2]), snapshots[2], **count_cols)
    return runs.join(union_with_label("run_no", marts), "run_no").select(
        "run_no",
        "status",
        "is_current",
        *count_cols,
        "mart_days",
        "mart_amount",
        "error_message"
    )


def restart_after_stop(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Abort a run after its checks and restart; only the second run's output is published."""
    runner = _GateRunner(
        spark, folder, as_of, new_version_path(spark, output, "drills")
    )
    aborted_run = RunBatch(runner.warehouse, [runner.dataset], runner.options)
    aborted_run.check(aborted_run.stage(*map(only_dataset, runner.raw)).ledger)

    published = runner.run()
    count_cols = {
        "order_rows": "orders_clean",
        "payment_rows": "payments_clean",
        "test_rows": "test_results",
        "mismatch_rows": "recon_row_mismatches",
        "metric_rows": "recon_summary",
        "mart_days": "fact_revenue_daily",
    }
    return _with_row_counts(_get_run_pair(published), published, **count_cols).select(
        "run_no",
        "status",
        isnotnull("finished_ts").alias("finished"),
        "is_current",
        *count_cols
    )


def suppress_and_rerun(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run the gate, apply the exception requests, rerun, and return both runs' mismatches."""
    runner = _GateRunner(
        spark, folder, as_of, new_version_path(spark, output, "drills")
    )
    registry = runner.warehouse.exceptions
    registry.entries.replace(read_input(spark, folder, "recon_exceptions"))
    runner.run(exceptions=None)
    registry.apply(read_input(spark, folder, "exception_requests"))
    published = runner.run(exceptions=None)
    return (
        published.recon_row_mismatches()
        .join(broadcast(_get_run_pair(published)), "run_id")
        .select(
            "run_no",
            "mismatch_key",
            "suppressed",
            "exception_ticket_id",
            "exception_expires_at",
            col("status").alias("run_status"),
        )
    )


def correct_and_rerun(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run the gate, apply analyst-confirmed order ids to orphans, rerun, and report what cleared.

    An orphan's `outcome` is 'corrected' if exactly one existing order is confirmed for it, else
    'conflict' or 'unconfirmed'. Its `state_after` is 'cleared', 'suppressed' or 'active'.
    """
    runner = _GateRunner(
        spark, folder, as_of, new_version_path(spark, output, "drills")
    )
    first = runner.run()
    ledger = Ledger(first.orders_clean(), first.payments_clean())
    reviews = read_input(spark, folder, "match_reviews")
    classified = runner.warehouse.corrections.replace(
        corrections.classify_orphans(ledger, reviews)
    )

    orders_raw, payments_raw = runner.raw
    runner.raw = [orders_raw, corrections.apply_corrections(payments_raw, classified)]
    second = runner.run()
    state = (
        when(col("suppressed"), "suppressed").otherwise("active").alias("state_after")
    )
    mismatches = second.recon_row_mismatches().join(
        broadcast(current_runs(second.runs())), "run_id"
    )
    states = mismatches.select(col("mismatch_key").alias("payment_id"), state)
    return classified.join(states, "payment_id", "left").fillna(
        {"state_after": "cleared"}
    )


def backfill_runs(
    spark: SparkSession,
    folder: str,
    dates: Sequence[date] = PERIOD_ENDS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the gate result for each period end, using only data that had arrived by then."""
    runner = _GateRunner(spark, folder, None, output)
    run_results = run_backfill(
        runner.warehouse, runner.dataset, *runner.raw, dates, runner.options
    )
    return run_results.select("as_of_date", *_VERDICT_COLUMNS, "quarantined_count")
