"""Run the quality gate on datasets, register exceptions and inspect run results."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallygate import schemas
from tallygate.jobs.backfill import run_backfill
from tallygate.jobs.report import describe_run
from tallygate.jobs.run import RunOptions, run_files, run_tables
from tallygate.jobs.warehouse import Published, Warehouse
from tallygate.operators.compare import Tolerance
from tallygate.operators.reshape import union_all
from tallygate.plans import audit, history
from tallygate.queries.catalog import all_queries
from tallygate.queries.common import read_raw
from tallygate.rules import ERROR, EXIT_CODES
from tallygate.session import create_local_dataframe
from tallygate.sources.csv_feeds import CsvFormat
from tallygate.sources.inputs import stream_inputs
from tallygate.streaming.deadlines import PaymentDeadlines
from tallygate.streaming.monitor import QualityMonitor
from tallygate.streaming.orders import LiveOrders, LiveReconciliation
from tallygate.streaming.payments import ClosedRevenue, LiveRevenue, PaymentIntake

VIEWS: dict[str, Callable[[Published], DataFrame]] = {
    "runs": lambda tables: audit.get_latest_runs(tables.runs()),
    "checks": lambda tables: history.check_history(tables.test_results()).orderBy(
        "position"
    ),
    "metrics": lambda tables: history.metric_history(tables.recon_summary()).orderBy(
        "position"
    ),
    "mismatches": lambda tables: history.recent_mismatches(
        tables.recon_row_mismatches()
    ),
    "revenue": lambda tables: tables.fact_revenue_daily().orderBy("data_dir", "day"),
    "exceptions": lambda tables: tables.recon_exceptions().orderBy("expires_at"),
}

STREAM_JOBS = {
    "intake": PaymentIntake,
    "orders": LiveOrders,
    "revenue": LiveRevenue,
    "closed-revenue": ClosedRevenue,
    "reconciliation": LiveReconciliation,
    "deadlines": PaymentDeadlines,
    "quality": QualityMonitor,
}


def run(spark: SparkSession, args: Namespace) -> int:
    """Run the quality gate on datasets. Exits with 0 on SUCCESS, 1 on FAIL and 2 on ERROR."""
    warehouse = Warehouse(spark, args.warehouse, args.decimals)
    csv_format = CsvFormat(args.multiline, args.any_time_spelling)
    options = replace(_build_run_options(spark, args), as_of=args.as_of, csv=csv_format)
    folders = {_dataset_name(folder): folder for folder in args.datasets}
    if args.parquet:
        runs_df = union_all(
            run_tables(warehouse, name, *read_raw(spark, folder), options)
            for name, folder in folders.items()
        )
    else:
        runs_df = run_files(warehouse, folders, options)

    runs = runs_df.collect()
    for run_row in sorted(runs, key=lambda row: row.data_dir):
        print(*describe_run(warehouse, run_row), sep="\n")
    return max(run_row.exit_code for run_row in runs)


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Run the quality gate as of each date, skipping completed dates. Exits with 2 on any ERROR."""
    warehouse = Warehouse(spark, args.warehouse, args.decimals)
    raw_dfs = read_raw(spark, args.dataset)
    name = _dataset_name(args.dataset)
    options = _build_run_options(spark, args)
    runs_df = run_backfill(warehouse, name, *raw_dfs, args.dates, options)
    _show_or_save(runs_df.orderBy("as_of_date"), args)
    return 0 if runs_df.filter(runs_df.status == ERROR).isEmpty() else EXIT_CODES[ERROR]


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files added since its last run."""
    job = STREAM_JOBS[args.job](spark, f"{args.warehouse}/streams/{args.job}")
    sources = stream_inputs(spark, args.folder, *job.inputs)
    if args.every:
        job.follow(*sources, pause=timedelta(seconds=args.every))
    else:
        job.catch_up(*sources)
    _show_or_save(job.result(), args)


def suppress(spark: SparkSession, args: Namespace) -> None:
    """Suppress known mismatches under a ticket, from the next run until the exceptions expire."""
    now = datetime.now(UTC)
    requests = [
        (request_id, args.type, key, args.expires, args.ticket, args.reason, now)
        for request_id, key in enumerate(args.keys)
    ]
    registry = Warehouse(spark, args.warehouse).exceptions
    entries_df = registry.apply(
        create_local_dataframe(spark, requests, schemas.EXCEPTION_REQUESTS)
    )
    entries_df.show(len(requests), truncate=False)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a predefined warehouse view."""
    _show_or_save(VIEWS[args.view](Warehouse(spark, args.warehouse).published()), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show all checks, mismatches and daily metrics for the given runs, failures first."""
    results_df = Warehouse(spark, args.warehouse).report(*args.run_ids)
    _show_or_save(
        results_df.orderBy("run_id", "passed", "kind", "name", "subject"), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the published tables of a warehouse."""
    Warehouse(spark, args.warehouse).published().create_views()
    _show_or_save(spark.sql(args.statement), args)


def faults(spark: SparkSession, args: Namespace) -> None:
    """List the causes of a run's ERROR: rejected lines if there are any, otherwise invalid rows."""
    warehouse = Warehouse(spark, args.warehouse)
    rejected_df = warehouse.refused_lines(args.run_id)
    _show_or_save(
        warehouse.broken_rows(args.run_id) if rejected_df.isEmpty() else rejected_df,
        args,
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List warehouse folders superseded by later runs. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).superseded_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job or report on a folder of Parquet tables."""
    query_fn = all_queries()[args.name]
    options = {"as_of": args.as_of, "output": args.output}
    signature = inspect.signature(query_fn)
    kwargs = {
        name: value
        for name, value in options.items()
        if value and name in signature.parameters
    }
    _show_or_save(query_fn(spark, args.folder, **kwargs), args)


def _dataset_name(folder: str) -> str:
    return folder.rstrip("/")


def _build_run_options(spark: SparkSession, args: Namespace) -> RunOptions:
    reader = spark.read.schema(schemas.EXCEPTIONS)
    return RunOptions(
        strict=not args.quarantine,
        tolerance=Tolerance(
            args.tolerance, pass_zero_baseline=not args.fail_zero_baseline
        ),
        time_zone=args.time_zone,
        exceptions=reader.parquet(args.exceptions) if args.exceptions else None,
        git_sha=args.git_sha,
    )


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)
