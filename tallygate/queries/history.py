"""Queries on the run audit table, historical run results and the exception registry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.jobs.audit_table import STAGING_COUNTERS, AuditTable
from tallygate.jobs.registry import ExceptionRegistry
from tallygate.plans import audit, exceptions, history
from tallygate.queries.common import AS_OF, output_path, read_ledger
from tallygate.rules import FAIL
from tallygate.sources.inputs import read_input, read_inputs


def upsert_exceptions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert exception requests into the stored registry and return its entries."""
    registry = ExceptionRegistry(spark, output_path(spark, output, "registry"))
    if not registry.entries.folders():
        registry.entries.replace(read_input(spark, folder, "recon_exceptions"))
    registry.apply(read_input(spark, folder, "exception_requests"))
    return registry.entries.read()


def exception_review(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which exceptions are expired, expiring soon or unused, and how much each covers."""
    registry, past_mismatches = read_inputs(
        spark, folder, "recon_exceptions", "past_mismatches"
    )
    return exceptions.review_registry(
        registry, read_ledger(spark, folder), past_mismatches, as_of
    )


def ticket_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each ticket's suppressed amount, its expiry and whether it can be closed."""
    registry = read_input(spark, folder, "recon_exceptions")
    return exceptions.ticket_exposure(registry, read_ledger(spark, folder), as_of)


def merge_run_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge run start and finish events into the stored audit table and return the table."""
    audit_table = AuditTable(spark, output_path(spark, output, "runs"))
    if not audit_table.table.folders():
        audit_table.record(read_input(spark, folder, "run_audit"))
    audit_table.merge(read_input(spark, folder, "run_updates"))
    return audit_table.read().drop(*STAGING_COUNTERS)


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each run's mismatch, failed metric and failed check counts from its results."""
    tables = ("run_audit", "past_mismatches", "past_metrics", "past_tests")
    return audit.recompute_run_counters(*read_inputs(spark, folder, *tables))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest runs with their statuses and counters."""
    return audit.get_latest_runs(read_input(spark, folder, "run_audit"))


def run_report(
    spark: SparkSession, folder: str, run_ids: Sequence[str] = ()
) -> DataFrame:
    """Return all stored results for `run_ids`, defaulting to each dataset's latest failed run."""
    tables = ("run_audit", "past_tests", "past_mismatches", "past_metrics")
    runs, *results = read_inputs(spark, folder, *tables)
    latest_failed_runs = audit.current_runs(runs.filter(runs.status == FAIL))
    selected_runs = (
        runs.filter(runs.run_id.isin(*run_ids)) if run_ids else latest_failed_runs
    )
    return history.run_report(selected_runs, *results)


def dataset_health(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each dataset's run statuses, stuck runs, failure streak and most-failed check."""
    return audit.dataset_health(
        *read_inputs(spark, folder, "run_audit", "past_tests"), as_of
    )


def code_version_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize run statuses by code version, to distinguish regressions from data issues."""
    return audit.code_version_verdicts(read_input(spark, folder, "run_audit"))


def current_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open mismatches from each dataset's latest completed run."""
    return history.current_mismatches(
        *read_inputs(spark, folder, "run_audit", "past_mismatches")
    )


def recent_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifty latest mismatches across all runs."""
    return history.recent_mismatches(read_input(spark, folder, "past_mismatches"))


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics of all runs, numbered in order of date and metric."""
    return history.metric_history(read_input(spark, folder, "past_metrics"))


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the check results of all runs, numbered from newest to oldest."""
    return history.check_history(read_input(spark, folder, "past_tests"))


def mismatch_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each mismatch first appeared, how often it recurred and when it was resolved."""
    return history.mismatch_lifecycle(
        *read_inputs(spark, folder, "run_audit", "past_mismatches")
    )


def run_to_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's mismatches with those of the previous run."""
    return history.run_to_run_changes(
        *read_inputs(spark, folder, "run_audit", "past_mismatches")
    )


def metric_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics that changed between runs, and whether they began to pass or fail."""
    return history.metric_restatements(
        *read_inputs(spark, folder, "run_audit", "past_metrics")
    )
