"""Queries that reconcile payments with orders and explain daily discrepancies."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallygate import schemas
from tallygate.operators.compare import Tolerance
from tallygate.plans import drift, orphans, reconcile
from tallygate.queries.common import AS_OF, read_ledger, read_raw, record
from tallygate.sources.inputs import read_input

ONE_PERCENT = Tolerance(Decimal("0.01"))


def _daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.daily_totals(read_ledger(spark, folder))


def row_mismatches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Record every PAID payment that has no order, flagging those with an active exception."""
    exceptions = read_input(spark, folder, "recon_exceptions")
    mismatches = reconcile.row_mismatches(read_ledger(spark, folder), exceptions, as_of)
    return record(mismatches, "recon_row_mismatches", schemas.ROW_MISMATCHES, output)


def mismatch_sample(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the first twenty active mismatches and both totals, for triaging a failed run."""
    return reconcile.mismatch_sample(row_mismatches(spark, folder, as_of))


def orphan_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify orphan payments by cause: order quarantined or missing, or id mistyped or absent."""
    return orphans.orphan_causes(*read_raw(spark, folder))


def order_wait_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the order arrival lag for each day's payments, to help choose an alert delay."""
    return orphans.order_waits(*read_raw(spark, folder))


def recon_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Record whether payments and orders match on paid amount and paid count for each day.

    Each feed is grouped by its own event date, so a payment made the day after its order affects
    both days. `delta_pct` is a fraction of the order total; the amount metric always passes when
    that total is 0.
    """
    metrics = reconcile.daily_metrics(_daily_totals(spark, folder))
    return record(metrics, "recon_summary", schemas.RECON_SUMMARY, output)


def recon_tolerance_sweep(
    spark: SparkSession, folder: str, basis_points: Sequence[int] = (0, 10, 100, 500)
) -> DataFrame:
    """Evaluate the daily amount metric at several tolerances, to help choose one."""
    return reconcile.tolerance_sweep(_daily_totals(spark, folder), basis_points)


def recon_local_days(
    spark: SparkSession,
    folder: str,
    zones: Sequence[str] = ("America/New_York", "Asia/Kolkata"),
) -> DataFrame:
    """Return both feeds' totals by local date in each of the given time zones."""
    return reconcile.local_day_totals(read_ledger(spark, folder), zones)


def recon_gate(
    spark: SparkSession,
    folder: str,
    tolerance: Tolerance = ONE_PERCENT,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report whether the feeds reconcile: no active mismatches and all metrics within tolerance."""
    ledger = read_ledger(spark, folder).stored()
    exceptions = read_input(spark, folder, "recon_exceptions")
    return reconcile.evaluate_gate(
        reconcile.row_mismatches(ledger, exceptions, as_of),
        reconcile.daily_metrics(reconcile.daily_totals(ledger), tolerance),
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable line for each failing daily metric."""
    metrics = reconcile.daily_metrics(_daily_totals(spark, folder))
    return reconcile.drift_report(metrics).drop("passed")


def drift_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose daily drift exactly into orphans, wrong statuses, timing and underpayments."""
    return drift.root_causes(read_ledger(spark, folder))


def drift_top_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five order ids that contribute most to each day's amount discrepancy."""
    return drift.top_orders(read_ledger(spark, folder))


def offsetting_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily metrics that pass only because errors cancel out or the order total is zero."""
    return drift.offsetting_breaks(read_ledger(spark, folder))


def drift_after_suppression(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each daily metric's remaining drift after excluding suppressed orphan payments."""
    exceptions = read_input(spark, folder, "recon_exceptions")
    return drift.metrics_after_suppression(
        read_ledger(spark, folder).stored(), exceptions, as_of
    )


def cumulative_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative drift, in which timing differences cancel out and real losses remain."""
    return drift.cumulative(_daily_totals(spark, folder))
