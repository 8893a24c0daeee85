"""Queries for incremental loads, snapshot diffs and version history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.jobs.incremental import LatestOrders, RevenueMart
from tallygate.operators.compare import diff_snapshots
from tallygate.plans import staging, versions
from tallygate.queries.common import LAST_QUARTER, output_path, publish, read_payments
from tallygate.rules import PAID
from tallygate.sources.inputs import read_input

LAST_MONTH = datetime(2024, 12, 1, tzinfo=UTC)


def incremental_order_merge(
    spark: SparkSession,
    folder: str,
    cuts: tuple[datetime, datetime] = (LAST_QUARTER, LAST_MONTH),
    output: str | None = None,
) -> DataFrame:
    """Build the staging orders by upserting three batches and then replaying the second."""
    raw = read_input(spark, folder, "orders_raw")
    loaded_ts = col("loaded_ts")
    in_first_batch = loaded_ts < cuts[0]
    in_third_batch = loaded_ts >= cuts[1]
    in_second_batch = ~in_first_batch & ~in_third_batch
    orders = LatestOrders(spark, output_path(spark, output, "orders_clean"))
    for batch_filter in (
        in_first_batch,
        in_second_batch,
        in_third_batch,
        in_second_batch,
    ):
        orders.merge(raw.filter(batch_filter))
    return orders.read()


def incremental_mart_refresh(
    spark: SparkSession,
    folder: str,
    cut: datetime = LAST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Publish revenue from rows loaded before `cut`, apply the rest, and return the daily diff.

    The result matches a full rebuild, so a later row with a duplicate payment id retracts that
    payment. Rerunning with the same `output` is a no-op, as both batches are already applied.
    """
    raw = read_input(spark, folder, "payments_raw")
    mart = RevenueMart(spark, output_path(spark, output, "revenue"))
    mart.refresh(raw.filter(col("loaded_ts") < cut), "earlier")
    old_snapshot = mart.read()
    mart.refresh(raw.filter(col("loaded_ts") >= cut), "later")
    return (
        diff_snapshots(old_snapshot, mart.read(), ["day"])
        .replace({"deleted": "removed", "updated": "restated"}, subset="change_type")
        .select(
            "day",
            col("old_paid_amount").alias("old_amount"),
            col("old_paid_count").alias("old_count"),
            col("new_paid_amount").alias("paid_amount"),
            col("new_paid_count").alias("paid_count"),
            "change_type",
        )
    )


def staging_snapshot_diff(
    spark: SparkSession, folder: str, cut: datetime = LAST_QUARTER
) -> DataFrame:
    """Return the staging orders that have changed since the snapshot at `cut`."""
    raw = read_input(spark, folder, "orders_raw")
    old_snapshot = staging.clean_orders(raw.filter(col("loaded_ts") < cut))
    changes = diff_snapshots(old_snapshot, staging.clean_orders(raw), ["order_id"])
    return changes.filter(col("change_type") != "unchanged")


def order_version_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of all order versions and their validity periods."""
    order_versions = versions.order_versions(read_input(spark, folder, "orders_raw"))
    return publish(versions.version_history(order_versions), "order_versions", output)


def payment_order_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each PAID payment with its order as of payment time, ignoring later versions.

    The outcome is 'no_order', 'before_order', 'status_differs', 'amount_differs' or 'agrees'.
    """
    order_versions = versions.order_versions(read_input(spark, folder, "orders_raw"))
    return versions.payments_as_of(read_payments(spark, folder, PAID), order_versions)
