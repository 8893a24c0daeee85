"""Queries that clean the raw feeds and check data quality."""

from pyspark.sql import DataFrame, SparkSession

from tallygate import schemas
from tallygate.jobs.staging_table import StagingLayout
from tallygate.plans import quality, staging
from tallygate.plans.quality import apply_per_feed
from tallygate.queries.common import output_path, publish, read_ledger, read_raw, record
from tallygate.rules import ORDERS, PAYMENTS, Feed
from tallygate.sources.inputs import read_input
from tallygate.sources.table import Table


def clean_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the latest version of each order, quarantining those that violate a constraint.

    A null timestamp sorts as latest. An order whose latest version is invalid is excluded, with no
    fallback to an older version.
    """
    validated = staging.validate_orders(read_input(spark, folder, "orders_raw"))
    return _stage(validated, ORDERS, output)


def clean_payments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage payments, quarantining duplicate ids and rows that violate a constraint.

    Payments are not versioned, so all rows with a duplicate id are quarantined, even exact copies.
    """
    validated = staging.validate_payments(read_input(spark, folder, "payments_raw"))
    return _stage(validated, PAYMENTS, output)


def quarantined_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each raw row that would end a strict run in ERROR, with the violated constraint."""
    orders_raw, payments_raw = read_raw(spark, folder)
    orders = staging.get_quarantined_rows(staging.validate_orders(orders_raw), ORDERS)
    payments = staging.get_quarantined_rows(
        staging.validate_payments(payments_raw), PAYMENTS
    )
    return publish(orders.unionByName(payments), "quarantined_rows", output)


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by staging outcome, including those that cleaning drops silently."""
    return staging.row_funnel(*read_raw(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids per raw feed, distinguishing redeliveries from conflicting versions."""
    return apply_per_feed(quality.key_violations, *read_raw(spark, folder))


def check_suite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the four data quality checks on the clean feeds and record the results."""
    ledger = read_ledger(spark, folder)
    results = quality.check_suite(ledger.orders, ledger.payments)
    return record(results, "test_results", schemas.TEST_RESULTS, output)


def checks_per_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four checks on the raw rows of each load day to show when a source sent bad data."""
    return quality.checks_per_load_day(*read_raw(spark, folder))


def unaccepted_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Report statuses that fail accepted-value checks, with count, first occurrence and amount."""
    ledger = read_ledger(spark, folder)
    return apply_per_feed(quality.unaccepted_statuses, ledger.orders, ledger.payments)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw string column: nulls, blanks, padding, distinct values and mode."""
    return apply_per_feed(quality.column_profile, *read_raw(spark, folder))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feed's daily row count with the prior four weeks to detect gaps and spikes.

    The baseline is the median of those days. A day is 'low' below 0.5x and 'high' above 2x.
    """
    return apply_per_feed(quality.volume_anomalies, *read_raw(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile arrival delays per business day to show how long to wait before reconciling.

    A row is late if loaded more than 24 hours after its event time, and early if loaded before it.
    """
    return quality.late_arrival_profile(*read_raw(spark, folder))


def _stage(validated: DataFrame, feed: Feed, output: str | None) -> DataFrame:
    spark = validated.sparkSession
    layout = StagingLayout(feed)
    path = output_path(spark, output, f"{feed.name}_clean")
    table = Table(spark, path, layout.schema, partition_by=layout.partition_by)
    return layout.clean(table.replace(layout.stored(validated)))
