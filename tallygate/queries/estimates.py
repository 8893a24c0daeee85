"""Approximate queries that run at a fraction of the cost of exact ones."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.sketches import KeyFilter
from tallygate.plans import estimates, staging
from tallygate.plans.quality import apply_per_feed
from tallygate.queries.common import new_version_path, publish, read_ledger, read_raw
from tallygate.rules import ORDERS


def approx_distinct_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct ids per raw id column and month, merging stored sketches for the total."""
    sketches = apply_per_feed(estimates.monthly_key_sketches, *read_raw(spark, folder))
    return estimates.key_cardinalities(publish(sketches, "key_sketches", output))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly amount percentiles per feed to reveal shifts that totals would hide."""
    ledger = read_ledger(spark, folder)
    return apply_per_feed(
        estimates.amount_quantiles, ledger.orders, ledger.paid_payments
    )


def approx_payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of order-to-payment lag, for sizing matching windows."""
    return estimates.payment_lag_percentiles(read_ledger(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys, such as placeholder ids, that make up at least 0.5% of a raw id column."""
    return apply_per_feed(estimates.frequent_ids, *read_raw(spark, folder))


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the order id overlap between the two raw feeds without joining them."""
    return estimates.order_id_overlap(*read_raw(spark, folder))


def approx_orphan_screen(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pre-screen payments for unknown order ids. Every id returned is definitely missing.

    Payments are checked against a stored Bloom filter of order ids, so about 1% of missing ids go
    undetected. Each call writes a new version of the filter to `output`.
    """
    orders_raw, payments_raw = read_raw(spark, folder)
    orders = staging.drop_blank_keys(orders_raw, ORDERS)
    bloom_filter = KeyFilter.build(
        orders, "order_id", new_version_path(spark, output, "order_ids")
    )
    return estimates.find_definite_orphans(payments_raw, bloom_filter)
