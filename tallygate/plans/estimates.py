"""Approximate feed statistics, computed from sketches to avoid full shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_format, explode, lit, upper

from tallygate.functions.money import AMOUNT
from tallygate.functions.times import calendar_month, seconds_between
from tallygate.operators import sketches
from tallygate.operators.reshape import union_with_label
from tallygate.plans.ledger import Ledger, filter_paid
from tallygate.plans.staging import drop_blank_keys
from tallygate.rules import PAID, PAYMENTS, Feed


def _ids(raw: DataFrame, id_col: str) -> DataFrame:
    return raw.filter(col(id_col) != "")


def monthly_key_sketches(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build a distinct-count sketch per load month for each of a feed's two id columns."""
    group_cols = [calendar_month("loaded_ts").alias("month")]
    id_cols = (feed.key, feed.ref)
    column_sketches = {
        c: sketches.distinct_sketches(_ids(raw, c), c, group_cols) for c in id_cols
    }
    return union_with_label("column_name", column_sketches)


def key_cardinalities(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per month and overall ('all') from both feeds' monthly sketches."""
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return sketches.distinct_estimates(
        monthly_sketches.withColumn("period", periods),
        ["feed", "column_name", "period"],
    )


def amount_quantiles(
    clean: DataFrame, feed: Feed, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate monthly percentiles of a feed's PAID amounts."""
    paid_df = filter_paid(clean).withColumn("month", calendar_month(feed.time))
    cents = (col("amount") * 100).cast("long")
    amount = (col("quantile").cast("decimal(20,0)") / 100).cast(AMOUNT)
    return sketches.quantiles(paid_df, cents, ["month"], percentiles).select(
        "month", "percentile", "row_count", amount.alias("amount")
    )


def payment_lag_percentiles(
    ledger: Ledger, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of PAID order to PAID payment lag, in seconds, per payment month."""
    lags = ledger.join_orders(
        filter_paid(ledger.orders).select("order_id", "order_ts")
    ).select(
        calendar_month("paid_ts").alias("month"),
        seconds_between("order_ts", "paid_ts").alias("lag"),
    )
    return sketches.quantiles(lags, "lag", ["month"], percentiles).select(
        "month",
        "percentile",
        col("row_count").alias("payment_count"),
        col("quantile").alias("lag_seconds"),
    )


def frequent_ids(raw: DataFrame, feed: Feed, one_in: int = 200) -> DataFrame:
    """Find values that occur in at least 1 in `one_in` rows of either of a feed's id columns."""
    heavy_hitters = {
        c: sketches.frequent_values(raw, c, one_in) for c in (feed.key, feed.ref)
    }
    return union_with_label("column_name", heavy_hitters).withColumnsRenamed(
        {"value": "key_value", "occurrences": "count_estimate"}
    )


def order_id_overlap(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct order ids in each feed, in both, and in only one."""
    order_sketch, payment_sketch = (
        sketches.set_sketch(_ids(raw, "order_id"), "order_id")
        for raw in (orders_raw, payments_raw)
    )
    return sketches.set_overlap(order_sketch, payment_sketch).toDF(
        "order_keys",
        "payment_keys",
        "shared_keys",
        "only_in_orders",
        "only_in_payments",
    )


def find_definite_orphans(
    payments_raw: DataFrame, order_filter: sketches.KeyFilter
) -> DataFrame:
    """Count raw PAID payment rows per order id that is definitely absent from `order_filter`."""
    paid_payments = _ids(drop_blank_keys(payments_raw, PAYMENTS), "order_id").filter(
        upper("status") == PAID
    )
    return (
        order_filter.certainly_absent(paid_payments, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_rows"),
            F.min("payment_id").alias("example_payment_id"),
        )
    )
