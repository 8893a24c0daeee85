"""Analysis of drift, the difference between daily payment and order totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tallygate.functions.money import AMOUNT, TOTAL, total
from tallygate.functions.times import calendar_day
from tallygate.operators.reshape import fill_calendar
from tallygate.plans.ledger import Ledger
from tallygate.plans.reconcile import (
    EXACT,
    amount_delta,
    with_mismatch_key,
    daily_metrics,
    daily_totals,
    flag_suppressed,
)
from tallygate.plans.revenue import daily_revenue
from tallygate.rules import AMOUNT_METRIC, COUNT_METRIC, PAID

CAUSES = (
    "orphan_amount",
    "wrong_status_amount",
    "moved_in_amount",
    "moved_out_amount",
    "unpaid_amount",
    "amount_gap",
)


def _metric_passes(delta: Column, order_amount_col: str) -> Column:
    is_amount = col("metric_name") == AMOUNT_METRIC
    return when(is_amount, EXACT.allows(delta, order_amount_col)).otherwise(delta == 0)


def root_causes(ledger: Ledger) -> DataFrame:
    """Break down each day's `delta` into the `CAUSES` columns, which sum to it exactly.

    Payments are pre-aggregated by order and day, so even a hot order key contributes only one row
    per calendar day to the join. Each joined row posts to up to three causes.
    """
    group_cols = ["order_id", calendar_day("paid_ts").alias("paid_day")]
    payments = ledger.paid_payments.groupBy(*group_cols).agg(
        total("amount").alias("received")
    )
    orders = ledger.orders.select(
        "order_id", "status", "amount", calendar_day("order_ts").alias("order_day")
    )
    day_rank = row_number().over(Window.partitionBy("order_id").orderBy("paid_day"))
    joined = payments.withColumn("nth_day", day_rank).join(orders, "order_id", "full")

    is_due = col("status") == PAID
    is_cross_day = col("paid_day") != col("order_day")
    received = coalesce("received", lit(0))
    amount_due = when(col("nth_day") > 1, 0).otherwise(col("amount"))
    payment_cause = (
        when(isnull("status"), "orphan_amount")
        .when(~is_due, "wrong_status_amount")
        .when(is_cross_day, "moved_in_amount")
    )
    order_cause = when(isnull("paid_day"), "unpaid_amount").otherwise("amount_gap")

    def build_posting(day_col: str, cause: Column, amount: Column) -> Column:
        value = amount.cast(TOTAL).alias("value")
        return struct(col(day_col).alias("day"), cause.alias("cause"), value)

    postings = array(
        build_posting("paid_day", payment_cause, received),
        build_posting(
            "order_day", when(is_due & is_cross_day, "moved_out_amount"), -received
        ),
        build_posting("order_day", when(is_due, order_cause), received - amount_due),
    )
    cause_totals = (
        total("value", col("cause") == cause).alias(cause) for cause in CAUSES
    )
    return (
        joined.select(inline(postings))
        .dropna(subset=["day", "cause"])
        .groupBy("day")
        .agg(total("value").alias("delta"), *cause_totals)
    )


def top_orders(ledger: Ledger, limit_per_day: int = 5) -> DataFrame:
    """Return the order ids that contribute most to drift on each day whose amount metric fails."""
    deltas = daily_totals(ledger, within=["order_id"]).withColumn(
        "contribution", amount_delta()
    )
    failed_days = (
        deltas.groupBy("day")
        .agg(
            total("contribution").alias("day_delta"), total("b_amount").alias("ordered")
        )
        .filter(~EXACT.allows("day_delta", "ordered"))
    )
    # Spark applies the rank limit in each task before the shuffle, so a skewed day is safe.
    rank_window = Window.partitionBy("day").orderBy(
        F.abs("contribution").desc(), "order_id"
    )
    return (
        deltas.filter(col("contribution") != 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit_per_day)
        .join(failed_days, "day")
        .select(
            "day",
            "position",
            "order_id",
            col("a_amount").alias("payment_amount"),
            col("b_amount").cast(AMOUNT).alias("order_amount"),
            "contribution",
            "day_delta",
        )
    )


def offsetting_breaks(ledger: Ledger) -> DataFrame:
    """Find daily metrics that pass even though some order ids don't reconcile on that day."""

    def build_metric_gap(metric_name: str, gap: Column) -> Column:
        return struct(
            lit(metric_name).alias("metric_name"), gap.cast(TOTAL).alias("gap")
        )

    gaps = array(
        build_metric_gap(AMOUNT_METRIC, amount_delta()),
        build_metric_gap(COUNT_METRIC, col("a_count") - col("b_count")),
    )
    gap = col("gap")
    return (
        daily_totals(ledger, within=["order_id"])
        .select(col("day").alias("metric_date"), "b_amount", inline(gaps))
        .groupBy("metric_date", "metric_name")
        .agg(
            count_if(gap != 0).alias("broken_ids"),
            total(gap, gap > 0).alias("surplus"),
            total(-gap, gap < 0).alias("shortfall"),
            total("b_amount").alias("ordered"),
        )
        .filter(col("broken_ids") > 0)
        .filter(_metric_passes(col("surplus") - col("shortfall"), "ordered"))
        .drop("ordered")
    )


def metrics_after_suppression(
    ledger: Ledger, exceptions: DataFrame, as_of: datetime
) -> DataFrame:
    """Re-evaluate each daily metric, excluding orphan payments with an unexpired exception."""
    suppressed_orphans = flag_suppressed(
        with_mismatch_key(ledger.orphans()), exceptions, as_of
    ).filter("suppressed")
    totals = daily_totals(ledger).join(daily_revenue(suppressed_orphans), "day", "left")
    is_amount = col("metric_name") == AMOUNT_METRIC
    orphan_value = when(is_amount, col("paid_amount")).otherwise(col("paid_count"))
    suppressed_value = coalesce(orphan_value, lit(0)).cast(TOTAL)
    remaining_delta = (col("delta") - suppressed_value).cast(TOTAL)
    return daily_metrics(totals, keep=["paid_amount", "paid_count"]).select(
        "metric_date",
        "metric_name",
        "delta",
        "passed",
        suppressed_value.alias("suppressed_value"),
        remaining_delta.alias("remaining_delta"),
        _metric_passes(remaining_delta, "system_b_value").alias("passed_after"),
    )


def cumulative(totals: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and running drift and the drift streak, filling date gaps.

    The unpartitioned window processes only one row per calendar day, regardless of feed size.
    """
    day_window = Window.orderBy("day")
    last_balanced_day = coalesce(
        F.max(when(col("delta") == 0, col("day"))).over(day_window),
        date_sub(F.min("day").over(day_window), 1),
    )
    return fill_calendar(
        totals.select("day", amount_delta().alias("delta"))
    ).withColumns(
        {
            "week_delta": F.sum("delta")
            .over(day_window.rowsBetween(-6, 0))
            .cast(TOTAL),
            "running_delta": F.sum("delta").over(day_window).cast(TOTAL),
            "drift_streak": datediff("day", last_balanced_day),
        }
    )
