"""Revenue tables, built from clean payments only."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tallygate.functions.money import TOTAL, get_decimal_scale, total
from tallygate.functions.times import calendar_day
from tallygate.operators.grouping import aggregate_in_bounded_tasks
from tallygate.operators.ordered import running_sum, scan
from tallygate.operators.reshape import union_all
from tallygate.plans.ledger import filter_paid
from tallygate.rules import AMOUNT_METRIC, COUNT_METRIC, PAID, REFUND
from tallygate.scratch import materialize


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Compute gross revenue per UTC day, including orphan payments. Refunds are not subtracted."""
    return (
        filter_paid(payments)
        .groupBy(calendar_day("paid_ts").alias("day"))
        .agg(total("amount").alias("paid_amount"), count("*").alias("paid_count"))
    )


def revenue_from_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive `daily_revenue` from the payment side of the daily metrics to avoid an extra scan."""

    def sum_payment_metric(metric_name: str) -> Column:
        scale = get_decimal_scale(metrics, "system_a_value")
        return total("system_a_value", col("metric_name") == metric_name, scale)

    return (
        metrics.groupBy(*by, col("metric_date").alias("day"))
        .agg(
            sum_payment_metric(AMOUNT_METRIC).alias("paid_amount"),
            sum_payment_metric(COUNT_METRIC).cast("long").alias("paid_count"),
        )
        .filter(col("paid_count") > 0)
    )


def _paid_orders_per_day(payments: DataFrame) -> DataFrame:
    """Count distinct paid orders per `day`, plus first occurrences within the month and overall.

    Unlike distinct counts, first-occurrence counts are additive across days.
    """

    def with_previous_day(df: DataFrame) -> DataFrame:
        previous_day = lag("day").over(Window.partitionBy("order_id").orderBy("day"))
        return df.distinct().withColumn("previous", previous_day)

    order_days = (
        filter_paid(payments).filter(col("order_id") != "").select("order_id", "day")
    )
    is_first = isnull("previous")
    is_first_in_month = is_first | (col("previous") < trunc("day", "month"))
    return (
        aggregate_in_bounded_tasks(order_days, ["order_id"], with_previous_day)
        .groupBy("day")
        .agg(
            count("*").alias("day_orders"),
            count_if(is_first_in_month).alias("month_orders"),
            count_if(is_first).alias("total_orders"),
        )
    )


def net_revenue(payments: DataFrame) -> DataFrame:
    """Roll up gross revenue, refunds, net revenue and paid orders by day, month and grand total."""
    transactions = materialize(
        payments.filter(col("status").isin(PAID, REFUND)).select(
            "order_id", "status", "amount", calendar_day("paid_ts").alias("day")
        )
    )
    status_totals = transactions.groupBy("day", "status").agg(
        total("amount").alias("amount"), count("*").alias("payments")
    )

    def count_payments(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("payments"))))

    is_paid = col("status") == PAID
    gross = total("amount", is_paid)
    refunded = total("amount", ~is_paid)
    order_count = (
        when(grouping("day") == 0, F.sum("day_orders"))
        .when(grouping("month") == 0, F.sum("month_orders"))
        .otherwise(F.sum("total_orders"))
    )
    rolled_up = (
        union_all([status_totals, _paid_orders_per_day(transactions)])
        .withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            gross.alias("gross_amount"),
            count_payments(is_paid).alias("paid_count"),
            refunded.alias("refund_amount"),
            count_payments(~is_paid).alias("refund_count"),
            (gross + refunded).cast(TOTAL).alias("net_amount"),
            zeroifnull(order_count).alias("paid_orders"),
        )
    )
    grain = (
        when(isnotnull("day"), "day")
        .when(isnotnull("month"), "month")
        .otherwise("total")
    )
    month_label = date_format("month", "yyyy-MM")
    period = coalesce(col("day").cast("string"), month_label, lit("all"))
    return rolled_up.select(grain.alias("grain"), period.alias("period"), "*").drop(
        "month", "day"
    )


def monetary_unit_sample(payments: DataFrame, interval: Decimal) -> DataFrame:
    """Sample the payments at which cumulative revenue reaches a multiple of `interval`.

    `hits` is the number of multiples a payment covers. Every monetary unit is equally likely to be
    selected, so a payment's selection probability grows with its amount.
    """
    revenue = filter_paid(payments).filter(col("amount") > 0)
    cumulative = scan(
        revenue.select("payment_id", "order_id", "paid_ts", "amount"),
        [],
        ["paid_ts", "payment_id"],
        running_amount=running_sum("amount"),
    )

    def count_intervals(amount: Column) -> Column:
        return call_function("div", amount, lit(interval))

    cumsum = col("running_amount").cast(TOTAL)
    hits = count_intervals(cumsum) - count_intervals(cumsum - col("amount"))
    return cumulative.withColumns({"running_amount": cumsum, "hits": hits}).filter(
        col("hits") > 0
    )
