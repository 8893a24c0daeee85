"""Accounts receivable: balances and aging for customers who buy on account.

Payments are posted to the payer's account, regardless of the order they reference. Rows with a null
timestamp or amount are dropped, and rows with a null `customer_id` are grouped into one account.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    trunc,
    when,
)

from tallygate.functions.money import TOTAL, total
from tallygate.functions.times import calendar_day
from tallygate.operators.reshape import union_all
from tallygate.plans.ledger import Ledger, filter_paid
from tallygate.rules import PAID, REFUND

AGING_BUCKET_DAYS = (30, 60, 90)

_ORDER = "ORDER"


def bookings(ledger: Ledger) -> DataFrame:
    """Return one entry per PAID order, PAID payment and refund, with its balance `change`."""
    orders = filter_paid(ledger.orders).select(
        "customer_id", "order_ts", lit(_ORDER), "amount"
    )
    payments = ledger.payments.filter(col("status").isin(PAID, REFUND))
    payments = payments.select("customer_id", "paid_ts", "status", -col("amount"))
    entries = union_all(
        df.toDF("customer_id", "ts", "kind", "change") for df in (orders, payments)
    )
    return entries.dropna(subset=["ts", "change"]).withColumn("day", calendar_day("ts"))


def monthly_statements(ledger: Ledger) -> DataFrame:
    """Return opening balance, activity totals and closing balance per customer and active month."""
    kind, change = col("kind"), col("change")
    grouped = bookings(ledger).groupBy(
        "customer_id", trunc("day", "month").alias("month")
    )
    aggs = {
        "ordered_amount": total(change, kind == _ORDER),
        "paid_amount": total(-change, kind == PAID),
        "refunded_amount": total(change, kind == REFUND),
    }
    totals = grouped.agg(
        total(change).alias("change"), *(aggs[name].alias(name) for name in aggs)
    )
    closing = (
        F.sum(change)
        .over(Window.partitionBy("customer_id").orderBy("month"))
        .cast(TOTAL)
    )
    opening = (closing - change).cast(TOTAL).alias("opening_balance")
    return totals.select(
        "customer_id", "month", opening, *aggs, closing.alias("closing_balance")
    )


def aging(
    ledger: Ledger, as_of: date, limits: Sequence[int] = AGING_BUCKET_DAYS
) -> DataFrame:
    """Split each nonzero balance at the end of `as_of` into aging buckets by order age.

    Payments are applied to the oldest orders first (FIFO), so the newest orders make up the
    outstanding balance. Cumulative order totals up to each of the ascending `limits`, in days, are
    therefore sufficient, which avoids a sort per account. Any balance in excess of all orders,
    which refunds can cause, goes into the oldest bucket.
    """
    age = datediff(lit(as_of), "day")
    change = col("change")
    is_billed = (col("kind") == _ORDER) & (change > 0)
    billed = array(*(total(change, is_billed & (age <= limit)) for limit in limits))
    accounts = (
        bookings(ledger)
        .filter(age >= 0)
        .groupBy("customer_id")
        .agg(total(change).alias("balance"), billed.alias("billed"))
        .filter(col("balance") != 0)
    )
    debt = greatest("balance", lit(0))
    owed = [lit(0), *(least(debt, col("billed")[i]) for i in range(len(limits))), debt]
    names = [*(f"owed_to_{limit}_days" for limit in limits), "owed_longer"]
    buckets = (
        (owed[i + 1] - owed[i]).cast(TOTAL).alias(name) for i, name in enumerate(names)
    )
    return accounts.select("customer_id", "balance", *buckets)


def find_misapplied_payments(ledger: Ledger) -> DataFrame:
    """Return PAID payments that likely reference the wrong order, with a `reason` column."""
    orders = ledger.orders.select(
        "order_id",
        "order_ts",
        col("customer_id").alias("order_customer_id"),
        col("status").alias("order_status"),
    )
    flagged = ledger.join_orders(orders).withColumn("reason", _misapplied_reason())
    return flagged.filter(isnotnull("reason")).select(
        "payment_id", "order_id", "customer_id", "order_customer_id", "amount", "reason"
    )


def _misapplied_reason() -> Column:
    """Return the first matching reason, or null. A null input never triggers a reason."""
    return (
        when(col("customer_id") != col("order_customer_id"), "other_payer")
        .when(col("order_status") != PAID, "order_not_due")
        .when(col("paid_ts") < col("order_ts"), "before_order")
    )
