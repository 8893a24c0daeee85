"""Balances and discrepancies per order, customer and payment that daily totals do not reveal."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallygate.functions.money import TOTAL, total
from tallygate.functions.times import calendar_day, seconds_between, add_duration
from tallygate.operators.ordered import next_value, previous_value, running_sum, scan
from tallygate.plans.ledger import Ledger, filter_paid
from tallygate.rules import PAID, REFUND
from tallygate.scratch import materialize


def aged_unpaid_orders(ledger: Ledger, today: date) -> DataFrame:
    """Return orders marked PAID that have no PAID payment, with their age in UTC days."""
    is_paid = col("status") == PAID
    payment_counts = ledger.payments.groupBy(*ledger.order_key).agg(
        count_if(is_paid).alias("paid_count"),
        count_if(~is_paid).alias("other_payment_count"),
    )
    return (
        filter_paid(ledger.orders)
        .join(payment_counts, ledger.order_key, "left")
        .fillna({"paid_count": 0, "other_payment_count": 0})
        .filter(col("paid_count") == 0)
        .withColumn("age_days", datediff(lit(today), calendar_day("order_ts")))
        .drop("status", "paid_count")
    )


def order_balances(ledger: Ledger) -> DataFrame:
    """Compare amounts due and paid for each order id that has either, and assign an `outcome`."""
    payment_totals = ledger.paid_payments.groupBy("order_id").agg(
        total("amount").alias("paid_amount"), count("*").alias("payment_count")
    )
    orders = ledger.orders.select(
        "order_id",
        col("status").alias("order_status"),
        col("amount").alias("order_amount"),
    )
    is_due = col("order_status") == PAID
    amount_due = when(is_due, col("order_amount")).otherwise(0)
    difference = (col("paid_amount") - amount_due).cast(TOTAL)
    outcome = (
        when(isnull("order_status"), "order_missing")
        .when(~is_due, "order_not_paid")
        .when(col("payment_count") == 0, "unpaid")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
        .otherwise("matched")
    )
    return (
        orders.join(payment_totals, "order_id", "full")
        .fillna({"paid_amount": 0, "payment_count": 0})
        .filter(is_due | (col("payment_count") > 0))
        .withColumns({"difference": difference, "outcome": outcome})
    )


def customer_balances(ledger: Ledger) -> DataFrame:
    """Return each customer's ordered and paid totals, balance, and peak balance with its time."""
    debits = filter_paid(ledger.orders).select(
        "customer_id",
        col("order_ts").alias("ts"),
        xxhash64("order_id").alias("entry"),
        lit(True).alias("is_order"),
        col("amount").alias("change"),
    )
    credits = ledger.join_orders(
        ledger.orders.select("order_id", "customer_id")
    ).select(
        "customer_id",
        col("paid_ts").alias("ts"),
        xxhash64("payment_id").alias("entry"),
        lit(False).alias("is_order"),
        (-col("amount")).alias("change"),
    )
    running_balances = scan(
        materialize(debits.unionByName(credits)),
        ["customer_id"],
        ["ts", "entry"],
        owed=running_sum("change"),
        next_ts=next_value("ts"),
    )
    # Entries with the same timestamp apply together, so only the last one has a valid balance.
    is_last_at_ts = ~col("next_ts").eqNullSafe(col("ts"))
    peak = F.min(when(is_last_at_ts, struct((-col("owed")).alias("credit"), "ts")))
    return running_balances.groupBy("customer_id").agg(
        total("change", col("is_order")).alias("ordered_amount"),
        total(-col("change"), ~col("is_order")).alias("paid_amount"),
        total("change").alias("balance"),
        (-peak["credit"]).cast(TOTAL).alias("peak_balance"),
        peak["ts"].alias("peak_ts"),
    )


def find_double_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return PAID payments within `max_gap` of a previous one with the same order and amount."""
    columns = ["payment_id", "order_id", "paid_ts", "amount"]
    charges = filter_paid(payments).filter(col("order_id") != "").select(*columns)
    previous_payment = previous_value(struct("payment_id", "paid_ts"))
    return (
        scan(
            charges,
            ["order_id", "amount"],
            ["paid_ts", "payment_id"],
            before=previous_payment,
        )
        .filter(col("paid_ts") <= add_duration("before.paid_ts", max_gap))
        .select(
            *columns,
            col("before.payment_id").alias("previous_payment_id"),
            seconds_between("before.paid_ts", "paid_ts").alias("gap_seconds"),
        )
    )


def find_over_refunds(payments: DataFrame) -> DataFrame:
    """Return refunds after which an order's cumulative refunds exceed its cumulative payments."""
    columns = ["payment_id", "order_id", "paid_ts", "amount"]
    is_refund = col("status") == REFUND
    is_balance_check = col("is_reading")
    # Emit each refund twice: once to apply its amount, and once to check the balance after all
    # entries with the same timestamp.
    balance_check_flags = when(is_refund, lit([False, True])).otherwise(lit([False]))
    timeline = (
        payments.filter(col("status").isin(PAID, REFUND) & (col("order_id") != ""))
        .select(*columns, "status")
        .withColumn("is_reading", explode(balance_check_flags))
    )
    running_totals = scan(
        timeline,
        ["order_id"],
        ["paid_ts", "is_reading", "payment_id"],
        paid_so_far=running_sum(when(~is_refund, col("amount")).otherwise(0)),
        refunded_so_far=running_sum(
            when(is_refund & ~is_balance_check, col("amount")).otherwise(0)
        ),
    )
    balance = col("paid_so_far") + col("refunded_so_far")
    return running_totals.filter(is_balance_check & (balance < 0)).select(
        *columns,
        col("paid_so_far").cast(TOTAL),
        col("refunded_so_far").cast(TOTAL),
        balance.cast(TOTAL).alias("balance"),
    )
