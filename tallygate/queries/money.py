"""Queries for revenue, order balances and customer balances."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans import balances, receivables, revenue
from tallygate.queries.common import (
    AS_OF,
    publish,
    read_accounts,
    read_ledger,
    read_payments,
)
from tallygate.rules import PAID

AUDIT_INTERVAL = Decimal("10000.00")


def revenue_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the table of gross revenue per UTC day."""
    daily_revenue = revenue.daily_revenue(read_payments(spark, folder, PAID))
    return publish(daily_revenue, "fact_revenue_daily", output)


def net_revenue_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the table of revenue net of refunds, per day, per month and in total."""
    return publish(
        revenue.net_revenue(read_payments(spark, folder)), "net_revenue", output
    )


def audit_sample(
    spark: SparkSession, folder: str, interval: Decimal = AUDIT_INTERVAL
) -> DataFrame:
    """Return a deterministic monetary unit sample for audit, one selection per `interval` paid."""
    return revenue.monetary_unit_sample(read_payments(spark, folder, PAID), interval)


def unpaid_orders(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return orders marked PAID that have no payment, with their age in days."""
    return balances.aged_unpaid_orders(
        read_ledger(spark, folder), as_of.astimezone(UTC).date()
    )


def order_level_recon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount due, amount paid and difference for each order id.

    The outcome is 'order_missing', 'order_not_paid', 'unpaid', 'underpaid', 'overpaid' or
    'matched'. Refunds are ignored, so the differences add up to the total drift.
    """
    return balances.order_balances(read_ledger(spark, folder))


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order total, payment total and peak outstanding balance."""
    return balances.customer_balances(read_ledger(spark, folder))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that duplicate another's order and amount within ten minutes under a new id."""
    return balances.find_double_charges(read_payments(spark, folder, PAID))


def over_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Find refunds after which an order's refunded total exceeds its paid total."""
    return balances.find_over_refunds(read_payments(spark, folder))


def account_statements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build each account customer's monthly statements: balances, orders, payments and refunds."""
    statements = receivables.monthly_statements(read_accounts(spark, folder))
    return publish(statements, "account_statements", output)


def receivables_aging(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each account customer's receivables in 30, 60, 90 and over-90-day aging buckets.

    Payments are applied to the oldest orders first (FIFO), so unreferenced transfers are included.
    A negative balance is a customer credit.
    """
    return receivables.aging(read_accounts(spark, folder), as_of.astimezone(UTC).date())


def misapplied_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find account payments that reference an existing order but are unlikely to belong to it.

    The reason is 'other_payer', 'order_not_due' (the order isn't PAID) or 'before_order'.
    """
    return receivables.find_misapplied_payments(read_accounts(spark, folder))
