"""Queries that match orphan payments to unpaid orders."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans import accounts, matching, settlements
from tallygate.queries.common import read_ledger
from tallygate.sources.inputs import read_inputs


def _open_items(spark: SparkSession, folder: str) -> matching.OpenItems:
    return matching.OpenItems.of(read_ledger(spark, folder))


def repair_order_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate unpaid orders for orphans whose order id has a typo, wrong case or padding."""
    return matching.find_mistyped_order_ids(_open_items(spark, folder))


def match_orphans_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Match orphan payments to unpaid orders of the same amount, closest in time first.

    A payment must follow its order by at most an hour, and each item is matched at most once.
    """
    return matching.match_one_to_one(_open_items(spark, folder))


def match_split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find instalments that share an incorrect order id and together settle an unpaid order.

    All instalments must be paid within an hour of the order. A match is `ambiguous` if its
    instalments or its order also appear in another match.
    """
    return matching.split_payments(_open_items(spark, folder))


def match_many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of unmatched orphans and unpaid orders with equal totals, one row per member.

    `rule` identifies the matching rule: 'instalments' for payments towards one order,
    'customer_day' for payments covering a customer's orders for a whole day, or 'sole_explanation'
    for a unique match between a customer's consecutive orders and one or two payments in the next
    hour, regardless of their order references.
    """
    return settlements.many_to_many(_open_items(spark, folder))


def settle_account_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Match account customers' unreferenced transfers to their unpaid orders.

    Handles one transfer for several orders, instalments under different references, and both
    combined: up to six consecutive orders and six consecutive payments from one customer with
    exactly the same total, paid within 60 days. Returns one row per settlement member.
    """
    tables = read_inputs(spark, folder, "account_orders", "account_payments")
    return accounts.match_settlements(accounts.open_items(*tables))


def open_item_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Group related open items into cases, so that one ticket can cover each group.

    Items are related if they could be matched by amount and time, or have the same order id
    ignoring case and padding. Each case is a connected component of the resulting graph.
    """
    return matching.assign_cases(_open_items(spark, folder))
