"""Open-item settlement for customers who buy on account, whose payments identify the payer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, unix_micros

from tallygate.functions.times import DAY
from tallygate.operators.intervals import match_closest_pairs
from tallygate.operators.reshape import union_with_label
from tallygate.plans import item_sets
from tallygate.plans.ledger import Ledger
from tallygate.plans.matching import ORDER, PAYMENT, OpenItems, is_order
from tallygate.scratch import materialize

PAYMENT_TERM = 60 * DAY
MAX_ITEMS_PER_SIDE = 6


def open_items(orders: DataFrame, payments: DataFrame) -> OpenItems:
    """Return unpaid orders and orphan payments with a customer, timestamp and positive amount."""

    def to_items(df: DataFrame, id_col: str, ts_col: str) -> DataFrame:
        item_cols = col(id_col).cast("string").alias("item_id"), col(ts_col).alias("ts")
        return (
            df.select(*item_cols, "customer_id", "amount").dropna().filter("amount > 0")
        )

    orphan_payments, unpaid_orders = Ledger(orders, payments).open_items()
    items_by_type = {
        PAYMENT: to_items(orphan_payments, "payment_id", "paid_ts"),
        ORDER: to_items(unpaid_orders, "order_id", "order_ts"),
    }
    return OpenItems(materialize(union_with_label("item_type", items_by_type)))


def match_settlements(
    items: OpenItems,
    payment_term: timedelta = PAYMENT_TERM,
    max_items: int = MAX_ITEMS_PER_SIDE,
) -> DataFrame:
    """Match a customer's consecutive orders to consecutive payments, one row per settled item.

    Each side has up to `max_items` items, the totals match exactly, and the first payment follows
    the last order within `payment_term`. Among sets with the same total, the closest in time are
    paired. Overlapping settlements are resolved by fewest items, then by shortest delay.
    """
    keys = ["item_type", "customer_id"]
    consecutive_sets = materialize(
        item_sets.find_consecutive_sets(items.rows, keys, max_items, payment_term)
    )
    order_sets = consecutive_sets.filter(is_order()).withColumnRenamed("last_ts", "ts")
    payment_sets = consecutive_sets.filter(~is_order()).withColumnRenamed(
        "first_ts", "ts"
    )
    sides = (
        side.withColumnRenamed("items", "id") for side in (order_sets, payment_sets)
    )
    candidates = match_closest_pairs(
        *sides, ["customer_id", "total"], payment_term
    ).select(
        concat("earlier_id", "later_id").alias("items"),
        (unix_micros("later_ts") - unix_micros("earlier_ts")).alias("delay"),
    )
    settled_items = item_sets.get_set_members(
        items, item_sets.select_disjoint_sets(candidates)
    )
    return item_sets.with_settlement_summary(settled_items, ["customer_id"])
