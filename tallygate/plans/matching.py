"""Match open items: payments without an order, and orders without a payment."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    struct,
    when,
)

from tallygate.functions.money import AMOUNT, TOTAL, total
from tallygate.functions.text import normalize_id
from tallygate.functions.times import HOUR, calendar_day, seconds_between, add_duration
from tallygate.operators.components import connected_components
from tallygate.operators.intervals import (
    match_closest_pairs,
    interval_join,
    assign_chain_ids,
)
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import flag_duplicates
from tallygate.operators.reshape import union_with_label
from tallygate.operators.similarity import find_pairs_within_one_edit
from tallygate.plans.ledger import Ledger
from tallygate.scratch import materialize

ORDER, PAYMENT = "order", "payment"

# Maximum delay from order to payment when matching without a shared id.
MATCH_WINDOW = HOUR


def is_order() -> Column:
    """Return true for an unpaid order and false for an orphan payment."""
    return col("item_type") == ORDER


def item_label() -> Column:
    """Return an open item's label, which is unique across both item types."""
    return concat_ws(":", "item_type", "item_id")


def signed_amount() -> Column:
    """Return an open item's amount, positive for payments and negative for orders."""
    return when(is_order(), -col("amount")).otherwise(col("amount"))


@dataclass(frozen=True)
class OpenItems:
    """Orphan payments and unpaid orders.

    Columns are `item_type`, `item_id`, `order_id`, `ts`, `amount` and, for orders, `customer_id`.
    """

    rows: DataFrame

    @classmethod
    def of(cls, ledger: Ledger) -> "OpenItems":
        """Find and materialize a ledger's open items."""

        def to_items(
            df: DataFrame, key_col: str, ts_col: str, *extra_cols: str
        ) -> DataFrame:
            item_id = col(key_col).alias("item_id")
            return df.select(
                item_id, "order_id", col(ts_col).alias("ts"), "amount", *extra_cols
            )

        orphans, unpaid_orders = ledger.open_items()
        items_by_type = {
            PAYMENT: to_items(orphans, "payment_id", "paid_ts"),
            ORDER: to_items(unpaid_orders, "order_id", "order_ts", "customer_id"),
        }
        return cls(materialize(union_with_label("item_type", items_by_type)))

    @property
    def orders(self) -> DataFrame:
        return self.rows.filter(is_order())

    @property
    def payments(self) -> DataFrame:
        return self.rows.filter(~is_order())


def find_mistyped_order_ids(items: OpenItems) -> DataFrame:
    """Find all orphan and unpaid order pairs whose normalized order ids are within one edit."""
    payments = items.payments.select(
        normalize_id("order_id").alias("stated"), struct("*").alias("payment")
    ).filter(col("stated") != "")
    orders = items.orders.select(
        normalize_id("order_id").alias("actual"), struct("*").alias("order")
    ).filter(col("actual") != "")
    similar_ids = find_pairs_within_one_edit(payments, "stated", orders, "actual")
    return skew_join(
        payments, skew_join(orders, similar_ids, ["actual"]), ["stated"]
    ).select(
        col("payment.item_id").alias("payment_id"),
        "order.order_id",
        col("payment.order_id").alias("stated_order_id"),
        "edit_distance",
        (col("payment.amount") == col("order.amount")).alias("same_amount"),
        (calendar_day("payment.ts") == calendar_day("order.ts")).alias("same_day"),
    )


def match_one_to_one(
    items: OpenItems, max_delay: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Match orphans one-to-one with unpaid orders of the same amount, closest in time first."""
    orders, payments = (
        df.withColumnRenamed("item_id", "id") for df in (items.orders, items.payments)
    )
    return match_closest_pairs(orders, payments, ["amount"], max_delay).select(
        col("later_id").alias("payment_id"),
        col("earlier_id").alias("order_id"),
        "amount",
        seconds_between("earlier_ts", "later_ts").alias("gap_seconds"),
    )


def split_payments(items: OpenItems, max_delay: timedelta = MATCH_WINDOW) -> DataFrame:
    """Match orphans sharing an incorrect order id to each unpaid order that their sum settles."""
    instalments = (
        items.payments.filter(col("order_id") != "")
        .groupBy(col("order_id").alias("stated_order_id"))
        .agg(
            total("amount").alias("amount"),
            count("*").alias("payment_count"),
            F.min("ts").alias("first_paid_ts"),
            F.max("ts").alias("last_paid_ts"),
        )
        .filter(col("payment_count") > 1)
    )
    # The order must precede the first instalment and be within `max_delay` of the last.
    match_intervals = instalments.select(
        "amount",
        struct(
            "stated_order_id", "payment_count", "first_paid_ts", "last_paid_ts"
        ).alias("id"),
        add_duration("last_paid_ts", -max_delay).alias("start"),
        col("first_paid_ts").alias("end"),
    )
    orders = items.orders.select(
        col("amount").cast(TOTAL), col("item_id").alias("id"), "ts"
    )
    return interval_join(match_intervals, orders, ["amount"]).select(
        "interval_id.stated_order_id",
        col("point_id").alias("order_id"),
        col("amount").cast(AMOUNT),
        "interval_id.payment_count",
        "interval_id.first_paid_ts",
        "interval_id.last_paid_ts",
        (greatest("points_in_interval", "intervals_on_point") > 1).alias("ambiguous"),
    )


def _connected_chains(members: DataFrame) -> DataFrame:
    """Return the connected `component` of each `chain` with an order id shared by several items."""
    ids = members.select("chain", normalize_id("order_id").alias("id")).filter(
        col("id") != ""
    )
    shared_ids = flag_duplicates(ids, ["id"]).filter("is_repeated")
    memberships = shared_ids.select("chain", concat(lit("id:"), "id")).toDF(
        "item", "group"
    )
    return connected_components(memberships).withColumnRenamed("item", "chain")


def assign_cases(items: OpenItems, max_delay: timedelta = MATCH_WINDOW) -> DataFrame:
    """Assign each open item to a case: all items connected by amount and time, or by order id.

    Time-based chains of any length are resolved in timestamp order. Only the few order ids that
    link those chains need a connected components search.
    """
    labelled = items.rows.withColumn("id", item_label())
    chain_id = concat_ws(":", lit("chain"), "amount", "chain").alias("chain")
    members = materialize(
        assign_chain_ids(labelled, ["amount"], is_order(), max_delay).select(
            *items.rows.columns, chain_id
        )
    )
    chains = materialize(
        members.groupBy("chain")
        .agg(
            F.min(item_label()).alias("first_item"),
            count("*").alias("size"),
            total(signed_amount()).alias("balance"),
        )
        .join(_connected_chains(members), "chain", "left")
        .withColumn("component", coalesce("component", "chain"))
    )
    case_summaries = chains.groupBy("component").agg(
        F.min("first_item").alias("case_id"),
        F.sum("size").alias("case_size"),
        total("balance").alias("case_balance"),
    )
    return skew_join(
        members, skew_join(chains, case_summaries, ["component"]), ["chain"]
    ).select("item_type", "item_id", "case_id", "case_size", "case_balance")
