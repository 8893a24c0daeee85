"""Many-to-many matching of orphan payments to unpaid orders with the same total.

Given enough items, some subset sums to any total by chance, so an exhaustive subset-sum search
would be both infeasible and meaningless. Instead, matching rules generate plausible sets.
Each rule scans all items and returns every set that meets its criteria.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from tallygate.functions.money import total
from tallygate.functions.text import normalize_id
from tallygate.functions.times import calendar_day, period_number, add_duration
from tallygate.operators.intervals import match_closest_pairs
from tallygate.operators.joins import skew_join
from tallygate.operators.pair_sums import find_unique_sum_pairs
from tallygate.operators.reshape import union_with_label
from tallygate.plans import item_sets, matching
from tallygate.plans.matching import MATCH_WINDOW, ORDER, PAYMENT, OpenItems, is_order
from tallygate.scratch import materialize

_ITEM_KEY = ["item_type", "item_id"]

# Maximum orders per set in `sole_explanations`; `paid_together` handles a full day's orders.
MAX_CONSECUTIVE_ORDERS = 4


def _unpivot_pairs(pairs: DataFrame, order: str, payment: str, name: str) -> DataFrame:
    """Unpivot each pair into two rows, with `item_type` and that side's value in column `name`."""
    sides = create_map(lit(ORDER), order, lit(PAYMENT), payment)
    return pairs.select(
        explode(sides).alias("item_type", name), col(order).alias("set_id")
    )


def unpaired_items(items: OpenItems, within: timedelta = MATCH_WINDOW) -> OpenItems:
    """Return the items with a positive amount that remain unmatched after one-to-one matching."""
    paired = _unpivot_pairs(
        matching.match_one_to_one(items, within), "order_id", "payment_id", "item_id"
    )
    positive_items = items.rows.filter(col("amount") > 0)
    return OpenItems(materialize(positive_items.join(paired, _ITEM_KEY, "left_anti")))


def _match_bundles_by_total(
    items: OpenItems, order_group: Column, within: timedelta
) -> DataFrame:
    """Match order and payment bundles by total and return their items, with a `set_id` per match.

    Payments are bundled by normalized order id or, if it is blank, by day and amount rounded down
    to a whole number. Bundles are matched like single items, by the gap between their earliest
    timestamps.
    """
    normalized_id = normalize_id("order_id")
    bundle_key = (
        when(is_order(), order_group)
        .when(normalized_id != "", concat(lit("id:"), normalized_id))
        .otherwise(concat_ws(":", calendar_day("ts"), floor("amount")))
    )
    members = items.rows.withColumn("id", bundle_key)
    bundles = members.groupBy("item_type", "id").agg(
        total("amount").alias("total"), F.min("ts").alias("ts")
    )
    pairs = match_closest_pairs(
        bundles.filter(is_order()), bundles.filter(~is_order()), ["total"], within
    )
    matched = _unpivot_pairs(pairs, "earlier_id", "later_id", "id")
    return skew_join(members, matched, ["item_type", "id"]).drop("id")


def paid_in_instalments(
    items: OpenItems, within: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Match single orders to payment bundles by total, assigning a `set_id`."""
    return _match_bundles_by_total(items, col("item_id"), within)


def paid_together(items: OpenItems, within: timedelta = MATCH_WINDOW) -> DataFrame:
    """Match a customer's same-day orders to payment bundles by total, assigning a `set_id`."""
    return _match_bundles_by_total(
        items, concat_ws(":", calendar_day("ts"), "customer_id"), within
    )


def sole_explanations(
    items: OpenItems,
    within: timedelta = MATCH_WINDOW,
    max_orders: int = MAX_CONSECUTIVE_ORDERS,
) -> DataFrame:
    """Match a customer's consecutive orders to the unique payment or payment pair with that total.

    The payments need not be adjacent or share any attributes. They must be the only single payment,
    or the only pair, with that total in the last order's time bucket and the next, because an
    ambiguous match could be coincidental. They must also follow that order by at most `within`.
    Overlapping sets are resolved by `item_sets.select_disjoint_sets`. Each matched item is
    returned with its `set_id`.
    """
    order_sets = item_sets.find_consecutive_sets(
        items.orders, ["customer_id"], max_orders, within
    )
    join_keys = {
        "bucket": period_number("last_ts", within),
        "total": _to_cents("total"),
    }
    order_sets = materialize(order_sets.withColumns(join_keys).dropna(subset="total"))

    period = period_number("ts", within)
    item = struct("ts", matching.item_label().alias("label"))
    payment_amounts = materialize(
        items.payments.withColumn("bucket", explode(array(period - 1, period)))
        .groupBy("bucket", _to_cents("amount").alias("value"))
        .agg(
            count("*").alias("count"),
            F.min(item).alias("one"),
            F.max(item).alias("other"),
        )
    )
    singles = (
        payment_amounts.filter("count = 1")
        .withColumnRenamed("value", "total")
        .drop("count")
    )
    pairs = find_unique_sum_pairs(payment_amounts, order_sets)
    for value_col, item_col in (("low", "one"), ("high", "other")):
        lookup = payment_amounts.select(
            "bucket", col("value").alias(value_col), item_col
        )
        pairs = pairs.join(lookup, ["bucket", value_col]).drop(value_col)

    payments = array_distinct(array("one", "other"))
    first_paid = array_min(payments["ts"])
    last_paid = array_max(payments["ts"])
    candidates = (
        skew_join(order_sets, singles.unionByName(pairs), ["bucket", "total"])
        .filter(
            (first_paid >= col("last_ts"))
            & (last_paid <= add_duration("last_ts", within))
        )
        .select(
            concat("items", payments["label"]).alias("items"),
            (unix_micros(last_paid) - unix_micros("first_ts")).alias("delay"),
        )
    )
    return item_sets.get_set_members(items, item_sets.select_disjoint_sets(candidates))


def _to_cents(amount_col: str) -> Column:
    return (col(amount_col) * 100).try_cast("long")


# Matching rules in priority order, from the strongest evidence to the weakest.
RULES = {
    "instalments": paid_in_instalments,
    "customer_day": paid_together,
    "sole_explanation": sole_explanations,
}


def many_to_many(items: OpenItems, within: timedelta = MATCH_WINDOW) -> DataFrame:
    """Return one row per item in a settlement: a set of orders and payments with equal totals.

    Only `unpaired_items` are considered. Each of the `RULES` runs on the items that earlier rules
    left unmatched, so an item belongs to at most one settlement.
    """
    remaining = unpaired_items(items, within)
    matches = {}
    for rule, find_sets in RULES.items():
        matches[rule] = materialize(find_sets(remaining, within))
        remaining = OpenItems(
            remaining.rows.join(matches[rule], _ITEM_KEY, "left_anti")
        )
    return item_sets.with_settlement_summary(
        union_with_label("rule", matches), ["rule"]
    )
