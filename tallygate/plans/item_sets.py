"""Generate candidate sets of open items and select non-overlapping ones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tallygate.functions.money import TOTAL, total
from tallygate.functions.times import add_duration
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import running_count, scan
from tallygate.operators.reshape import union_all
from tallygate.plans.matching import OpenItems, is_order, item_label
from tallygate.scratch import materialize


def find_consecutive_sets(
    items: DataFrame, keys: Sequence[str], max_size: int, max_span: timedelta
) -> DataFrame:
    """Find all sets of up to `max_size` consecutive items per group that span at most `max_span`.

    Each row has the keys, the item labels in `items`, their `total`, `first_ts` and `last_ts`.
    """
    numbered_items = scan(items, keys, ["ts", "item_id"], place=running_count())
    start = explode(sequence(greatest(lit(1), col("place") - max_size + 1), "place"))
    member = struct("place", "ts", "amount", item_label().alias("label"))
    sliding_windows = (
        numbered_items.withColumn("start", start)
        .groupBy(*keys, "start")
        .agg(sort_array(collect_list(member)).alias("stretch"))
        .withColumn("length", explode(sequence(lit(1), size("stretch"))))
        .withColumn("run", F.slice("stretch", 1, col("length")))
    )
    set_sum = aggregate(
        "run.amount", lit(0).cast(TOTAL), lambda acc, x: (acc + x).cast(TOTAL)
    )
    return sliding_windows.select(
        *keys,
        col("run.label").alias("items"),
        set_sum.alias("total"),
        array_min("run.ts").alias("first_ts"),
        array_max("run.ts").alias("last_ts"),
    ).filter(col("last_ts") <= add_duration("first_ts", max_span))


def select_disjoint_sets(candidates: DataFrame) -> DataFrame:
    """Greedily select disjoint sets of `items`, ranked by ascending size, `delay` and labels.

    Each iteration selects all sets that rank first for every one of their items, then drops the
    candidates that overlap them.
    """
    rank = struct(size("items").alias("size"), "delay", "items").alias("rank")
    remaining = materialize(
        candidates.select(rank, explode("items").alias("label")).distinct()
    )
    selected = [remaining.limit(0)]
    while not remaining.isEmpty():
        counts = (
            remaining.groupBy("label")
            .agg(F.min("rank").alias("rank"))
            .groupBy("rank")
            .count()
        )
        best = counts.filter(col("count") == col("rank.size"))
        selected.append(
            materialize(best.select("rank", explode("rank.items").alias("label")))
        )
        overlapping = skew_join(
            remaining, selected[-1].select("label"), ["label"], "left_semi"
        )
        remaining = materialize(
            remaining.join(overlapping.select("rank"), "rank", "left_anti")
        )
    return union_all(selected).select("label", array_min("rank.items").alias("set_id"))


def get_set_members(items: OpenItems, selected_sets: DataFrame) -> DataFrame:
    """Return the items in the sets from `select_disjoint_sets`, each with its `set_id`."""
    return (
        items.rows.withColumn("label", item_label())
        .join(selected_sets, "label")
        .drop("label")
    )


def with_settlement_summary(
    settled_items: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the settlement id, amount and item counts of each `set_id` to its items."""
    settlements = settled_items.groupBy(*group_cols, "set_id").agg(
        F.min(item_label()).alias("settlement_id"),
        total("amount", is_order()).alias("settled_amount"),
        count_if(is_order()).alias("order_count"),
        count_if(~is_order()).alias("payment_count"),
    )
    return skew_join(settled_items, settlements, [*group_cols, "set_id"]).select(
        "settlement_id",
        *group_cols,
        "item_type",
        "item_id",
        col("ts").alias("event_ts"),
        "amount",
        "settled_amount",
        "order_count",
        "payment_count",
    )
