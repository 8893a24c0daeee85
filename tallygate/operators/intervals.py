"""Match and join rows by time proximity without generating every candidate pair."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, struct, when

from tallygate.functions.times import add_duration
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import (
    suffix_min,
    previous_value,
    running_count,
    running_sum,
    scan,
)
from tallygate.scratch import materialize
from tallygate.session import get_shuffle_partitions

RANGE_CHUNK = 65_536


def expand_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start_col` to `end_col`, inclusive.

    Long ranges are split across tasks. Spark estimates the output to be as small as the input, so
    the partition count is explicit and a merge hint stops later joins from broadcasting it.
    """
    chunk_starts = sequence(start_col, end_col, lit(RANGE_CHUNK))
    chunk_values = sequence("_chunk", least(col("_chunk") + RANGE_CHUNK - 1, end_col))
    return (
        df.filter(col(start_col) <= col(end_col))
        .withColumn("_chunk", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_chunk")
        .select(*df.columns, explode(chunk_values).alias(output_col))
        .hint("merge")
    )


def match_closest_pairs(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Greedily match rows from two inputs one to one, smallest time gap first.

    Both inputs need the keys, a unique `id` and a `ts`. Matched rows have equal keys, and the later
    row follows the earlier by at most `max_gap`. Ties are broken by later id, then earlier id.
    The result has the keys, `earlier_id`, `earlier_ts`, `later_id` and `later_ts`.

    The closest unmatched pair is always adjacent on the timeline, so this reduces to bracket
    matching, with earlier rows opening and later rows closing. Each closing bracket matches the
    last opening bracket at its depth, which takes two scans regardless of event density.
    """

    def to_events(df: DataFrame, side: str, step: int) -> DataFrame:
        return df.select(
            *keys, "ts", col("id").alias(f"{side}_id"), lit(step).alias("step")
        )

    timeline = to_events(earlier, "earlier", 1).unionByName(
        to_events(later, "later", -1), allowMissingColumns=True
    )
    # On equal timestamps, the smallest earlier id opens last so that it is matched first.
    order_by = ["ts", desc("step"), desc("earlier_id"), "later_id"]
    is_opening = col("step") == 1
    with_depth = scan(timeline, keys, order_by, depth=running_sum("step")).withColumn(
        "depth", when(is_opening, col("depth")).otherwise(col("depth") + 1)
    )
    last_opening = previous_value(
        when(is_opening, struct("earlier_id", col("ts").alias("earlier_ts")))
    )
    return (
        scan(with_depth, [*keys, "depth"], order_by, opener=last_opening)
        .filter(~is_opening & (col("ts") <= add_duration("opener.earlier_ts", max_gap)))
        .select(*keys, "opener.*", "later_id", col("ts").alias("later_ts"))
    )


def interval_join(
    intervals: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each interval to the points with the same keys that fall within it, bounds inclusive.

    Intervals have a unique `id`, a `start` and an `end`; points have a unique `id` and a `ts`.
    The result has the keys, `interval_id`, `point_id`, and the match counts
    `points_in_interval` and `intervals_on_point`.

    Points are ranked by time, which turns each interval into a range of ranks to equi-join on.
    Only matching pairs are generated.
    """

    def to_events(df: DataFrame, time_col: str, side: str, step: int) -> DataFrame:
        event_id = col("id").alias(f"{side}_id")
        return df.select(
            *keys, col(time_col).alias("ts"), event_id, lit(step).alias("step")
        )

    valid_intervals = intervals.filter(col("start") <= col("end"))
    timeline = (
        to_events(valid_intervals, "start", "interval", 1)
        .unionByName(to_events(valid_intervals, "end", "interval", -1))
        .unionByName(to_events(points, "ts", "point", 0), allowMissingColumns=True)
    )
    is_point = col("step") == 0
    ranked = materialize(
        scan(
            timeline,
            keys,
            ["ts", desc("step"), "interval_id", "point_id"],
            rank=running_count(is_point),
            intervals_on_point=running_sum("step"),
        ).filter(~is_point | (col("intervals_on_point") > 0))
    )
    rank_ranges = (
        ranked.filter(~is_point)
        .groupBy(*keys, "interval_id")
        .agg((F.min("rank") + 1).alias("first"), F.max("rank").alias("last"))
    )
    matched_points = ranked.filter(is_point).select(
        *keys, "rank", "point_id", "intervals_on_point"
    )
    return skew_join(
        expand_range(rank_ranges, "first", "last", "rank"),
        matched_points,
        [*keys, "rank"],
    ).select(
        *keys,
        "interval_id",
        "point_id",
        (col("last") - col("first") + 1).alias("points_in_interval"),
        "intervals_on_point",
    )


def assign_chain_ids(
    events: DataFrame, keys: Sequence[str], is_earlier: Column, max_gap: timedelta
) -> DataFrame:
    """Add a per-key `chain` id shared by events transitively connected through candidate pairs.

    Events have a unique `id` and a `ts`. A candidate pair has equal keys and opposite sides, with
    the later side following the earlier by at most `max_gap`. Any event between the two can pair
    with one of them, so chains are contiguous in time. A new chain starts where no pair spans the
    gap. That depends only on the nearest event of each side, so no pairs are generated.
    """
    timeline = events.withColumn("_is_later", ~is_earlier)
    order_by = ["ts", "_is_later", "id"]
    with_neighbours = scan(
        timeline,
        keys,
        order_by,
        _opened=previous_value(when(is_earlier, col("ts"))),
        _closes=suffix_min(when(~is_earlier, col("ts"))),
    )
    continues_chain = col("_closes") <= add_duration("_opened", max_gap)
    chain_id = running_count(~continues_chain.eqNullSafe(True))
    return scan(with_neighbours, keys, order_by, chain=chain_id).select(
        *events.columns, "chain"
    )
