"""Row numbers, running sums and lag/lead values over groups of any size.

A SQL window processes each group in a single task, which is fine for normal-sized groups. Large
groups are range-partitioned by key and sort order so that they span many blocks. The window is
evaluated per block, and the results are combined using a summary of at most two rows per block.

The sorted blocks are materialized to shared storage when an operator is called. This keeps block
boundaries stable for later passes, even if executors are lost in between.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallygate.functions import ColumnOrName
from tallygate.operators.joins import find_hot_keys
from tallygate.scratch import materialize

_BLOCK = "_block"
_BLOCK_OFFSET = "_place"
_GROUP = "_group"

# The lower 33 bits of `monotonically_increasing_id` hold the record number within a partition.
_RECORD_NUMBER_MASK = 2**33 - 1


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function split into four steps so that it can be evaluated block by block."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Column
    across_blocks: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return BlockWindowFunction(
        lambda rows: F.sum(value).over(rows.rowsBetween(Window.unboundedPreceding, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_count(condition: Column | None = None) -> BlockWindowFunction:
    """Count the rows matching a condition, up to and including the current row."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def previous_value(value: ColumnOrName) -> BlockWindowFunction:
    """Get the last non-null value before the current row."""
    return BlockWindowFunction(
        lambda rows: last(value, ignorenulls=True).over(_preceding_frame(rows)),
        max_by(value, when(isnotnull(value), col(_BLOCK_OFFSET))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def next_value(value: ColumnOrName) -> BlockWindowFunction:
    """Get the next row's value of a non-null column, or null for the last row of a group."""
    return BlockWindowFunction(
        lambda rows: lead(value).over(rows),
        min_by(value, _BLOCK_OFFSET),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def suffix_min(value: ColumnOrName) -> BlockWindowFunction:
    """Compute the minimum non-null value over the current row and all following rows."""

    def reverse_frame(window: WindowSpec, order: str) -> WindowSpec:
        # Spark updates a growing frame incrementally, but recomputes a shrinking one for every row.
        return window.orderBy(desc(order)).rowsBetween(Window.unboundedPreceding, 0)

    return BlockWindowFunction(
        lambda rows: F.min(value).over(reverse_frame(rows, _BLOCK_OFFSET)),
        F.min(value),
        lambda summary, window: F.min(summary).over(
            _preceding_frame(reverse_frame(window, _BLOCK))
        ),
        least,
    )


def any_in_group(condition: Column) -> BlockWindowFunction:
    """Check whether any row in the entire group matches a condition."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockWindowFunction(
        lambda rows: bool_or(condition).over(rows.rowsBetween(*unbounded_frame)),
        bool_or(condition),
        lambda summary, window: bool_or(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        greatest,
    )


def _sort_into_blocks(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize the rows, adding a block id and a zero-based offset within the block."""
    block_offset = monotonically_increasing_id().bitwiseAND(_RECORD_NUMBER_MASK)
    return materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({_BLOCK: spark_partition_id(), _BLOCK_OFFSET: block_offset})
    )


def _get_boundary_groups(blocks: DataFrame) -> DataFrame:
    """Filter to the groups found at the start of a block. Only these can span multiple blocks."""
    boundary_keys = blocks.filter(col(_BLOCK_OFFSET) == 0).select(_GROUP)
    return blocks.join(broadcast(boundary_keys), _GROUP, "left_semi")


def _compute_block_carries(
    blocks: DataFrame, folds: dict[str, BlockWindowFunction]
) -> DataFrame:
    """Compute, per block and group, the values carried over from the group's other blocks."""
    summaries = blocks.groupBy(_BLOCK, _GROUP).agg(
        *(func.block_summary.alias(name) for name, func in folds.items())
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
    carry_cols = (
        func.across_blocks(name, group_window).alias(name)
        for name, func in folds.items()
    )
    return summaries.select(_BLOCK, _GROUP, struct(*carry_cols).alias("_carried"))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **folds: BlockWindowFunction
) -> DataFrame:
    """Add a column per window function in `folds`, partitioned by `keys` and sorted by `order`.

    Normal-sized groups are shuffled once. Groups too large for one task use `scan_in_blocks`.
    """
    if not keys:
        return scan_in_blocks(rows, keys, order, **folds)
    rows = materialize(rows)
    hot_keys = find_hot_keys(rows, keys)
    is_hot_key = xxhash64(*keys).isin(list(hot_keys))
    group_window = Window.partitionBy(*keys)
    non_skewed = (
        rows.filter(~is_hot_key)
        .withColumn(_BLOCK_OFFSET, row_number().over(group_window.orderBy(*order)))
        .withColumns(
            {
                name: func.within_block(group_window.orderBy(_BLOCK_OFFSET))
                for name, func in folds.items()
            }
        )
        .drop(_BLOCK_OFFSET)
    )
    if not hot_keys:
        return non_skewed
    return non_skewed.unionByName(
        scan_in_blocks(rows.filter(is_hot_key), keys, order, **folds)
    )


def scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **folds: BlockWindowFunction
) -> DataFrame:
    """Compute `scan` for groups of any size, at the cost of a second shuffle.

    Rows that tie on `keys` and `order` stay in one block, so end `order` with a unique column.
    Spark reads the input twice, first to sample range boundaries, so materialize expensive inputs.
    """
    blocks = _sort_into_blocks(rows, [*keys, *order])
    block_count = len(blocks.inputFiles())
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(_BLOCK_OFFSET)
    local_cols = {name: func.within_block(block_window) for name, func in folds.items()}
    if block_count <= 1:
        return blocks.withColumns(local_cols).drop(_BLOCK, _BLOCK_OFFSET)

    group_key = struct(*keys) if keys else lit(0)
    keyed_blocks = blocks.withColumn(_GROUP, group_key)
    carries = _compute_block_carries(
        _get_boundary_groups(keyed_blocks) if keys else keyed_blocks, folds
    )
    combined_cols = (
        func.combine(col(name), col("_carried")[name]).alias(name)
        for name, func in folds.items()
    )
    return (
        blocks.repartitionById(block_count, _BLOCK)
        .withColumns({**local_cols, _GROUP: group_key})
        .join(broadcast(carries), [_BLOCK, _GROUP], "left")
        .select(*rows.columns, *combined_cols)
    )


def number_rows(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive, one-based global row number as `position`, using a single shuffle."""
    blocks = _sort_into_blocks(rows, order)
    preceding_count = F.sum("count").over(Window.orderBy(_BLOCK)) - col("count")
    offsets = (
        blocks.groupBy(_BLOCK).count().select(_BLOCK, preceding_count.alias("_offset"))
    )
    return blocks.join(broadcast(offsets), _BLOCK).select(
        (col("_offset") + col(_BLOCK_OFFSET) + 1).alias("position"), *rows.columns
    )


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order`, with a one-based `position`."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_ts_col: str,
    version_ts_col: str,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    `has_versions` indicates whether the key has a version at any time. Events and versions are
    unioned into one timeline, so each event matches at most one version.
    """

    def to_timeline(rows: DataFrame, ts_col: str, payload_col: str) -> DataFrame:
        payload = struct(*(column for column in rows.columns if column not in keys))
        return rows.select(*keys, col(ts_col).alias("_at"), payload.alias(payload_col))

    timeline = to_timeline(events, event_ts_col, "_event").unionByName(
        to_timeline(
            versions.dropna(subset=[*keys, version_ts_col]), version_ts_col, "_version"
        ),
        allowMissingColumns=True,
    )
    is_event = isnull("_version")
    forward_filled = scan(
        timeline,
        keys,
        ["_at", is_event, xxhash64("_event")],
        _current=previous_value("_version"),
        has_versions=any_in_group(~is_event),
    )
    return forward_filled.filter(is_event).select(
        *keys, "_event.*", "_current.*", "has_versions"
    )
