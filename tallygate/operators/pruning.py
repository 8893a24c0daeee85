"""Data skipping for looking up a delivery's ids in a large table without a full scan.

The table is written sorted by id with small pages. The delivery's ids are summarised as a few range
predicates that Spark pushes down to the scan, so Parquet statistics can skip non-matching pages.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit

from tallygate.session import create_local_dataframe

# Write options for tables that will be queried by id.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

MAX_LISTED_IDS = 2000
MAX_RANGES = 64

Range = tuple[str, str]


def prune_by_ids(df: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    """Filter `df` to the string ids in `lookup_df`. May return a superset if there are many ids."""
    ids = lookup_df.select(id_col).dropna()
    collected_ids = [row[0] for row in ids.take(MAX_LISTED_IDS + 1)]
    if len(collected_ids) <= MAX_LISTED_IDS:
        local_ids = create_local_dataframe(
            df.sparkSession, list(zip(collected_ids)), f"{id_col} string"
        )
        candidates = df.filter(
            _in_any_range(col(id_col), _merge_ranges(zip(collected_ids, collected_ids)))
        )
        return candidates.join(broadcast(local_ids), id_col, "left_semi")

    prefix = left(id_col, lit(_prefix_length(collected_ids))).alias("prefix")
    prefix_ranges = (
        ids.groupBy(prefix).agg(F.min(id_col), F.max(id_col)).take(MAX_LISTED_IDS + 1)
    )
    if len(prefix_ranges) > MAX_LISTED_IDS:
        return df
    return df.filter(
        _in_any_range(
            col(id_col), _merge_ranges(bounds[1:] for bounds in prefix_ranges)
        )
    )


def _prefix_length(ids: Sequence[str]) -> int:
    """Return the longest prefix length that yields at most `MAX_RANGES` distinct prefixes."""
    common_lengths = sorted(
        len(commonprefix(pair)) for pair in pairwise(sorted(set(ids)))
    )
    return (
        common_lengths[MAX_RANGES - 1]
        if len(common_lengths) >= MAX_RANGES
        else max(map(len, ids))
    )


def _merge_ranges(disjoint_ranges: Iterable[Range]) -> list[Range]:
    """Merge into at most `MAX_RANGES` ranges, keeping gaps whose ends share the shortest prefix."""
    ranges = sorted(set(disjoint_ranges))
    gaps = sorted(
        range(1, len(ranges)),
        key=lambda i: len(commonprefix([ranges[i - 1][1], ranges[i][0]])),
    )
    split_points = sorted({0, *gaps[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _in_any_range(value: Column, ranges: Sequence[Range]) -> Column:
    if not ranges:
        return lit(False)
    return value.between(ranges[0][0], ranges[-1][1]) & _binary_search_ranges(
        value, ranges
    )


def _binary_search_ranges(value: Column, ranges: Sequence[Range]) -> Column:
    """Build a binary search predicate over sorted ranges to reduce comparisons per row."""
    if len(ranges) == 1:
        return lit(True)
    middle = len(ranges) // 2
    in_lower = (value <= ranges[middle - 1][1]) & _binary_search_ranges(
        value, ranges[:middle]
    )
    in_upper = (value >= ranges[middle][0]) & _binary_search_ranges(
        value, ranges[middle:]
    )
    return in_lower | in_upper
