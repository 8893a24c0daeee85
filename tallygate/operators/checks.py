"""Data quality checks evaluated in a single pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
)

from tallygate.functions import ColumnOrName, to_column
from tallygate.functions.text import is_blank


@dataclass(frozen=True)
class Check:
    """A named aggregate that counts bad rows; the check passes if there are none.

    `details` is a format string that receives the bad, checked and good row counts, in that order.
    """

    name: str
    bad_rows: Column
    details: str = "bad_rows=%1$d"


def unique(name: str, column: ColumnOrName) -> Check:
    """Check that the number of distinct non-null values equals the row count."""
    return Check(name, count("*") - count_distinct(column), "total=%2$d, distinct=%3$d")


def satisfies(name: str, condition: Column) -> Check:
    """Check that the condition is never false. As with a SQL constraint, null passes."""
    return Check(name, count_if(~condition))


def accepted_values(
    name: str, column: ColumnOrName, accepted: Sequence[object]
) -> Check:
    """Check that every non-null value is in `accepted`."""
    return satisfies(name, to_column(column).isin(*accepted))


def not_null(name: str, column: ColumnOrName) -> Check:
    """Check that no value is null. Empty strings are allowed."""
    return satisfies(name, isnotnull(column))


def not_blank(name: str, column: ColumnOrName) -> Check:
    """Check that no value is null or an empty string."""
    return satisfies(name, ~is_blank(column))


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run the checks and return one row per group and check.

    The result has the `group_by` columns, `test_name`, `checked_rows`, `bad_rows`, `passed` and
    `details`. `groups` lists the `group_by` values to report on, so empty groups get results too.
    """
    bad_counts = array(*(check.bad_rows for check in checks))
    counts = df.groupBy(*group_by).agg(
        count("*").alias("_checked"), bad_counts.alias("_bad")
    )
    if groups is not None:
        counts = groups.select(*group_by).join(counts, list(group_by), "left")

    def build_result(index: int, check: Check) -> Column:
        checked_count = coalesce("_checked", lit(0))
        bad_count = coalesce(col("_bad")[index], lit(0))
        return struct(
            lit(check.name).alias("test_name"),
            checked_count.alias("checked_rows"),
            bad_count.alias("bad_rows"),
            (bad_count == 0).alias("passed"),
            format_string(
                check.details, bad_count, checked_count, checked_count - bad_count
            ).alias("details"),
        )

    results = array(*(build_result(index, check) for index, check in enumerate(checks)))
    return counts.select(*group_by, inline(results))
