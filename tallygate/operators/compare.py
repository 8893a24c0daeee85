"""Compare two tables by their totals or row by row. Side B is always the baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from tallygate.functions import ColumnOrName, to_column
from tallygate.functions.money import CENTS, get_decimal_scale, total, total_type


@dataclass(frozen=True)
class Tolerance:
    """Maximum allowed relative difference from a baseline, where 0.01 is one percent.

    Relative difference is undefined for a zero baseline, so any value passes in that case unless
    `pass_zero_baseline` is False.
    """

    fraction: Decimal = Decimal(0)
    pass_zero_baseline: bool = True

    def __post_init__(self) -> None:
        # These limits keep the product with a total in cents within Spark's 38-digit precision.
        if not 0 <= self.fraction < 10 or self.fraction != round(self.fraction, 8):
            raise ValueError(
                "a tolerance is at least 0, below 10, and has at most 8 decimals"
            )

    def allows(self, delta: ColumnOrName, baseline: ColumnOrName) -> Column:
        """Test whether `delta` is within tolerance. Dividing would round away small differences."""
        within_tolerance = F.abs(delta) <= lit(self.fraction).cast(
            "decimal(9,8)"
        ) * F.abs(baseline)
        return (
            within_tolerance | (to_column(baseline) == 0)
            if self.pass_zero_baseline
            else within_tolerance
        )


def align_totals(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `amount` and count rows per key: `a_amount`, `a_count`, `b_amount`, `b_count`.

    Keys from either side are included, with 0 for the missing side. A single aggregation over the
    union replaces two aggregations and a full outer join.
    """
    combined = a.select(*keys, "amount", lit(True).alias("_in_a")).unionByName(
        b.select(*keys, "amount", lit(False).alias("_in_a"))
    )
    in_a = col("_in_a")
    scale = get_decimal_scale(combined)
    return combined.groupBy(*keys).agg(
        total("amount", in_a, scale).alias("a_amount"),
        count_if(in_a).alias("a_count"),
        total("amount", ~in_a, scale).alias("b_amount"),
        count_if(~in_a).alias("b_count"),
    )


def comparison_columns(
    a: ColumnOrName, b: ColumnOrName, tolerance: Tolerance | None, scale: int = CENTS
) -> list[Column]:
    """Build the columns `system_a_value`, `system_b_value`, `delta`, `delta_pct` and `passed`.

    Without a tolerance the values must be equal and `delta_pct` is null. With one, `delta_pct`
    is the difference as a fraction of the baseline, or 0 for a zero baseline.
    """
    decimal_type = total_type(scale)
    a = to_column(a).cast(decimal_type)
    b = to_column(b).cast(decimal_type)
    delta = (a - b).cast(decimal_type)
    if tolerance is None:
        relative_diff = lit(None).cast("double")
        passed = delta == 0
    else:
        relative_diff = when(b != 0, delta.cast("double") / b.cast("double")).otherwise(
            0.0
        )
        passed = tolerance.allows(delta, b)
    return [
        a.alias("system_a_value"),
        b.alias("system_b_value"),
        delta.alias("delta"),
        relative_diff.alias("delta_pct"),
        passed.alias("passed"),
    ]


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots, returning one row per key with each column's `old_` and `new_` values.

    `change_type` is 'inserted', 'deleted', 'updated' or 'unchanged'. Keys must be unique.
    """
    value_cols = [name for name in new.columns if name not in keys]
    joined = old.select(*keys, struct(*value_cols).alias("old")).join(
        new.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        *keys,
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in value_cols
            for side in ("old", "new")
        ),
    )
