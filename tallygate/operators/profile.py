"""Exact profiling statistics for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tallygate.operators.reshape import union_with_label


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        df.groupBy(col(column).alias("value"))
        .count()
        .agg(
            count_where(lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, empty, padded and distinct counts and its mode."""
    return union_with_label(
        "column_name", {name: _profile_column(df, name) for name in columns}
    )
