"""Reshaping helpers: unions, counters across tables, and gap filling for daily series."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    )


def union_with_label(label_col: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union tables, prepending a `label_col` column with the key of each row's source table."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in tables.items()
    )


def pack_tables(**tables: DataFrame) -> DataFrame:
    """Union tables with different schemas, packing each into a struct column named after it."""
    return union_all(df.select(struct("*").alias(name)) for name, df in tables.items())


def unpack_table(rows: DataFrame, name: str) -> DataFrame:
    """Extract one table from the output of `pack_tables`."""
    return rows.filter(isnotnull(name)).select(f"{name}.*")


class CounterSpec:
    """A DataFrame and its named counters: conditions to count or numeric expressions to sum."""

    def __init__(self, rows: DataFrame, **conditions: Column | bool) -> None:
        self.rows = rows
        self.conditions = {
            name: lit(value).cast("long") for name, value in conditions.items()
        }


def aggregate_counters(
    specs: Sequence[CounterSpec], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counters from several tables into one row per group, without a join."""
    increments = union_all(
        spec.rows.select(
            *group_cols, *(expr.alias(name) for name, expr in spec.conditions.items())
        )
        for spec in specs
    )
    names = (name for spec in specs for name in spec.conditions)
    return increments.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in names)
    )


def fill_calendar(daily: DataFrame) -> DataFrame:
    """Zero-fill missing dates between the first and last day of a series with one row per `day`."""
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    value_cols = (
        when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
        for name in daily.columns
        if name != "day"
    )
    return (
        daily.withColumn("_days", sequence("day", gap_end))
        .drop("day")
        .select("*", posexplode("_days").alias("_offset", "day"))
        .select("day", *value_cols)
    )
