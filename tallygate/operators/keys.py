"""Key-based operators for deduplication, duplicate detection and foreign key audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    first,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallygate.operators.grouping import aggregate_per_key
from tallygate.operators.joins import sample_frequent_values


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]
) -> DataFrame:
    """Return the `time` and `values` columns of the latest row for each key.

    A null time counts as latest. Ties are broken by `values` in the order given, ascending with
    nulls last, so the result is deterministic. Spark applies the rank limit before the shuffle,
    so each task emits only one row per key, even for hot keys.
    """
    latest_first = [desc_nulls_first(time), *map(asc_nulls_last, values)]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*latest_first))
    ranked = rows.select(*keys, time, *values, rank.alias("_rank"))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def latest_with_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the `latest_per_key` rows plus aggregates over all rows of each key, in one pass."""
    sort_fields = [(-unix_micros(time)).alias("_age")]
    for name in values:
        sort_fields += [isnull(name).alias(f"_no_{name}"), col(name)]
    latest = aggregate_per_key(
        rows,
        keys,
        F.min(struct(*sort_fields)).alias("_best"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(
        *keys,
        timestamp_micros(-col("_best._age")).alias(time),
        *(f"_best.{name}" for name in values),
        *aggregates,
    )


def deduplicate_with_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key and add `row_count`. Non-key values are arbitrary if it exceeds 1."""
    first_values = [
        first(name).alias(name) for name in rows.columns if name not in keys
    ]
    return aggregate_per_key(rows, keys, count("*").alias("row_count"), *first_values)


def flag_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an `is_repeated` flag that is true when another row has the same key.

    Keys that are frequent in a sample are known duplicates, so their rows need not be co-located
    and stay split by input partition. All other keys are counted in one shuffle.
    """
    key = struct(*keys)
    hot_keys = sample_frequent_values(rows, key).withColumnRenamed("value", "_hot_key")
    is_hot = isnotnull("_spread")
    row_count = count("*").over(Window.partitionBy(*keys, "_spread"))
    return (
        rows.join(broadcast(hot_keys), key == col("_hot_key"), "left")
        .withColumn("_spread", when(isnotnull("_hot_key"), spark_partition_id()))
        .select(*rows.columns, (is_hot | (row_count > 1)).alias("is_repeated"))
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and distinct `version_count`."""
    return (
        rows.groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*values)).alias("version_count"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter(col("row_count") > 1)
    )


def audit_foreign_key(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return one summary row counting orphaned child rows and unreferenced parent rows.

    Both tables are counted per key in a single aggregation, which avoids a join.
    """
    child_keys = child.select(
        col(child_column).alias("key"), lit(True).alias("is_child")
    )
    parent_keys = parent.select(
        col(parent_column).alias("key"), lit(False).alias("is_child")
    )
    key_counts = (
        child_keys.unionByName(parent_keys)
        .groupBy("key")
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )

    def count_rows(side: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(side))), lit(0))

    is_orphan = isnotnull("key") & (col("parents") == 0)
    return key_counts.agg(
        lit(child_column).alias("child_column"),
        count_rows("children", lit(True)).alias("child_rows"),
        count_rows("children", isnull("key")).alias("null_rows"),
        count_rows("children", is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_rows("parents", isnull("key") | (col("children") == 0)).alias(
            "unreferenced_parents"
        ),
    ).withColumn("passed", col("null_rows") + col("orphan_rows") == 0)
