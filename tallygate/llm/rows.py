"""Helpers for materializing results and joining them back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import IntegralType

from tallygate.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Return a non-null long join key that is shared only by rows with the same id and text.

    Uses the id itself if ids are unique, non-null integers, which takes one scan of that column to
    check. Otherwise uses a 64-bit hash of the id and text.
    """
    ids = docs.select(col(id_column).alias("id"))
    if isinstance(ids.schema["id"].dataType, IntegralType):
        if ids.groupBy("id").count().filter("count > 1 OR id IS NULL").isEmpty():
            return coalesce(col(id_column).cast("long"), lit(0))
    return xxhash64(id_column, text_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_column)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in field_names}).drop(
        temp_name
    )


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results` onto `df`. Expects one result row per `key`."""
    key_name = unique_column_name(df, "key")
    result_name = unique_column_name(df, "result")
    packed = results.select(
        col("key").alias(key_name),
        struct(*results.drop("key").columns).alias(result_name),
    )
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return with_struct_fields(joined, col(result_name)).drop(key_name, result_name)
