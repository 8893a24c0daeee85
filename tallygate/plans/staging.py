"""Validate, deduplicate and cast raw feeds into typed staging rows with unique keys.

Validation adds a `reason` column with the violated constraint, or null for a valid row. The `by`
columns identify separate datasets, so that several can be cleaned in one job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from tallygate.functions.money import (
    CENTS,
    is_malformed,
    parse_amount,
    count_decimal_places,
)
from tallygate.functions.text import is_blank
from tallygate.operators.keys import (
    deduplicate_with_count,
    flag_duplicates,
    latest_per_key,
    latest_with_aggregates,
)
from tallygate.operators.reshape import union_with_label
from tallygate.rules import ORDERS, PAYMENTS, Feed

DUPLICATE_KEY = "duplicate_key"
NULL_REQUIRED = "null_required"
BAD_AMOUNT = "bad_amount"

# Break ties between order versions with the same timestamp by these raw values, ascending.
ORDER_TIE_BREAKERS = ("customer_id", "status", "amount")


def drop_blank_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows whose primary key is null or empty. These rows are not quarantined."""
    return raw.filter(col(feed.key) != "")


def has_null_required(feed: Feed) -> Column:
    """Return true if a required column of a raw row is null. Empty strings are allowed."""
    return isnull(feed.ref) | isnull(feed.time) | isnull("status")


def first_violation(feed: Feed, decimals: int = CENTS) -> Column:
    """Return the first row-level constraint that a raw row violates, or null."""
    has_bad_amount = is_malformed("amount", decimals)
    return when(has_null_required(feed), NULL_REQUIRED).when(has_bad_amount, BAD_AMOUNT)


def typed_columns(feed: Feed, decimals: int = CENTS) -> list[Column]:
    """Return the typed staging columns for a valid raw row. Values are not trimmed."""
    passthrough_cols = [col(name) for name in (feed.key, feed.ref, feed.time)]
    amount = parse_amount("amount", decimals)
    return [*passthrough_cols, upper("status").alias("status"), amount.alias("amount")]


def validate_orders(
    raw: DataFrame, by: Sequence[str] = (), decimals: int = CENTS
) -> DataFrame:
    """Validate the latest raw version of each order. Violations in older versions are ignored."""
    orders = drop_blank_keys(raw, ORDERS)
    latest = latest_per_key(orders, [ORDERS.key, *by], ORDERS.time, ORDER_TIE_BREAKERS)
    return latest.withColumn("reason", first_violation(ORDERS, decimals))


def summarize_orders(raw: DataFrame, **aggs: Column) -> DataFrame:
    """Validate the latest raw version of each order and add aggregates over all its versions."""
    latest = latest_with_aggregates(
        raw, [ORDERS.key], ORDERS.time, ORDER_TIE_BREAKERS, **aggs
    )
    return latest.withColumn("reason", first_violation(ORDERS))


def validate_payments(
    raw: DataFrame, by: Sequence[str] = (), decimals: int = CENTS
) -> DataFrame:
    """Validate raw payments. They are not versioned, so all rows of a duplicate id are invalid."""
    df = drop_blank_keys(raw, PAYMENTS).select(*by, *PAYMENTS.columns)
    reason = when(col("is_repeated"), DUPLICATE_KEY).otherwise(
        first_violation(PAYMENTS, decimals)
    )
    return (
        flag_duplicates(df, [PAYMENTS.key, *by])
        .withColumn("reason", reason)
        .drop("is_repeated")
    )


def accepted(validated: DataFrame, feed: Feed, *extra_cols: Column | str) -> DataFrame:
    """Return the rows that passed validation, cast to the staging types."""
    return validated.filter(isnull("reason")).select(*typed_columns(feed), *extra_cols)


def get_quarantined_rows(
    validated: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that failed validation, with raw values, in a schema shared by both feeds."""
    shared_cols = (
        col(source).alias(target) for target, source in feed.record_columns.items()
    )
    return validated.filter(isnotnull("reason")).select(
        *keep, lit(feed.name).alias("feed"), *shared_cols, "reason"
    )


def amount_decimals() -> Column:
    """Return a raw amount's decimal places, so that reports can show it at its original scale."""
    return count_decimal_places("amount").alias("amount_decimals")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Return one typed row per order whose latest version is valid."""
    return accepted(validate_orders(raw), ORDERS)


def payments_by_id(raw: DataFrame, status: str | None = None) -> DataFrame:
    """Return one typed row per payment id, with a `qualifies` flag.

    A payment qualifies if it is valid, has a unique id and matches `status`, if given.

    Rows are cast before deduplication, so that a plan that needs only timestamps and amounts
    shuffles no strings except the id, and uses hash aggregation instead of sort aggregation.
    """
    eligible = first_violation(PAYMENTS).isNull() & (
        upper("status") == status if status else True
    )
    typed = drop_blank_keys(raw, PAYMENTS).select(
        *typed_columns(PAYMENTS), amount_decimals(), eligible.alias("qualifies")
    )
    qualifies = col("qualifies") & (col("row_count") == 1)
    return (
        deduplicate_with_count(typed, [PAYMENTS.key])
        .withColumn("qualifies", qualifies)
        .drop("row_count")
    )


def clean_payments(raw: DataFrame, status: str | None = None) -> DataFrame:
    """Return valid payments with unique ids and `amount_decimals`, optionally for one status."""
    payments = payments_by_id(raw, status).filter("qualifies").drop("qualifies")
    return payments.withColumn("status", lit(status)) if status else payments


def _count_row_outcomes(
    per_id: DataFrame, feed: Feed, validated_count: Column
) -> DataFrame:
    """Count a feed's rows by staging outcome, given the number of rows validated per id."""

    def sum_if(count: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    has_key = ~is_blank(feed.key)
    is_clean = has_key & (validated_count == 1) & first_violation(feed).isNull()
    row_count = col("row_count")
    return per_id.agg(
        sum_if(row_count, lit(True)).alias("raw_rows"),
        sum_if(row_count, ~has_key).alias("blank_key_rows"),
        sum_if(row_count - validated_count, has_key).alias("superseded_rows"),
        sum_if(validated_count, has_key & ~is_clean).alias("quarantined_rows"),
        count_if(is_clean).alias("clean_rows"),
        count_if(is_clean & is_blank("amount")).alias("zero_filled_rows"),
    )


def row_funnel(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Count the raw rows that are dropped, superseded, quarantined and staged for each feed."""
    orders = summarize_orders(orders_raw, row_count=F.count("*"))
    payments = deduplicate_with_count(payments_raw, [PAYMENTS.key])
    funnels = {
        ORDERS.name: _count_row_outcomes(orders, ORDERS, lit(1)),
        PAYMENTS.name: _count_row_outcomes(payments, PAYMENTS, col("row_count")),
    }
    return union_with_label("feed", funnels)
