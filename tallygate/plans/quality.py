"""Data quality checks for both feeds, and reports for diagnosing failures."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, percentile, upper, when

from tallygate.functions.money import is_malformed, total
from tallygate.functions.text import is_blank
from tallygate.functions.times import DAY, calendar_day, seconds_between
from tallygate.operators.checks import accepted_values, not_blank, run_checks, unique
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import find_duplicate_keys
from tallygate.operators.ordered import running_sum, scan
from tallygate.operators.profile import profile_columns
from tallygate.operators.reshape import fill_calendar, union_with_label
from tallygate.plans.staging import has_null_required, drop_blank_keys
from tallygate.rules import ORDERS, PAYMENTS, Feed
from tallygate.scratch import materialize


def apply_per_feed(
    plan: Callable[[DataFrame, Feed], DataFrame], orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Apply `plan` to both feeds and union the results, with a leading `feed` column."""
    results = {
        ORDERS.name: plan(orders, ORDERS),
        PAYMENTS.name: plan(payments, PAYMENTS),
    }
    return union_with_label("feed", results)


def check_suite(
    orders: DataFrame,
    payments: DataFrame,
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run all four quality gate checks, even if some fail, and union the `run_checks` results."""
    order_checks = [
        unique("orders_clean_order_id_unique", "order_id"),
        accepted_values("orders_status_accepted", "status", ORDERS.accepted_statuses),
    ]
    payment_checks = [
        accepted_values(
            "payments_status_accepted", "status", PAYMENTS.accepted_statuses
        ),
        not_blank("payments_order_id_not_null", "order_id"),
    ]
    return run_checks(orders, order_checks, group_cols, groups).unionByName(
        run_checks(payments, payment_checks, group_cols, groups)
    )


def checked_row_count(feed: Feed) -> Column:
    """Return the feed's row count on its status check row from `check_suite`, else null."""
    return when(col("test_name") == f"{feed.name}_status_accepted", col("checked_rows"))


def checks_per_load_day(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Run the four checks on the raw rows of each UTC load day, before any cleaning."""
    derived_cols = {"load_day": calendar_day("loaded_ts"), "status": upper("status")}
    return check_suite(
        orders_raw.withColumns(derived_cols),
        payments_raw.withColumns(derived_cols),
        ["load_day"],
    ).drop("details")


def raw_violation_conditions(feed: Feed) -> dict[str, Column]:
    """Return the violation conditions for raw rows, keyed by count column name."""
    return {
        "blank_key_rows": is_blank(feed.key),
        "bad_status_rows": ~upper("status").isin(*feed.accepted_statuses),
        "bad_amount_rows": is_malformed("amount"),
        "null_field_rows": has_null_required(feed),
    }


def unaccepted_statuses(clean: DataFrame, feed: Feed) -> DataFrame:
    """Report the row count, total amount, time range and an example id per unaccepted status."""
    return (
        clean.filter(~col("status").isin(*feed.accepted_statuses))
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            total("amount").alias("total_amount"),
            F.min(feed.time).alias("first_ts"),
            F.max(feed.time).alias("last_ts"),
            F.min(feed.key).alias("example_id"),
        )
    )


def key_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys. A `version_count` of 1 means that all duplicates are identical."""
    return find_duplicate_keys(
        drop_blank_keys(raw, feed),
        [feed.key],
        [name for name in feed.columns if name != feed.key],
        first_loaded_ts=F.min("loaded_ts"),
        last_loaded_ts=F.max("loaded_ts"),
    ).withColumnRenamed(feed.key, "record_id")


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute an exact profile of each of a feed's string columns."""
    return profile_columns(raw, [name for name in feed.columns if name != feed.time])


def volume_anomalies(
    raw: DataFrame, feed: Feed, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Flag daily row counts as 'low' or 'high' if off the trailing median by over `factor` times.

    The unpartitioned window processes only one row per calendar day, regardless of feed size.
    """
    daily_counts = (
        raw.filter(isnotnull(feed.time))
        .groupBy(calendar_day(feed.time).alias("day"))
        .agg(F.count("*").alias("row_count"))
    )
    baseline_window = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    median = percentile("row_count", 0.5).over(baseline_window)
    count = col("row_count")
    baseline = col("baseline")
    anomaly = when(count * factor < baseline, "low").when(
        count > baseline * factor, "high"
    )
    return (
        fill_calendar(daily_counts)
        .withColumn(
            "baseline",
            when(F.count("*").over(baseline_window) == baseline_days, median),
        )
        .withColumn("anomaly", anomaly.otherwise("none"))
    )


def _summarize_deliveries(raw: DataFrame, feed: Feed) -> DataFrame:
    delay = seconds_between(feed.time, "loaded_ts")
    return (
        raw.filter(isnotnull(feed.time))
        .groupBy(calendar_day(feed.time).alias("day"), "loaded_ts")
        .agg(
            F.count("*").alias("rows"),
            count_if(delay > DAY.total_seconds()).alias("late"),
            count_if(delay < 0).alias("early"),
            F.max(delay).alias("delay"),
        )
    )


def late_arrival_profile(
    orders_raw: DataFrame, payments_raw: DataFrame, percent: int = 99
) -> DataFrame:
    """Report arrival delays per feed and business day, and when `percent`% of rows had loaded."""
    group_cols = ["feed", "day"]
    deliveries = materialize(
        apply_per_feed(_summarize_deliveries, orders_raw, payments_raw)
    )
    daily_stats = deliveries.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.sum("late").alias("late_rows"),
        F.sum("early").alias("early_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )
    running_counts = scan(
        deliveries, group_cols, ["loaded_ts"], loaded_rows=running_sum("rows")
    )
    return (
        skew_join(running_counts, daily_stats, group_cols)
        .filter(col("loaded_rows") * 100 >= col("row_count") * percent)
        .groupBy(*daily_stats.columns)
        .agg(F.min("loaded_ts").alias(f"complete_{percent}_ts"))
    )
