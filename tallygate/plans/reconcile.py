"""Row-level and daily reconciliation of payments (side A) against orders (side B)."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallygate.functions.money import TOTAL, get_decimal_scale, format_amount
from tallygate.functions.times import calendar_day
from tallygate.operators.compare import Tolerance, align_totals, comparison_columns
from tallygate.operators.joins import HotKeys, skew_join
from tallygate.operators.ordered import top_rows
from tallygate.operators.reshape import CounterSpec, aggregate_counters
from tallygate.plans.ledger import Ledger, filter_paid
from tallygate.rules import AMOUNT_METRIC, COUNT_METRIC, MISSING_ORDER

MISMATCH_KEY = ["mismatch_type", "mismatch_key"]
EXACT = Tolerance()


def with_mismatch_key(orphans: DataFrame) -> DataFrame:
    """Add the mismatch type and key used to log and suppress orphan payments."""
    return orphans.withColumns(
        {"mismatch_type": lit(MISSING_ORDER), "mismatch_key": col("payment_id")}
    )


def flag_suppressed(
    mismatches: DataFrame,
    exceptions: DataFrame,
    as_of: datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Flag mismatches that have an exception expiring after `as_of`. No rows are dropped.

    If mismatch keys can repeat, as in a stream, pass the result of `find_hot_keys` to handle skew.
    """
    active_exceptions = exceptions.filter(col("expires_at") > as_of).select(
        *MISMATCH_KEY,
        col("ticket_id").alias("exception_ticket_id"),
        col("expires_at").alias("exception_expires_at"),
    )
    return skew_join(
        mismatches, active_exceptions, MISMATCH_KEY, "left", hot_keys or {}
    ).select(
        *mismatches.columns,
        isnotnull("exception_expires_at").alias("suppressed"),
        "exception_ticket_id",
        "exception_expires_at",
    )


def row_mismatches(ledger: Ledger, exceptions: DataFrame, as_of: datetime) -> DataFrame:
    """Return one mismatch per PAID payment without an order, flagged if an exception covers it."""
    amount = format_amount("amount", "amount_decimals")
    details = concat(lit("order_id="), "order_id", lit(", amount="), amount).alias(
        "details"
    )
    mismatches = with_mismatch_key(ledger.orphans()).select(
        *ledger.by, *MISMATCH_KEY, details
    )
    return flag_suppressed(mismatches, exceptions, as_of)


def mismatch_sample(mismatches: DataFrame, size: int = 20) -> DataFrame:
    """Return the first `size` active mismatches of a run, with its active and suppressed totals."""
    active = ~col("suppressed")
    totals = struct(
        count_if(active).alias("active_total"),
        count_if(~active).alias("suppressed_total"),
    )
    sample = top_rows(
        mismatches.filter(active).select(*MISMATCH_KEY, "details"), MISMATCH_KEY, size
    )
    return sample.withColumn("totals", mismatches.agg(totals).scalar()).select(
        *sample.columns, "totals.*"
    )


def daily_totals(
    ledger: Ledger, zone: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate PAID payments by payment day and PAID orders by order day, using `align_totals`."""
    return align_totals(
        ledger.paid_payments.withColumn("day", calendar_day("paid_ts", zone)),
        filter_paid(ledger.orders).withColumn("day", calendar_day("order_ts", zone)),
        [*ledger.by, "day", *within],
    )


def amount_delta() -> Column:
    """Return the payment total minus the order total for a row of `daily_totals`."""
    return (col("a_amount") - col("b_amount")).cast(TOTAL)


def daily_metrics(
    totals: DataFrame, tolerance: Tolerance = EXACT, keep: Sequence[str] = ()
) -> DataFrame:
    """Evaluate an amount metric and a count metric for each row of `daily_totals`.

    The tolerance applies only to amounts; counts must match exactly.
    """

    def build_metric(name: str, values: list[Column]) -> Column:
        return struct(lit(name).alias("metric_name"), *values)

    scale = get_decimal_scale(totals, "a_amount")
    metrics = array(
        build_metric(
            AMOUNT_METRIC, comparison_columns("a_amount", "b_amount", tolerance, scale)
        ),
        build_metric(
            COUNT_METRIC, comparison_columns("a_count", "b_count", None, scale)
        ),
    )
    return totals.select(*keep, col("day").alias("metric_date"), inline(metrics))


def tolerance_sweep(totals: DataFrame, basis_points: Sequence[int]) -> DataFrame:
    """Check daily amounts at each tolerance, with and without `pass_zero_baseline`."""

    def check_tolerance(tolerance_bp: int) -> Column:
        fraction = Decimal(tolerance_bp) / 10_000
        strict = Tolerance(fraction, pass_zero_baseline=False)
        return struct(
            lit(tolerance_bp).alias("tolerance_bp"),
            amount_delta().alias("delta"),
            Tolerance(fraction).allows(amount_delta(), "b_amount").alias("passed"),
            strict.allows(amount_delta(), "b_amount").alias("passed_strict"),
        )

    results = inline(array(*map(check_tolerance, basis_points)))
    return totals.select(col("day").alias("metric_date"), results)


def local_day_totals(ledger: Ledger, zones: Sequence[str]) -> DataFrame:
    """Compare both sides' amounts and counts per time zone and local day, in a single pass."""

    def add_days(df: DataFrame, ts_col: str) -> DataFrame:
        days = array(*(struct(lit(zone), calendar_day(ts_col, zone)) for zone in zones))
        return df.select("*", inline(days).alias("time_zone", "day"))

    keys = [*ledger.by, "time_zone", "day"]
    sides = add_days(ledger.paid_payments, "paid_ts"), add_days(
        filter_paid(ledger.orders), "order_ts"
    )
    passed = (col("a_count") == col("b_count")) & EXACT.allows(
        amount_delta(), "b_amount"
    )
    return align_totals(*sides, keys).select(
        *keys,
        col("a_amount").alias("payment_amount"),
        col("a_count").alias("payment_count"),
        col("b_amount").alias("order_amount"),
        col("b_count").alias("order_count"),
        passed.alias("passed"),
    )


def drift_report(metrics: DataFrame) -> DataFrame:
    """Return the failed metrics, with a `line` column describing each discrepancy."""
    is_amount = col("metric_name") == AMOUNT_METRIC

    def format_value(name: str) -> Column:
        return format_amount(
            name, when(is_amount, get_decimal_scale(metrics, name)).otherwise(0)
        )

    line = format_string(
        "%s %s: payments=%s orders=%s delta=%s%s",
        "metric_name",
        col("metric_date").cast("string"),
        format_value("system_a_value"),
        format_value("system_b_value"),
        format_value("delta"),
        when(is_amount, format_string(" delta_pct=%.9g", "delta_pct")).otherwise(""),
    )
    return metrics.filter(~col("passed")).withColumn("line", line)


def gate_counters(mismatches: DataFrame, metrics: DataFrame) -> list[CounterSpec]:
    """Return counter specs for active mismatches, suppressed mismatches and failing metrics."""
    suppressed = col("suppressed")
    return [
        CounterSpec(
            mismatches, mismatch_count=~suppressed, suppressed_mismatch_count=suppressed
        ),
        CounterSpec(metrics, failing_metric_count=~col("passed")),
    ]


def is_reconciled() -> Column:
    """Return true if there are no active mismatches and no failing metrics.

    Suppressing a mismatch does not suppress the metric drift it causes.
    """
    return (col("mismatch_count") == 0) & (col("failing_metric_count") == 0)


def evaluate_gate(mismatches: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row with the three counts from `gate_counters` and the `recon_ok` flag."""
    return aggregate_counters(gate_counters(mismatches, metrics)).withColumn(
        "recon_ok", is_reconciled()
    )
