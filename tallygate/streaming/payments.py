"""Streaming jobs that consume raw payments.

A streaming job cannot know whether a duplicate ID will arrive later. Unlike a batch run, these
jobs therefore accept a redelivered payment once and keep distinct payments that share an ID.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, isnotnull

from tallygate import schemas
from tallygate.functions.money import TOTAL, total
from tallygate.functions.times import DAY, calendar_day, day_start, add_duration
from tallygate.jobs.incremental import DailyTotals
from tallygate.operators.joins import find_hot_keys
from tallygate.operators.pruning import prune_by_ids
from tallygate.operators.reshape import unpack_table, pack_tables
from tallygate.plans import staging
from tallygate.plans.ledger import Ledger, filter_paid
from tallygate.plans.reconcile import MISMATCH_KEY, with_mismatch_key, flag_suppressed
from tallygate.plans.revenue import daily_revenue
from tallygate.rules import PAYMENTS
from tallygate.scratch import materialize
from tallygate.sources.table import Table
from tallygate.streaming.job import StreamClock, StreamJob


def _validate_payments(payments_raw: DataFrame) -> DataFrame:
    keyed_df = staging.drop_blank_keys(payments_raw, PAYMENTS)
    return keyed_df.withColumn("reason", staging.first_violation(PAYMENTS))


def deduplicate_valid_payments(payments_raw: DataFrame) -> DataFrame:
    """Validate, cast and deduplicate payments across micro-batches.

    Each payment is emitted in the first batch that contains it, with its earliest `loaded_ts` in
    that batch. `dropDuplicates` alone would shuffle all duplicates of a payment to one task and
    keep an arbitrary timestamp, so it runs after an aggregation and reuses that shuffle.
    """
    return (
        staging.accepted(_validate_payments(payments_raw), PAYMENTS, "loaded_ts")
        .groupBy(*PAYMENTS.columns)
        .agg(F.min("loaded_ts").alias("loaded_ts"))
        .dropDuplicates(list(PAYMENTS.columns))
    )


class PaymentIntake(StreamJob):
    """Appends deduplicated valid payments to `accepted` and invalid rows to `quarantine`."""

    inputs = ("payments_raw",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.accepted = Table(spark, f"{base_path}/accepted", schemas.PAYMENTS_CLEAN)
        self.quarantine = Table(
            spark, f"{base_path}/quarantine", f"{schemas.PAYMENTS_RAW}, reason string"
        )

    def plan(self, payments_raw: DataFrame) -> DataFrame:
        invalid_df = _validate_payments(payments_raw).filter(isnotnull("reason"))
        return pack_tables(
            accepted=deduplicate_valid_payments(payments_raw), invalid=invalid_df
        )

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        self.accepted.append(unpack_table(batch_df, "accepted"), tag)
        self.quarantine.append(unpack_table(batch_df, "invalid"), tag)

    def result(self) -> DataFrame:
        return self.accepted.read()


class LiveRevenue(StreamJob):
    """Maintains daily gross revenue in `mart`.

    A late-arriving payment updates the total for its payment date, with no lateness limit.
    """

    inputs = ("payments_raw",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.mart = DailyTotals(
            spark, f"{base_path}/fact_revenue_daily", schemas.REVENUE_DAILY
        )

    def plan(self, payments_raw: DataFrame) -> DataFrame:
        return filter_paid(deduplicate_valid_payments(payments_raw))

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        self.mart.add(daily_revenue(batch_df), tag)

    def result(self) -> DataFrame:
        return self.mart.read()


class ClosedRevenue(StreamJob):
    """Closes each revenue day after a grace period and records late payments in `adjustments`.

    `days` holds the on-time and late totals. The clock advances only after `catch_up` has processed
    all available input, so results do not depend on how a backlog is split into micro-batches.
    Subsequent payments are treated as arriving no earlier than the clock time, so a closed day's
    on-time totals never change.
    """

    inputs = ("payments_raw",)

    def __init__(
        self, spark: SparkSession, base_path: str, grace: timedelta = 2 * DAY
    ) -> None:
        super().__init__(spark, base_path)
        self.grace = grace
        self.seen = StreamClock(spark, f"{base_path}/seen")
        self.clock = StreamClock(spark, f"{base_path}/clock")
        self.adjustments = Table(
            spark,
            f"{base_path}/adjustments",
            f"day date, {schemas.PAYMENTS_CLEAN}, loaded_ts timestamp",
        )
        self.days = DailyTotals(
            spark,
            f"{base_path}/days",
            f"""day date, on_time_amount {TOTAL}, on_time_count bigint,
                late_amount {TOTAL}, late_count bigint""",
        )

    def plan(self, payments_raw: DataFrame) -> DataFrame:
        return filter_paid(deduplicate_valid_payments(payments_raw)).withColumn(
            "day", calendar_day("paid_ts")
        )

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        cutoff_ts = add_duration(day_start("day"), DAY + self.grace)
        is_late = greatest("loaded_ts", self.clock.now()) >= cutoff_ts
        daily_deltas = batch_df.groupBy("day").agg(
            total("amount", ~is_late).alias("on_time_amount"),
            count_if(~is_late).alias("on_time_count"),
            total("amount", is_late).alias("late_amount"),
            count_if(is_late).alias("late_count"),
        )
        self.adjustments.append(batch_df.filter(is_late), tag)
        self.days.add(daily_deltas, tag)
        self.seen.advance(batch_df, tag)

    def catch_up(self, *sources: DataFrame) -> None:
        super().catch_up(*sources)
        self.clock.advance(self.seen.read())

    def result(self) -> DataFrame:
        return self.days.read()


class OrphanAlerts(StreamJob):
    """Appends PAID payments with no match in a static table of clean orders to `alerts`.

    Only orphans need to be tracked, so redeliveries are deduplicated against `alerts` itself. If
    the orders are stored sorted by ID, each batch scans only the ranges around its own order IDs.
    """

    inputs = ("payments_raw",)
    is_stateful = False

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        orders: DataFrame,
        exceptions: DataFrame,
        as_of: datetime | None = None,
    ) -> None:
        """Only exceptions that expire after `as_of` (default: batch processing time) apply."""
        super().__init__(spark, base_path)
        self.orders = orders
        self.exceptions = exceptions
        self.as_of = as_of
        self.alerts = Table(
            spark,
            f"{base_path}/alerts",
            f"{schemas.PAYMENTS_CLEAN}, suppressed boolean, exception_ticket_id string",
            lookup_by="payment_id",
        )

    def plan(self, payments_raw: DataFrame) -> DataFrame:
        return filter_paid(staging.accepted(_validate_payments(payments_raw), PAYMENTS))

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        self.alerts.compact_if_due()
        pruned_orders = prune_by_ids(self.orders, batch_df, "order_id")
        orphans = materialize(Ledger(pruned_orders, batch_df).orphans().distinct())
        new_orphans = orphans.join(
            self.alerts.lookup(orphans), list(PAYMENTS.columns), "left_anti"
        )
        as_of = self.as_of or datetime.now(UTC)
        hot_keys = find_hot_keys(with_mismatch_key(orphans), MISMATCH_KEY)
        self.alerts.append(
            flag_suppressed(
                with_mismatch_key(new_orphans), self.exceptions, as_of, hot_keys
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("status")
