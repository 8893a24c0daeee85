"""Alerts for orders that are marked PAID but have no payment by the deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnotnull, lit, upper, when

from tallygate.functions.times import DAY, period_number, add_duration
from tallygate.operators.joins import skew_join
from tallygate.operators.reshape import union_with_label, union_all
from tallygate.plans import staging
from tallygate.rules import ORDERS, PAID, PAYMENTS
from tallygate.scratch import materialize
from tallygate.session import run_concurrently
from tallygate.sources.table import Table
from tallygate.streaming.job import StreamClock, StreamJob

WAITING = "waiting"
OVERDUE = "overdue"
SETTLED = "settled"


class PaymentDeadlines(StreamJob):
    """Checks that each PAID order version has a PAID payment within `deadline` of its timestamp.

    A version becomes overdue once ingestion time passes its deadline. A late-arriving payment that
    was made on time retracts the alert. A stream-stream join supports neither this nor orders with
    many versions and many payments, so state is kept in tables: the versions that were unpaid on
    arrival, and each order's first and last payment per period. Each batch re-evaluates only the
    orders it contains and the deadlines that expire during it.
    """

    inputs = ("orders_raw", "payments_raw")
    is_stateful = False

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = DAY
    ) -> None:
        super().__init__(spark, folder)
        self.deadline = deadline
        self.clock = StreamClock(spark, f"{folder}/clock")
        self.payment_times = Table(
            spark,
            f"{folder}/payment_times",
            "order_id string, period bigint, first_ts timestamp, last_ts timestamp",
            lookup_by="order_id",
        )
        self.watches = Table(
            spark,
            f"{folder}/watches",
            "order_id string, ts timestamp, state string",
            key=["order_id", "ts"],
            lookup_by="order_id",
        )

    def plan(self, orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
        def select_paid_events(df: DataFrame, timestamp_col: str) -> DataFrame:
            paid_df = df.filter((upper("status") == PAID) & isnotnull(timestamp_col))
            return paid_df.select(
                "order_id", col(timestamp_col).alias("ts"), "loaded_ts"
            )

        orders_df = staging.drop_blank_keys(orders_raw, ORDERS)
        payments_df = staging.drop_blank_keys(payments_raw, PAYMENTS)
        valid_payments_df = payments_df.filter(
            staging.first_violation(PAYMENTS).isNull()
        )
        event_dfs = {
            True: select_paid_events(orders_df, "order_ts"),
            False: select_paid_events(valid_payments_df, "paid_ts"),
        }
        return union_with_label("is_order", event_dfs)

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        payment_times_df = (
            batch_df.filter(~col("is_order"))
            .groupBy("order_id", self._period())
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )
        self.payment_times.compact_if_due()
        previous_ts, current_ts, _ = run_concurrently(
            self.spark,
            self.clock.now,
            lambda: self.clock.now(batch_df),
            lambda: self.payment_times.append(payment_times_df, tag),
        )
        is_due_in_batch = col("ts").between(
            *(add_duration(ts, -self.deadline) for ts in (previous_ts, current_ts))
        )
        affected_df = union_all(
            [self.watches.lookup(batch_df), self.watches.read().filter(is_due_in_batch)]
        )
        unsettled_df = affected_df.filter(col("state") != SETTLED)
        versions_df = union_all(
            [unsettled_df, batch_df.filter("is_order").select("order_id", "ts")]
        )
        changes_df = self._changes(
            materialize(versions_df.select("*", self._period())), current_ts
        )
        self.watches.upsert(changes_df, tag)
        self.clock.advance(batch_df, tag)

    def close(self) -> None:
        """Mark all waiting order versions as overdue. Call when no more input is expected."""
        waiting_df = self.watches.read().filter(col("state") == WAITING)
        self.watches.upsert(waiting_df.withColumn("state", lit(OVERDUE)))

    def result(self) -> DataFrame:
        """Return the overdue order versions."""
        overdue_df = self.watches.read().filter(col("state") == OVERDUE)
        deadline_ts = add_duration("ts", self.deadline).alias("deadline_ts")
        return overdue_df.select("order_id", col("ts").alias("order_ts"), deadline_ts)

    def _period(self) -> Column:
        return period_number("ts", self.deadline).alias("period")

    def _nearest_payments(self, versions_df: DataFrame) -> DataFrame:
        """Return each order's last payment per period (`last_ts`) and first in the next (`next_ts`).

        The period length equals the deadline, so checking these two is enough: if any payment is
        on time for a version, so is either the last in its period or the first in the next.
        """
        is_same_period = col("periods_back") == 0
        return (
            self.payment_times.lookup(versions_df)
            .withColumn("periods_back", explode(lit([0, 1])))
            .groupBy("order_id", (col("period") - col("periods_back")).alias("period"))
            .agg(
                F.max(when(is_same_period, col("last_ts"))).alias("last_ts"),
                F.min(when(~is_same_period, col("first_ts"))).alias("next_ts"),
            )
        )

    def _changes(self, versions_df: DataFrame, current_ts: Column) -> DataFrame:
        """Return order versions whose state changed. Versions paid on arrival are never stored."""
        deadline_ts = add_duration("ts", self.deadline)
        is_paid = (
            (col("last_ts") >= col("ts")) | (col("next_ts") <= deadline_ts)
        ).eqNullSafe(True)
        is_past_due = (deadline_ts < current_ts) | (col("was") == OVERDUE)
        state = (
            when(col("is_paid"), SETTLED).when(is_past_due, OVERDUE).otherwise(WAITING)
        )
        return (
            skew_join(
                versions_df,
                self._nearest_payments(versions_df),
                ["order_id", "period"],
                "left",
            )
            .filter(~is_paid | isnotnull("state"))
            .groupBy("order_id", "ts")
            .agg(bool_or(is_paid).alias("is_paid"), F.max("state").alias("was"))
            .withColumn("state", state)
            .filter(~col("state").eqNullSafe(col("was")))
        )
