"""Incremental table updates that apply new batches without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallygate import schemas
from tallygate.functions.money import AMOUNT
from tallygate.functions.times import calendar_day
from tallygate.operators.reshape import union_with_label, union_all
from tallygate.plans import staging
from tallygate.rules import ORDERS, PAID
from tallygate.sources.table import Table


class DailyTotals:
    """Totals per `day`, maintained incrementally from signed deltas."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.table = Table(spark, path, schema, key=["day"])
        self._measures = [
            name for name in StructType.fromDDL(schema).names if name != "day"
        ]

    def add(self, deltas_df: DataFrame, tag: str) -> None:
        """Apply signed deltas once per tag, upserting only the affected days."""
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in self._measures)
        totals_df = (
            union_with_label("touched", {False: self.table.read(), True: deltas_df})
            .groupBy("day")
            .agg(bool_or("touched").alias("touched"), *sums)
        )
        self.table.upsert(totals_df.filter("touched"), tag)

    def read(self) -> DataFrame:
        """Return the current totals, excluding days where every measure nets to zero."""
        is_nonzero = array(*(col(name) != 0 for name in self._measures))
        return self.table.read().filter(array_contains(is_nonzero, True))


class LatestOrders:
    """Staging orders table, maintained by merges that tolerate out-of-order and replayed batches.

    The latest version of each order is stored raw, even if it is quarantined, because later
    batches are compared against its raw values and an older version must not replace it.
    """

    _STATE = ("customer_id", "order_ts", "status", "amount", "first_loaded_ts")
    _STATE_SCHEMA = """
        customer_id string, order_ts timestamp, status string, amount string,
        first_loaded_ts timestamp"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        state_ddl = self._STATE_SCHEMA
        schema = (
            f"order_id string, {state_ddl}, reason string, replaced struct<{state_ddl}>"
        )
        self.table = Table(spark, path, schema, key=["order_id"], lookup_by="order_id")

    def merge(self, batch_df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert raw orders and return the changed rows, with the prior version in `replaced`."""
        state = struct(*self._STATE)
        existing_df = self.table.lookup(batch_df).withColumn("replaced", state)
        incoming_df = batch_df.withColumnRenamed("loaded_ts", "first_loaded_ts")
        latest_df = staging.summarize_orders(
            union_all([existing_df, staging.drop_blank_keys(incoming_df, ORDERS)]),
            first_loaded_ts=F.min("first_loaded_ts"),
            replaced=first("replaced", ignorenulls=True),
        )
        return self.table.upsert(
            latest_df.filter(~state.eqNullSafe(col("replaced"))), tag
        )

    def read(self) -> DataFrame:
        """Return the clean orders, each with the timestamp it was first loaded."""
        return staging.accepted(self.table.read(), ORDERS, "first_loaded_ts")

    def quarantine(self) -> DataFrame:
        """Return the orders whose latest version violates a constraint."""
        return staging.get_quarantined_rows(self.table.read(), ORDERS)


def get_clean_order_changes(merged_df: DataFrame) -> DataFrame:
    """Return the clean rows added (`sign` 1) and retracted (`sign` -1) by `LatestOrders.merge`."""
    previous_df = merged_df.filter(isnotnull("replaced")).select(
        "order_id", "replaced.*"
    )
    retracted_df = staging.accepted(
        previous_df.withColumn("reason", staging.first_violation(ORDERS)), ORDERS
    )
    return union_with_label(
        "sign", {1: staging.accepted(merged_df, ORDERS), -1: retracted_df}
    )


class RevenueMart:
    """Incremental daily gross revenue that always matches a full rebuild from all batches so far.

    A duplicate payment id also invalidates the earlier payment, so the latest booking is stored
    for every id: `sign` is 1 if it is counted, -1 if it was reversed and 0 if it was never counted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"payment_id string, day date, amount {AMOUNT}, sign int"
        self.bookings = Table(
            spark,
            f"{folder}/bookings",
            schema,
            key=["payment_id"],
            lookup_by="payment_id",
        )
        self.days = DailyTotals(
            spark, f"{folder}/fact_revenue_daily", schemas.REVENUE_DAILY
        )

    def refresh(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply a batch of raw payments. A retry with the same `batch_id` skips completed writes."""
        first_booking = struct(
            calendar_day("paid_ts").alias("day"),
            "amount",
            col("qualifies").cast("int").alias("sign"),
        )
        reversal = struct("day", "amount", (-col("sign")).alias("sign")).alias(
            "reversal"
        )
        reversals_df = self.bookings.lookup(batch_df).select("payment_id", reversal)
        bookings_df = (
            staging.payments_by_id(batch_df, PAID)
            .join(reversals_df, "payment_id", "left")
            .filter(isnull("reversal") | (col("reversal.sign") == -1))
            .select("payment_id", coalesce("reversal", first_booking).alias("booking"))
            .select("payment_id", "booking.*")
        )
        booked_df = self.bookings.upsert(bookings_df, batch_id).filter(col("sign") != 0)
        deltas = {"paid_amount": col("sign") * col("amount"), "paid_count": col("sign")}
        self.days.add(booked_df.withColumns(deltas), batch_id)

    def read(self) -> DataFrame:
        """Return the published daily revenue."""
        return self.days.read()
