"""Streaming jobs that consume raw orders, either alone or together with raw payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygate import schemas
from tallygate.functions.money import TOTAL
from tallygate.functions.times import calendar_day
from tallygate.jobs.incremental import (
    DailyTotals,
    LatestOrders,
    get_clean_order_changes,
)
from tallygate.operators.reshape import unpack_table, pack_tables, union_all
from tallygate.plans.ledger import filter_paid
from tallygate.plans.reconcile import daily_metrics
from tallygate.sources.table import Table
from tallygate.streaming.job import StreamJob
from tallygate.streaming.payments import deduplicate_valid_payments


class LiveOrders(StreamJob):
    """Upserts the latest version of each order into the `orders` table."""

    inputs = ("orders_raw",)
    is_stateful = False

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.orders = LatestOrders(spark, f"{base_path}/orders")

    def plan(self, orders_raw: DataFrame) -> DataFrame:
        return orders_raw

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        self.orders.merge(batch_df, tag)

    def result(self) -> DataFrame:
        return self.orders.read().drop("first_loaded_ts")


class LiveReconciliation(StreamJob):
    """Maintains daily reconciliation metrics in the `summary` table.

    When an order is updated, its previous version is retracted from that version's daily totals.
    """

    inputs = ("orders_raw", "payments_raw")

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.orders = LatestOrders(spark, f"{base_path}/orders")
        self.totals = DailyTotals(
            spark,
            f"{base_path}/totals",
            f"day date, a_amount {TOTAL}, a_count bigint, b_amount {TOTAL}, b_count bigint",
        )
        self.summary = Table(spark, f"{base_path}/recon_summary", schemas.METRICS)

    def plan(self, orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
        return pack_tables(
            order=orders_raw,
            payment=filter_paid(deduplicate_valid_payments(payments_raw)),
        )

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        payment_deltas = unpack_table(batch_df, "payment").select(
            calendar_day("paid_ts").alias("day"),
            col("amount").alias("a_amount"),
            lit(1).alias("a_count"),
        )
        merged_df = self.orders.merge(unpack_table(batch_df, "order"), tag)
        order_deltas = filter_paid(get_clean_order_changes(merged_df)).select(
            calendar_day("order_ts").alias("day"),
            (col("sign") * col("amount")).alias("b_amount"),
            col("sign").alias("b_count"),
        )
        self.totals.add(union_all([payment_deltas, order_deltas]), tag)
        self.summary.replace(daily_metrics(self.totals.read()), tag)

    def result(self) -> DataFrame:
        return self.summary.read()
