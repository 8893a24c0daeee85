"""Data quality monitoring for incoming feeds over sliding windows of ingestion time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, window

from tallygate.plans.quality import apply_per_feed, raw_violation_conditions
from tallygate.rules import ORDERS, Feed
from tallygate.sources.table import Table
from tallygate.streaming.job import StreamJob


class QualityMonitor(StreamJob):
    """Maintains row and violation counts per feed and window in the `windows` table.

    State is only one row per feed and window, so windows never need to be evicted.
    """

    inputs = ("orders_raw", "payments_raw")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        self._faults = list(raw_violation_conditions(ORDERS))
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ["row_count", *self._faults]
        )
        self.windows = Table(
            spark,
            f"{folder}/windows",
            f"feed string, window_start timestamp, {counts_ddl}, passed boolean",
            key=["window_start", "feed"],
        )

    def plan(self, orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
        def flag_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
            return raw_df.withColumns(raw_violation_conditions(feed)).select(
                "loaded_ts", *self._faults
            )

        violation_counts = (count_if(name).alias(name) for name in self._faults)
        return (
            apply_per_feed(flag_violations, orders_raw, payments_raw)
            .groupBy("feed", window("loaded_ts", self.length, self.slide))
            .agg(count("*").alias("row_count"), *violation_counts)
            .withColumn("window_start", col("window.start"))
            .withColumn("passed", greatest(*self._faults) == 0)
        )

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        self.windows.upsert(batch_df, tag)

    def result(self) -> DataFrame:
        return self.windows.read()
