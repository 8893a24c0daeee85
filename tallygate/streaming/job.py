"""Shared support for streaming jobs: checkpointing and exactly-once writes."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallygate.session import cached
from tallygate.sources.table import Table

# State can hold a key for every payment ever seen, so default to RocksDB to keep it off the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings while a query starts and clones the session."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder.

    A job created on the same folder resumes from the checkpoint. Spark replays an interrupted
    batch; writes are tagged with the batch ID, so those already committed are skipped.
    """

    # The raw tables that `plan` takes, and whether it keeps state in Spark's state store.
    inputs: tuple[str, ...] = ()
    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def plan(self, *sources: DataFrame) -> DataFrame:
        """Build the stream whose batches go to `commit`. Aggregations emit only updated rows."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one batch to the job's tables, passing `tag` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as of its latest batch."""

    def start(self, *sources: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.plan(*sources)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        with _use_state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*sources, availableNow=True).awaitTermination()

    def follow(self, *sources: DataFrame, pause: timedelta) -> None:
        """Poll for and process new data indefinitely, sleeping for `pause` between runs."""
        while True:
            self.catch_up(*sources)
            time.sleep(pause.total_seconds())

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch_{batch_id}"
        if not self.is_stateful:
            self.commit(batch_df, tag)
            return
        # State must be updated exactly once, which requires evaluating the entire batch. Caching
        # and counting ensures this even if the batch is written repeatedly or not at all.
        with cached(batch_df):
            batch_df.count()
            self.commit(batch_df, tag)


class StreamClock:
    """Tracks the latest ingestion time a job has seen. Unlike a watermark, it drops no rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, "loaded_ts timestamp")

    def read(self) -> DataFrame:
        """Return the clock time as a `loaded_ts` column with at most one row."""
        return self._table.read()

    def now(self, batch_df: DataFrame | None = None) -> Column:
        """Return the clock time, including `batch_df` if given, or null if no rows were seen."""
        microseconds = (
            self._latest(batch_df).select(unix_micros("loaded_ts")).first()[0]
        )
        return timestamp_micros(lit(microseconds).cast("long"))

    def advance(self, batch_df: DataFrame, tag: str | None = None) -> None:
        """Advance the clock to the batch's latest `loaded_ts`."""
        self._table.replace(self._latest(batch_df), tag)

    def _latest(self, batch_df: DataFrame | None) -> DataFrame:
        timestamps_df = (
            self.read()
            if batch_df is None
            else self.read().union(batch_df.select("loaded_ts"))
        )
        return timestamps_df.agg(F.max("loaded_ts").alias("loaded_ts"))
