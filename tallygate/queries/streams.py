"""Queries that run the streaming jobs on a folder's tables until all available data is processed.

With `waves=1`, a job streams the source files in place. With more, rows are replayed in arrival
order in that many batches, and the job stops after each batch and resumes from its checkpoint.
A job with an `output` folder always reads in place, so that later calls process only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallygate import filesystem
from tallygate.operators.pruning import SMALL_PAGE_OPTIONS
from tallygate.plans import staging
from tallygate.queries.common import AS_OF, output_path
from tallygate.scratch import materialize, scratch_path
from tallygate.sources import archive
from tallygate.sources.inputs import read_input, read_inputs, stream_inputs
from tallygate.streaming.deadlines import PaymentDeadlines
from tallygate.streaming.files import FileIngest
from tallygate.streaming.job import StreamJob
from tallygate.streaming.monitor import QualityMonitor
from tallygate.streaming.orders import LiveOrders, LiveReconciliation
from tallygate.streaming.payments import (
    ClosedRevenue,
    LiveRevenue,
    OrphanAlerts,
    PaymentIntake,
)
from tallygate.streaming.replay import replay, wave_number


def _catch_up(job: StreamJob, folder: str, waves: int, output: str | None) -> None:
    spark = job.spark
    if waves == 1 or output:
        job.catch_up(*stream_inputs(spark, folder, *job.inputs))
    else:
        replay(
            job,
            read_inputs(spark, folder, *job.inputs),
            scratch_path(spark, "landing"),
            waves,
        )


def stream_file_ingest(
    spark: SparkSession, folder: str, waves: int = 2, output: str | None = None
) -> DataFrame:
    """Ingest archived CSV files as they arrive and count loaded and rejected records per file."""
    lines = read_input(spark, folder, "feed_lines")
    job = FileIngest(
        spark, *(output_path(spark, output, name) for name in ("ingest", "landing"))
    )
    pending_lines = lines
    if filesystem.exists(spark, job.landing):
        job.catch_up()
        pending_lines = archive.exclude_restored_files(lines, job.lines.read())
    batch_col = wave_number(pending_lines, col("file_id"), waves)
    for batch_index in range(waves):
        archive.restore_datasets(
            pending_lines.filter(batch_col == batch_index), job.landing
        )
        job.catch_up()
    file_stats = (
        job.result()
        .groupBy(
            "dataset", "feed", archive.restored_file_id("source_file").alias("file_id")
        )
        .agg(
            count_if("loaded").alias("loaded_rows"),
            count_if(~col("loaded")).alias("rejected_rows"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    return (
        archive.summarize_restored_datasets(lines)
        .join(file_stats, "dataset")
        .drop("dataset", "count")
    )


def stream_payment_intake(
    spark: SparkSession, folder: str, waves: int = 1, output: str | None = None
) -> DataFrame:
    """Validate and cast a payment stream, deduplicating redeliveries and quarantining bad rows."""
    job = PaymentIntake(spark, output_path(spark, output, "intake"))
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_latest_orders(
    spark: SparkSession, folder: str, waves: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert staging orders from a stream that includes late and duplicate versions."""
    job = LiveOrders(spark, output_path(spark, output, "orders"))
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_revenue_mart(
    spark: SparkSession, folder: str, waves: int = 3, output: str | None = None
) -> DataFrame:
    """Update daily gross revenue incrementally, restating past days for late-arriving payments."""
    job = LiveRevenue(spark, output_path(spark, output, "revenue"))
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_daily_recon(
    spark: SparkSession, folder: str, waves: int = 1, output: str | None = None
) -> DataFrame:
    """Update the daily metrics incrementally as orders change and payments arrive."""
    job = LiveReconciliation(spark, output_path(spark, output, "reconciliation"))
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_orphan_alerts(
    spark: SparkSession,
    folder: str,
    waves: int = 1,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Raise an alert for each incoming PAID payment that matches no staged order."""
    orders = staging.clean_orders(read_input(spark, folder, "orders_raw"))
    order_ids = materialize(
        orders.select("order_id").sort("order_id"), **SMALL_PAGE_OPTIONS
    )
    exceptions = read_input(spark, folder, "recon_exceptions")
    job = OrphanAlerts(
        spark, output_path(spark, output, "alerts"), order_ids, exceptions, as_of
    )
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_payment_deadline(
    spark: SparkSession, folder: str, waves: int = 1, output: str | None = None
) -> DataFrame:
    """Match both streams in event time and alert on PAID orders with no payment within a day.

    An alert is retracted if its payment was made on time but arrived late. Orders that are still
    pending when the input ends are also reported.
    """
    job = PaymentDeadlines(spark, output_path(spark, output, "deadlines"))
    _catch_up(job, folder, waves, output)
    job.close()
    return job.result()


def stream_check_windows(
    spark: SparkSession, folder: str, waves: int = 1, output: str | None = None
) -> DataFrame:
    """Count data quality violations in both feeds over 24-hour windows sliding every six hours."""
    job = QualityMonitor(spark, output_path(spark, output, "monitor"))
    _catch_up(job, folder, waves, output)
    return job.result()


def stream_late_payments(
    spark: SparkSession, folder: str, waves: int = 2, output: str | None = None
) -> DataFrame:
    """Finalize each day's revenue after 48 hours and record later arrivals as adjustments."""
    job = ClosedRevenue(spark, output_path(spark, output, "closing"))
    _catch_up(job, folder, waves, output)
    return job.result()
