"""Batch and streaming readers for input tables stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallygate import filesystem, schemas
from tallygate.session import get_shuffle_partitions

INPUT_SCHEMAS = {
    "orders_raw": schemas.ORDERS_RAW,
    "payments_raw": schemas.PAYMENTS_RAW,
    "feed_lines": schemas.FEED_LINES,
    "recon_exceptions": schemas.EXCEPTIONS,
    "exception_requests": schemas.EXCEPTION_REQUESTS,
    "match_reviews": schemas.MATCH_REVIEWS,
    "run_audit": schemas.RUNS,
    "run_updates": schemas.RUN_UPDATES,
    "past_tests": schemas.TEST_RESULTS,
    "past_metrics": schemas.RECON_SUMMARY,
    "past_mismatches": schemas.ROW_MISMATCHES,
}

# Approximate micro-batch size per shuffle partition when a stream processes a backlog.
BATCH_BYTES_PER_PARTITION = 128 * 2**20

# By default Spark ignores files more than a week older than the newest one. Files delivered by
# rename keep their modification time, so the age limit is effectively disabled.
_MAX_FILE_AGE = "36500d"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its schema from `INPUT_SCHEMAS`, or infer the schema if not listed."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder, in the order given."""
    return [read_input(spark, folder, name) for name in names]


def stream_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Stream existing and new files of the named tables, which must be in `INPUT_SCHEMAS`."""
    return [_stream_input(spark, folder, name) for name in names]


def _stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # Spark can stream a directory or glob pattern, but not a single file path.
        path = f"{folder}/{{{name}}}.parquet"
    return stream_parquet(spark, path, INPUT_SCHEMAS[name])


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes each new file once, regardless of its modification time."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern in size-limited micro-batches."""
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
