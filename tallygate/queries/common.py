"""Default reporting dates and read/write helpers shared by the queries."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans import staging
from tallygate.plans.audit import with_run_metadata
from tallygate.plans.ledger import Ledger
from tallygate.scratch import scratch_path
from tallygate.sources.inputs import read_input, read_inputs
from tallygate.sources.table import Table

# The close of the reporting year, used as the current time, and the start of its last quarter.
AS_OF = datetime(2025, 1, 15, tzinfo=UTC)
LAST_QUARTER = datetime(2024, 10, 1, tzinfo=UTC)


def read_raw(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the raw orders and raw payments."""
    return read_inputs(spark, folder, "orders_raw", "payments_raw")


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Read the raw feeds into a ledger of clean orders and payments."""
    return Ledger.from_raw(*read_raw(spark, folder))


def read_accounts(spark: SparkSession, folder: str) -> Ledger:
    """Read the staged orders and payments of customers who buy on account."""
    return Ledger(*read_inputs(spark, folder, "account_orders", "account_payments"))


def read_payments(
    spark: SparkSession, folder: str, status: str | None = None
) -> DataFrame:
    """Read and clean the payments, optionally filtering by status."""
    return staging.clean_payments(read_input(spark, folder, "payments_raw"), status)


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for `name` under `output`, or a new scratch path if `output` is not set."""
    return f"{output}/{name}" if output else scratch_path(spark, name)


def new_version_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a unique path under `output_path`. Versions sort by time; earlier ones are kept."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return f"{output_path(spark, output, name)}/{version}"


def publish(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Overwrite a table with `df` and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, output_path(spark, output, name), df.schema.toNullable().toDDL()
    )
    table.replace(df)
    return table.read()


def record(df: DataFrame, name: str, schema: str, output: str | None) -> DataFrame:
    """Append `df` to a result table as a new run and read it back without the run metadata."""
    spark = df.sparkSession
    table = Table(spark, output_path(spark, output, name), schema)
    return table.append(
        with_run_metadata(df, str(uuid.uuid4()), datetime.now(UTC))
    ).drop("run_id", "run_ts")
