"""End-to-end queries on CSV files, which are restored from the `feed_lines` archive table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.jobs.load import RawLayer
from tallygate.jobs.run import RunOptions, run_files
from tallygate.jobs.warehouse import Warehouse
from tallygate.queries.common import AS_OF, output_path, publish
from tallygate.scratch import scratch_path
from tallygate.sources import archive
from tallygate.sources.inputs import read_input


def _restore_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    lines = read_input(spark, folder, "feed_lines")
    return archive.restore_datasets(lines, scratch_path(spark, "datasets"))


def _run_datasets(
    spark: SparkSession, folder: str, as_of: datetime, output: str | None
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, output_path(spark, output, "warehouse"))
    options = RunOptions(
        as_of=as_of, exceptions=read_input(spark, folder, "recon_exceptions")
    )
    return warehouse, run_files(warehouse, _restore_datasets(spark, folder), options)


def load_raw_layer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each dataset's CSV files, mapping columns by header name, and return the loaded records.

    Timestamps are parsed and all other values stay as raw strings. A dataset returns no rows if it
    is missing a feed or has any line reported by `load_errors`.
    """
    return RawLayer(spark, output_path(spark, output, "raw")).load(
        _restore_datasets(spark, folder)
    )


def load_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the CSV lines that fail a load, with their location and reason, for the sender to fix.

    The reason is 'missing_column' if the file's header lacks one of the feed's five columns, and
    'bad_timestamp' if the timestamp is present but isn't an ISO 8601 instant.
    """
    rejected_lines = archive.find_rejected_lines(
        read_input(spark, folder, "feed_lines")
    )
    return publish(rejected_lines, "load_errors", output)


def gated_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run each dataset in strict mode and return its status and exit code.

    The status is ERROR if the dataset fails to load or violates a constraint, FAIL if a check or
    daily metric fails or a mismatch is active, and SUCCESS otherwise. Datasets are independent.
    """
    _, run_results = _run_datasets(spark, folder, as_of, output)
    return run_results.select(
        "data_dir",
        "run_id",
        "status",
        "tests_ok",
        "recon_ok",
        "mismatch_count",
        "suppressed_mismatch_count",
        "failing_metric_count",
        "exit_code",
        "error_message",
    )


def files_to_findings(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run each dataset and return its stored check results, mismatches and metrics.

    `kind` is 'test', 'mismatch' or 'metric'. `subject` is the payment id for a mismatch and the
    date for a metric. A suppressed mismatch counts as passed.
    """
    warehouse, run_results = _run_datasets(spark, folder, as_of, output)
    report = warehouse.report(*(run.run_id for run in run_results.collect()))
    value_columns = ["details", "system_a_value", "system_b_value"]
    return report.select(
        "data_dir", "kind", "name", "subject", "passed", *value_columns
    )


def files_to_revenue_mart(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run each dataset and return its published daily revenue with the run status."""
    warehouse, run_results = _run_datasets(spark, folder, as_of, output)
    statuses = run_results.select("run_id", col("status").alias("run_status"))
    return (
        warehouse.published()
        .fact_revenue_daily()
        .join(statuses, "run_id")
        .drop("run_id")
    )
