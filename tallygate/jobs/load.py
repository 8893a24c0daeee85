"""CSV ingestion into a raw table. Each dataset is loaded atomically."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, format_string, min_by, struct

from tallygate import filesystem
from tallygate.jobs.run_table import RunTable
from tallygate.rules import FEEDS, RECORD_COLUMNS
from tallygate.session import create_local_dataframe
from tallygate.sources import csv_feeds
from tallygate.sources.csv_feeds import CsvFormat, FeedPath
from tallygate.sources.table import Table


def summarize_row_errors(
    errors_df: DataFrame, summary: str, order: Column, detail: Column
) -> dict[int, str]:
    """Map each `dataset_no` with invalid rows to a message with the error count and first error."""
    message = format_string(
        f"{summary}: %d, first %s", count("*"), min_by(detail, order)
    )
    return dict(errors_df.groupBy("dataset_no").agg(message).collect())


def summarize_rejected_lines(rejected_df: DataFrame) -> dict[int, str]:
    """Map each `dataset_no` with rejected lines to an error message."""
    return summarize_row_errors(
        rejected_df,
        "lines that cannot be loaded",
        struct("source_file", "line_no"),
        format_string("%s in line %d of %s", "reason", "line_no", "source_file"),
    )


def ingest_feeds(
    spark: SparkSession,
    folders: Sequence[str],
    csv: CsvFormat,
    write_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[int, str]]:
    """Parse and write the feeds; return the rows and per-dataset errors for missing or unreadable files.

    An unreadable file fails only its own dataset; the read is retried for the remaining datasets.
    """
    feed_paths = csv_feeds.find_feeds(spark, folders)
    available_feeds = {(path.dataset_no, path.feed) for path in feed_paths}
    failures = {
        dataset_no: f"no {feed.name} file in {folder}"
        for dataset_no, folder in enumerate(folders)
        for feed in FEEDS
        if (dataset_no, feed.name) not in available_feeds
    }
    while True:
        try:
            return write_fn(csv_feeds.read_feeds(spark, feed_paths, csv)), failures
        except (Py4JJavaError, PySparkException) as error:
            unreadable = _find_unreadable_datasets(spark, feed_paths, str(error))
            if not unreadable:
                raise
            failures |= unreadable
            feed_paths = [
                path for path in feed_paths if path.dataset_no not in unreadable
            ]


def _find_unreadable_datasets(
    spark: SparkSession, feeds: Sequence[FeedPath], message: str
) -> dict[int, str]:
    """Return an error for each dataset with a file named in Spark's FAILED_READ_FILE message."""
    message = message.replace(":///", ":/")
    return {
        feed.dataset_no: f"cannot read the {feed.feed} in {feed.path}"
        for feed in feeds
        for suffix in ("/", ". ")
        if f"reading file {filesystem.to_qualified_uri(spark, feed.path)}{suffix}"
        in message
    }


class RawLayer:
    """Standalone ingestion step that exposes the fully loaded datasets from the latest load.

    Lines are written once. A load is published by overwriting a small manifest of valid datasets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schema = f"dataset_no int, {csv_feeds.PARSED_LINES_SCHEMA}"
        self._lines = RunTable(spark, f"{folder}/feeds", schema, ["feed", "loaded"])
        self._datasets = Table(
            spark,
            f"{folder}/datasets",
            "load_id string, dataset_no int, data_dir string",
        )

    def load(
        self, folders: Mapping[str, str], csv: CsvFormat = CsvFormat()
    ) -> DataFrame:
        """Load `folders`, keyed by dataset name, in place of the previous load; return the records."""
        load_id = uuid.uuid4().hex
        write_fn = partial(self._lines.write, batch_id=load_id)
        parsed_df, failures = ingest_feeds(
            self._spark, list(folders.values()), csv, write_fn
        )
        invalid_df = (
            csv_feeds.find_files_with_errors(parsed_df, ["dataset_no"])
            .select("dataset_no")
            .distinct()
        )
        failed_ids = {
            *failures,
            *(dataset.dataset_no for dataset in invalid_df.collect()),
        }
        manifest = [
            (load_id, *entry)
            for entry in enumerate(folders)
            if entry[0] not in failed_ids
        ]
        datasets_df = self._datasets.replace(
            create_local_dataframe(self._spark, manifest, self._datasets.schema)
        )
        return _select_raw_records(parsed_df, datasets_df)

    def read(self) -> DataFrame:
        """Return the records from the latest load."""
        datasets_df = self._datasets.read()
        return _select_raw_records(
            self._lines.read(row.load_id for row in datasets_df.take(1)), datasets_df
        )


def _select_raw_records(parsed_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    records_df = parsed_df.filter("loaded").join(datasets_df, "dataset_no")
    return records_df.select("data_dir", "feed", *RECORD_COLUMNS)
