"""Ingest CSV files into the raw layer as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_extract, split

from tallygate import filesystem
from tallygate.operators.reshape import union_all
from tallygate.rules import Feed
from tallygate.sources import csv_feeds
from tallygate.sources.inputs import create_file_stream_reader
from tallygate.sources.table import Table
from tallygate.streaming.job import StreamJob

MAX_FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class FileIngest(StreamJob):
    """Ingests datasets from a landing folder, quarantining rejected lines without blocking.

    Files must arrive atomically, by rename or upload, because each is read only once.
    """

    is_stateful = False

    def __init__(self, spark: SparkSession, folder: str, landing: str) -> None:
        super().__init__(spark, folder)
        self.landing = landing
        self.lines = Table(
            spark,
            f"{folder}/raw",
            f"dataset string, {csv_feeds.PARSED_LINES_SCHEMA}",
            partition_by=["feed", "loaded"],
        )

    def plan(self) -> DataFrame:
        """Stream the paths of new files. Their content is read once their headers are known."""
        reader = (
            create_file_stream_reader(self.spark)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
        )
        options = {
            "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
            "recursiveFileLookup": True,
        }
        return reader.load(self.landing, **options).select("path")

    def commit(self, batch_df: DataFrame, tag: str) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            self.lines.append(
                csv_feeds.parse_files(self.spark, paths, self._label), tag
            )

    def raw(self, feed: Feed) -> DataFrame:
        """Return the loaded records of a feed, with their `dataset` folder and `source_file`."""
        return csv_feeds.select_loaded_records(
            self.lines.read(), feed, ["dataset", "source_file"]
        )

    def refused(self) -> DataFrame:
        """Return the rejected lines, with their source file, line number and reason."""
        return csv_feeds.refused_lines(self.lines.read(), ["dataset"])

    def result(self) -> DataFrame:
        """Return each record's source file and `loaded` flag, plus its `event_ts` if loaded."""
        file_cols = ["dataset", "feed", "source_file"]
        loaded_df = (
            self.lines.read().filter("loaded").select(*file_cols, "loaded", "event_ts")
        )
        return union_all(
            [loaded_df, self.refused().select(*file_cols, lit(False).alias("loaded"))]
        )

    def _label(self, files_df: DataFrame) -> DataFrame:
        depth = (
            filesystem.to_qualified_uri(self.spark, self.landing).rstrip("/").count("/")
        )
        segments = split("source_file", "/")
        feed = regexp_extract(
            get(segments, depth + 2), f"^{csv_feeds.FEED_ENTRY_PATTERN}$", 1
        )
        labelled_df = files_df.withColumns(
            {"dataset": get(segments, depth + 1), "feed": feed}
        )
        return labelled_df.filter(col("feed") != "")
