"""Read feeds from CSV files, resolving columns from each file's own header.

A dataset is a folder that holds each feed as one file, such as `orders.csv` or `orders.csv.gz`,
or as a subfolder named `orders` or `feed=orders`. Files are read as splittable text, so large
files are parsed in parallel. Files must be UTF-8, with or without a byte order mark (BOM).
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tallygate import filesystem
from tallygate.functions import ColumnOrName
from tallygate.functions.text import split_csv, unquote_csv
from tallygate.functions.times import parse_exported_instant, parse_instant
from tallygate.operators.joins import lookup_join
from tallygate.rules import FEEDS, RECORD_COLUMNS, Feed
from tallygate.session import create_local_dataframe
from tallygate.sources.first_rows import read_first_row_per_file

MISSING_COLUMN = "missing_column"
BAD_TIMESTAMP = "bad_timestamp"

# Matches the name of a feed file or folder and captures the feed name.
FEED_ENTRY_PATTERN = (
    rf"(?:feed=)?({'|'.join(feed.name for feed in FEEDS)})(?:\.csv(?:\.gz|\.bz2)?)?"
)

# Output schema of `parse_files` (one row per line), excluding any extra label columns.
PARSED_LINES_SCHEMA = """
    source_file string, split_start bigint, line_id bigint, record_id string, ref_id string,
    event_ts timestamp, status string, amount string, reason string, line_text string,
    feed string, loaded boolean"""

# Estimated size of a file's layout row: its path, labels and five column positions.
LAYOUT_BYTES = 512

# Maximum number of files to select with an `isin` filter before falling back to a join.
MAX_NAMED_FILES = 1000


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options. The defaults expect one record per line and ISO 8601 timestamps.

    With `multiline`, a quoted field may span lines. Each file is then read by one task, and line
    numbers count records. `any_time_spelling` accepts the formats of `parse_exported_instant`.
    """

    multiline: bool = False
    any_time_spelling: bool = False


class FeedPath(NamedTuple):
    """The location of a feed within a numbered dataset."""

    dataset_no: int
    feed: str
    path: str


def column_positions(header: ColumnOrName) -> Column:
    """Return the last header index of each column of the row's `feed`, or null if missing."""
    header_names = transform(split_csv(header), lambda field: unquote_csv(field))
    columns_by_feed = map_from_arrays(
        lit([feed.name for feed in FEEDS]), lit([list(feed.columns) for feed in FEEDS])
    )

    def find_last_index(name: Column) -> Column:
        reverse_position = array_position(reverse(header_names), name)
        return when(reverse_position > 0, size(header_names) - reverse_position).cast(
            "int"
        )

    return transform(columns_by_feed[col("feed")], find_last_index)


def parse_records(lines_df: DataFrame, csv: CsvFormat = CsvFormat()) -> DataFrame:
    """Parse `line_text` into record columns using `positions`, and add any rejection `reason`."""
    parse_timestamp = parse_exported_instant if csv.any_time_spelling else parse_instant
    positions = {name: col("positions")[i] for i, name in enumerate(RECORD_COLUMNS)}
    fields = {name: get("_fields", position) for name, position in positions.items()}
    has_missing_column = array_contains(array(*map(isnull, positions.values())), True)
    has_bad_timestamp = isnotnull("_time_text") & isnull("event_ts")
    reason = when(has_missing_column, MISSING_COLUMN).when(
        has_bad_timestamp, BAD_TIMESTAMP
    )
    return (
        lines_df.withColumn("_fields", split_csv("line_text"))
        .withColumns(fields)
        .withColumns({name: unquote_csv(name) for name in RECORD_COLUMNS})
        .withColumns(
            {"_time_text": col("event_ts"), "event_ts": parse_timestamp("event_ts")}
        )
        .withColumn("reason", reason)
        .drop("positions", "_fields", "_time_text")
    )


def _read_file_lines(
    spark: SparkSession, paths: Sequence[str], csv: CsvFormat
) -> DataFrame:
    """Read the raw text of each record, with its source file and input split offset."""
    reader = spark.read.option("recursiveFileLookup", True)
    patterns = sorted(set(map(filesystem.escape_glob, paths)))
    if csv.multiline:
        # Use Spark's CSV reader only to find record boundaries. Records that don't fit the
        # single-column schema are returned verbatim in the corrupt record column.
        reader = reader.schema("single string, whole string")
        text_df = reader.csv(
            patterns, multiLine=True, escape='"', columnNameOfCorruptRecord="whole"
        )
        line = coalesce("whole", "single", lit(""))
    else:
        text_df = reader.text(patterns)
        line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line_text"),
    )


def parse_files(
    spark: SparkSession,
    paths: Sequence[str],
    label: Callable[[DataFrame], DataFrame],
    csv: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Parse the files at or under `paths`, flagging valid records as `loaded`.

    `label` receives one row per `source_file`. It adds the file's `feed` and any other columns to
    attach to its lines, and filters out files that should be ignored.
    """
    first_lines_df, file_count = read_first_row_per_file(
        spark, lambda session: _read_file_lines(session, paths, csv)
    )
    headers_df = label(
        first_lines_df.select("source_file", col("line_text").alias("header"))
    )
    layouts_df = headers_df.withColumn("positions", column_positions("header")).drop(
        "header"
    )
    lines_df = _read_file_lines(spark, paths, csv).withColumn(
        "line_id", monotonically_increasing_id()
    )
    joined_df = lookup_join(
        lines_df, layouts_df, ["source_file"], file_count * LAYOUT_BYTES
    )

    # Headers never load: either a column is missing, or the timestamp field holds a column name.
    is_loaded = isnull("reason") & (col("line_text") != "")
    return parse_records(joined_df, csv).withColumns(
        {"loaded": is_loaded, "line_text": when(~is_loaded, col("line_text"))}
    )


def find_feeds(spark: SparkSession, folders: Sequence[str]) -> list[FeedPath]:
    """List the non-empty feeds in the dataset folders, numbering datasets in the order given."""
    return [
        FeedPath(dataset_no, feed_match[1], f"{folder}/{name}")
        for dataset_no, folder in enumerate(folders)
        for name in filesystem.children(spark, folder)
        if (feed_match := re.fullmatch(FEED_ENTRY_PATTERN, name))
        and filesystem.has_content(spark, f"{folder}/{name}")
    ]


def read_feeds(
    spark: SparkSession, feeds: Sequence[FeedPath], csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse all feed files in one job into `PARSED_LINES_SCHEMA` rows with a `dataset_no`."""
    if not feeds:
        return create_local_dataframe(
            spark, [], f"dataset_no int, {PARSED_LINES_SCHEMA}"
        )
    roots_df = create_local_dataframe(
        spark,
        [
            feed._replace(path=filesystem.to_qualified_uri(spark, feed.path))
            for feed in feeds
        ],
        "dataset_no int, feed string, root string",
    )

    def label_files(files_df: DataFrame) -> DataFrame:
        segments = split("source_file", "/")
        ancestors = transform(
            segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
        )
        return (
            files_df.withColumn("root", explode(ancestors))
            .join(roots_df, "root")
            .drop("root")
        )

    return parse_files(spark, [feed.path for feed in feeds], label_files, csv)


def select_loaded_records(
    parsed_df: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the loaded records of one feed, using its feed-specific column names."""
    feed_cols = (col(name).alias(alias) for name, alias in feed.record_columns.items())
    return parsed_df.filter(col("loaded") & (col("feed") == feed.name)).select(
        *keep, *feed_cols
    )


def find_files_with_errors(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each `source_file` with a rejected record in stored `PARSED_LINES_SCHEMA` rows."""
    file_keys = [*keep, "source_file"]
    position = struct("split_start", "line_id")
    has_error_after_header = F.max(when(col("line_text") != "", position)) > F.min(
        position
    )
    file_status_df = (
        parsed_df.filter(~col("loaded"))
        .groupBy(*file_keys)
        .agg(has_error_after_header.alias("is_faulty"))
    )
    return file_status_df.filter("is_faulty").select(*file_keys)


def refused_lines(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return rejected records, with location and reason, from stored `PARSED_LINES_SCHEMA` rows.

    Line numbers are computed only for the files returned by `find_files_with_errors`.
    """
    error_files_df = find_files_with_errors(parsed_df, keep)
    split_keys = ["source_file", "split_start"]
    error_paths = [row.source_file for row in error_files_df.take(MAX_NAMED_FILES + 1)]
    if len(error_paths) <= MAX_NAMED_FILES:
        parsed_df = parsed_df.filter(col("source_file").isin(error_paths))
    else:
        estimated_bytes = error_files_df.count() * LAYOUT_BYTES
        parsed_df = lookup_join(
            parsed_df,
            error_files_df,
            error_files_df.columns,
            estimated_bytes,
            "left_semi",
        )

    splits_df = parsed_df.groupBy(*keep, *split_keys).agg(
        count("*").alias("lines"), F.min("line_id").alias("first_id")
    )
    file_window = Window.partitionBy(*keep, "source_file").orderBy("split_start")
    preceding_lines = F.sum("lines").over(file_window) - col("lines")
    offsets_df = splits_df.withColumn("offset", preceding_lines - col("first_id") + 1)
    return (
        parsed_df.filter(~col("loaded") & (col("line_text") != ""))
        .join(offsets_df, [*keep, *split_keys])
        .withColumn("line_no", col("line_id") + col("offset"))
        .filter(col("line_no") > 1)
        .select(*keep, "feed", "source_file", "line_no", "reason", "line_text")
    )
