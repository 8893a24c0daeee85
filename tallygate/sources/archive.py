"""Restore and validate CSV files archived with one row per line (`schemas.FEED_LINES`)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    pmod,
    regexp_extract,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygate.functions import ColumnOrName
from tallygate.operators.joins import lookup_join, skew_join
from tallygate.rules import FEEDS
from tallygate.session import get_shuffle_partitions
from tallygate.sources.csv_feeds import column_positions, parse_records

MIN_LINES_PER_FILE = 25_000
MAX_LINES_PER_FILE = 2_000_000

# Conservative size estimate for a header and its file name.
HEADER_BYTES = 2048

_BOM = "\ufeff"
_FILE_KEY_COLUMNS = ["data_dir", "feed", "file_id"]


def _filter_known_feeds(archive_df: DataFrame) -> DataFrame:
    return archive_df.filter(col("feed").isin(*(feed.name for feed in FEEDS)))


def _first_line() -> Column:
    return F.min(struct("line_no", "line_text"))


def _lines_per_file(spark: SparkSession, line_count: int) -> int:
    """Target a quarter of a partition per file, to balance tasks despite uneven file sizes."""
    lines_per_partition = line_count // get_shuffle_partitions(spark)
    return min(max(lines_per_partition // 4, MIN_LINES_PER_FILE), MAX_LINES_PER_FILE)


def _split_large_files(archive_df: DataFrame, line_count: int) -> DataFrame:
    """Hash-partition the lines of large files into parts, copying the header to each part."""
    lines_df = _filter_known_feeds(archive_df)
    target_lines = _lines_per_file(archive_df.sparkSession, line_count)
    large_files_df = (
        lines_df.groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            _first_line().alias("header"),
            ceil(count("*") / target_lines).alias("parts"),
        )
        .filter(col("parts") > 1)
    )
    is_record = col("line_no") > col("header.line_no")
    part = when(is_record, pmod(xxhash64("line_no"), "parts")).otherwise(0)
    joined_df = lookup_join(
        lines_df,
        large_files_df,
        _FILE_KEY_COLUMNS,
        line_count // target_lines * HEADER_BYTES,
        "left",
    )
    extra_parts = explode(sequence(lit(1), col("parts") - 1))
    return joined_df.select(
        *_FILE_KEY_COLUMNS, part.alias("part"), "line_no", "line_text"
    ).unionByName(
        large_files_df.select(*_FILE_KEY_COLUMNS, extra_parts.alias("part"), "header.*")
    )


def restore_datasets(archive_df: DataFrame, folder: str) -> dict[str, str]:
    """Append the archived files to `folder` and map each `data_dir` to its dataset folder.

    Large files are split so that no single task writes an entire one. Readers treat a leading
    U+FEFF as the UTF-8 byte order mark (BOM), so a header that already starts with one gets an
    extra BOM and reads back exactly as it was archived.
    """
    datasets = sorted(summarize_restored_datasets(archive_df).collect())
    partition_cols = ["dataset", "feed", "file"]
    is_header = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    bom_prefix = when(is_header & col("line_text").startswith(_BOM), _BOM)
    (
        _split_large_files(archive_df, sum(line_count for *_, line_count in datasets))
        .withColumns(
            {"dataset": md5("data_dir"), "file": concat_ws("_", "file_id", "part")}
        )
        .withColumn("line_text", concat_ws("", bom_prefix, "line_text"))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder)
    )
    return {data_dir: f"{folder}/{dataset}" for data_dir, dataset, _ in datasets}


def summarize_restored_datasets(archive_df: DataFrame) -> DataFrame:
    """Return the `dataset` folder name and line `count` for each `data_dir`.

    Folder names use a hash so that they are valid on any storage backend.
    """
    folder = concat(lit("dataset="), md5("data_dir"))
    return (
        archive_df.groupBy("data_dir")
        .count()
        .select("data_dir", folder.alias("dataset"), "count")
    )


def restored_file_id(path: ColumnOrName) -> Column:
    """Extract the archive `file_id` from the path of a restored file."""
    return regexp_extract(path, r"/file=(-?\d+)_\d+/[^/]+$", 1).cast("long")


def exclude_restored_files(archive_df: DataFrame, restored_df: DataFrame) -> DataFrame:
    """Drop the archived lines of files identified by `dataset`, `feed` and `source_file`."""
    file_id = restored_file_id("source_file").alias("file_id")
    files_df = restored_df.select("dataset", "feed", file_id).distinct()
    excluded_df = files_df.join(summarize_restored_datasets(archive_df), "dataset")
    return skew_join(
        archive_df,
        excluded_df.select(*_FILE_KEY_COLUMNS),
        _FILE_KEY_COLUMNS,
        "left_anti",
    )


def find_rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return the archived records that a load would reject, each with its `reason`."""
    lines_df = _filter_known_feeds(archive_df)
    layouts_df = (
        lines_df.groupBy(*_FILE_KEY_COLUMNS)
        .agg(_first_line().alias("header"))
        .select(
            *_FILE_KEY_COLUMNS,
            col("header.line_no").alias("header_no"),
            column_positions("header.line_text").alias("positions"),
        )
    )
    records_df = skew_join(
        lines_df.filter(col("line_text") != ""), layouts_df, _FILE_KEY_COLUMNS
    ).filter(col("line_no") > col("header_no"))
    # Filter with explode: a predicate would be pushed down and re-parse for every field reference.
    reason = explode(when(isnotnull("reason"), array("reason"))).alias("reason")
    return parse_records(records_df).select(
        "file_id", "line_no", "data_dir", "feed", reason, "line_text"
    )
