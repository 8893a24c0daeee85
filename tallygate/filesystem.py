"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import functools
import re
from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, path = _resolve_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else ()
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark hides; empty if it is missing."""
    return sorted(_list_visible_names(spark, folder))


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder with at least one entry visible to Spark."""
    return any(_list_visible_names(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_path(spark, unquote(file_uri))
    return fs.getFileStatus(hadoop_path).getLen()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI matching Spark's `_metadata.file_path` column."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, qualified_path = _resolve_path(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Fails if it already exists."""
    fs, path = _resolve_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this application."""
    fs, path = _resolve_path(spark, folder)
    fs.delete(path, True)
