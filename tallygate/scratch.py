"""Scratch space for intermediate tables, on shared storage so that they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallygate import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEAN_UP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"


@functools.cache
def _create_local_temp_folder() -> str:
    """Create a local temporary folder, once per process, that is deleted on exit."""
    folder = tempfile.mkdtemp(prefix="tallygate-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@functools.lru_cache(maxsize=8)
def _session_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/tallygate-{uuid.uuid4().hex}"
    if spark.conf.get(CLEAN_UP_SETTING, "false").lower() == "true":
        filesystem.make_temporary_folder(spark, folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused scratch path. It is cleaned up if Spark's checkpoint cleanup is enabled."""
    return f"{_session_folder(spark, _shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write rows to Parquet and read them back, to truncate lineage and get accurate size stats."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))
