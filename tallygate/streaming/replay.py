"""Replay historical data through a streaming job to backfill its state."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from tallygate import filesystem
from tallygate.operators.reshape import union_all
from tallygate.session import run_concurrently
from tallygate.sources.inputs import stream_parquet
from tallygate.streaming.job import StreamJob


def wave_number(df: DataFrame, column: Column, num_waves: int) -> Column:
    """Bucket a non-null integer column into `num_waves` equal-width ranges, numbered from 0."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    boundaries = (
        min_value + (max_value - min_value) * i // num_waves
        for i in range(1, num_waves)
    )
    return sum(((column > boundary).cast("int") for boundary in boundaries), lit(0))


def replay(
    job: StreamJob, tables: Sequence[DataFrame], landing_path: str, num_waves: int = 3
) -> None:
    """Replay raw tables in ascending `loaded_ts` ranges (waves), restarting the job after each.

    Each table is written in one pass, partitioned by wave. Every restart extends the source glob
    to include one more partition.
    """
    wave_col = wave_number(union_all(tables), unix_micros("loaded_ts"), num_waves)
    sources = {f"{landing_path}/source_{i}": table for i, table in enumerate(tables)}

    def write_source(path: str, df: DataFrame) -> None:
        df.withColumn("wave", wave_col).write.parquet(path, partitionBy="wave")

    def read_source_stream(path: str, df: DataFrame, wave_count: int) -> DataFrame:
        pattern = f"{filesystem.escape_glob(path)}/wave={{{','.join(map(str, range(wave_count)))}}}"
        return stream_parquet(job.spark, pattern, df.schema)

    run_concurrently(
        job.spark, *(partial(write_source, *source) for source in sources.items())
    )
    for wave_count in range(1, num_waves + 1):
        job.catch_up(
            *(read_source_stream(*source, wave_count) for source in sources.items())
        )
