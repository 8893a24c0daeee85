"""Read only the first row of each file, in parallel on the executors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallygate import filesystem
from tallygate.scratch import scratch_path

# These settings prevent Spark from splitting files or packing several into one task.
_ONE_FILE_PER_TASK = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], 2**42
)


def read_first_row_per_file(
    spark: SparkSession, read_files: Callable[[SparkSession], DataFrame]
) -> tuple[DataFrame, int]:
    """Materialize each file's first row from `read_files`, and return the rows and their count.

    Filters and aggregates don't stop a scan early. A per-partition limit does, but the DataFrame
    API doesn't expose one, so a `LocalLimit` is added directly to the logical plan.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in _ONE_FILE_PER_TASK.items():
        cloned_session.conf.set(name, value)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    jvm_sql = spark._jvm.org.apache.spark.sql
    limit_expr = (
        cloned_session._jsparkSession.sessionState().sqlParser().parseExpression("1")
    )
    plan = jvm_sql.catalyst.plans.logical.LocalLimit(
        limit_expr, read_files(cloned_session)._jdf.queryExecution().analyzed()
    )
    first_rows_df = DataFrame(
        jvm_sql.classic.Dataset.ofRows(cloned_session._jsparkSession, plan),
        cloned_session,
    )

    path = scratch_path(spark, "first_rows")
    observation = Observation()
    first_rows_df.hint("rebalance").observe(
        observation, count("*").alias("rows")
    ).write.parquet(path)
    materialized_df = spark.read.schema(first_rows_df.schema).parquet(
        filesystem.escape_glob(path)
    )
    return materialized_df, observation.get["rows"]
