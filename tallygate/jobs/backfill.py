"""Point-in-time backfills of the quality gate."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, substring_index

from tallygate.functions.times import utc_midnight
from tallygate.jobs.run import RunOptions, run_tables
from tallygate.jobs.warehouse import Warehouse
from tallygate.plans.audit import RUN_ORDER, current_runs
from tallygate.session import run_concurrently


def run_backfill(
    warehouse: Warehouse,
    dataset: str,
    raw_orders_df: DataFrame,
    raw_payments_df: DataFrame,
    dates: Sequence[date],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the quality gate on data loaded before each date; return one audit row per `as_of_date`.

    Each date is audited as the dataset `<dataset>@<date>`, so a backfill never overwrites
    the dataset's current tables. Dates that already have a completed run are skipped.
    """
    dates_by_name = {f"{dataset}@{day}": day for day in dates}
    exceptions_df = options.exceptions_for(warehouse)

    def read_audit_rows() -> DataFrame:
        return warehouse.audit.read().filter(col("data_dir").isin(*dates_by_name))

    def backfill_date(name: str) -> None:
        cutoff = utc_midnight(dates_by_name[name])
        is_loaded = col("loaded_ts") < cutoff
        known_exceptions_df = exceptions_df.filter(col("created_ts") < cutoff)
        as_of_options = replace(options, as_of=cutoff, exceptions=known_exceptions_df)
        orders_df = raw_orders_df.filter(is_loaded)
        payments_df = raw_payments_df.filter(is_loaded)
        run_tables(warehouse, name, orders_df, payments_df, as_of_options)

    completed = {run.data_dir for run in current_runs(read_audit_rows()).collect()}
    pending = [name for name in dates_by_name if name not in completed]
    run_concurrently(
        warehouse.spark, *(partial(backfill_date, name) for name in pending)
    )
    return (
        read_audit_rows()
        .groupBy(substring_index("data_dir", "@", -1).cast("date").alias("as_of_date"))
        .agg(max_by(struct("*"), struct(*RUN_ORDER)).alias("run"))
        .select("as_of_date", "run.*")
    )
