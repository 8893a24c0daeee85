"""Persistence for the run audit table."""

from pyspark.sql import DataFrame, SparkSession

from tallygate import schemas
from tallygate.operators.reshape import union_all
from tallygate.plans.audit import build_run_upserts
from tallygate.session import create_local_dataframe
from tallygate.sources.table import Table

# Populated for runs executed by this pipeline; null for runs imported or reported through events.
STAGING_COUNTERS = ("clean_order_count", "clean_payment_count", "quarantined_count")


class AuditTable:
    """Audit table with one row per run, inserted as RUNNING and updated with the final status."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        counters_ddl = ", ".join(f"{name} bigint" for name in STAGING_COUNTERS)
        self.table = Table(
            spark, path, f"{schemas.RUNS}, {counters_ddl}", key=["run_id"]
        )

    def record(self, runs_df: DataFrame) -> DataFrame:
        """Upsert the given runs, filling missing columns with null."""
        empty_df = create_local_dataframe(self.table.spark, [], self.table.schema)
        return self.table.upsert(union_all([empty_df, runs_df]))

    def merge(self, updates_df: DataFrame) -> None:
        """Idempotently merge run start and finish events."""
        self.record(build_run_upserts(self.read(), updates_df))

    def read(self) -> DataFrame:
        """Return the current row for each run."""
        return self.table.read()
