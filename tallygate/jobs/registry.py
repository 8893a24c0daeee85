"""Persistent registry of reconciliation exceptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallygate import schemas
from tallygate.plans.exceptions import missing_column, build_registry_upserts
from tallygate.plans.reconcile import MISMATCH_KEY
from tallygate.session import run_concurrently
from tallygate.sources.table import Table


class ExceptionRegistry:
    """Stores one exception per mismatch type and key in `entries`, and invalid requests in `rejected`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.entries = Table(
            spark, f"{folder}/recon_exceptions", schemas.EXCEPTIONS, MISMATCH_KEY
        )
        self.rejected = Table(
            spark,
            f"{folder}/rejected_requests",
            f"{schemas.EXCEPTION_REQUESTS}, missing_column string",
            key=["request_id"],
        )

    def apply(self, requests_df: DataFrame) -> DataFrame:
        """Idempotently create or renew exceptions and return the upserted entries."""
        validated_df = requests_df.withColumn("missing_column", missing_column())
        rejected_df = validated_df.filter(isnotnull("missing_column")).distinct()
        entries_df, _ = run_concurrently(
            self.entries.spark,
            lambda: self.entries.upsert(
                build_registry_upserts(self.entries.read(), requests_df)
            ),
            lambda: self.rejected.upsert(rejected_df),
        )
        return entries_df
