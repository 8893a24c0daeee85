"""The quality gate's output tables and their published snapshots.

Each run writes under its own ID and commits by recording its final status in the audit table.
Reads are filtered by that table, so this single write publishes all output atomically. Output
from a run that was killed or ended in ERROR is never visible.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate import filesystem, schemas
from tallygate.functions.money import CENTS, MAX_DECIMALS
from tallygate.jobs.audit_table import AuditTable
from tallygate.jobs.registry import ExceptionRegistry
from tallygate.jobs.run_table import RunTable, extract_batch_id
from tallygate.jobs.staging_table import StagingLayout
from tallygate.operators.joins import lookup_join
from tallygate.operators.reshape import union_all
from tallygate.plans.audit import completed_runs, current_runs
from tallygate.plans.history import MISMATCH_DEFAULTS, run_report
from tallygate.rules import FEEDS, ORDERS, PAYMENTS, RUNNING, Feed
from tallygate.sources import csv_feeds
from tallygate.sources.table import Table

# Conservative size estimate for a run ID plus a dataset name.
BYTES_PER_RUN_NAME = 512


class Warehouse:
    """The raw, staging, quality and mart tables under one root. Missing tables read as empty.

    Amounts default to a decimal scale of two. A larger scale can be set when the warehouse is
    first opened, and is then persisted.
    """

    def __init__(
        self, spark: SparkSession, root: str, decimals: int | None = None
    ) -> None:
        def build_table(path: str, schema: str, *partition_by: str) -> RunTable:
            schema = schemas.with_decimals(f"dataset_no int, {schema}", self.decimals)
            return RunTable(spark, f"{root}/{path}", schema, partition_by)

        self.spark = spark
        self.decimals = _resolve_decimal_scale(spark, root, decimals)
        self.raw = build_table(
            "raw/feeds",
            f"run_id string, {csv_feeds.PARSED_LINES_SCHEMA}",
            "feed",
            "loaded",
        )
        scope = "dataset_no int, run_id string"
        self.layouts = {
            feed: StagingLayout(feed, scope, self.decimals) for feed in FEEDS
        }
        self.staging = {
            feed: RunTable(
                spark,
                f"{root}/staging/{feed.name}_clean",
                layout.schema,
                layout.partition_by,
            )
            for feed, layout in self.layouts.items()
        }
        self.tests = build_table(
            "quality/test_results", f"{schemas.TEST_RESULTS}, checked_rows bigint"
        )
        self.mismatches = build_table(
            "quality/recon_row_mismatches", schemas.ROW_MISMATCHES
        )
        self.metrics = build_table("quality/recon_summary", schemas.RECON_SUMMARY)
        self.revenue = build_table(
            "marts/fact_revenue_daily", f"run_id string, {schemas.REVENUE_DAILY}"
        )
        self.audit = AuditTable(spark, f"{root}/quality/runs")
        self.exceptions = ExceptionRegistry(spark, f"{root}/quality")
        self.corrections = Table(
            spark, f"{root}/quality/corrections", schemas.CORRECTIONS
        )

    def refused_lines(self, run_id: str) -> DataFrame:
        """Return a run's rejected CSV lines, with file, line number and reason."""
        return csv_feeds.refused_lines(self.raw.read_runs(run_id))

    def broken_rows(self, run_id: str) -> DataFrame:
        """Return the rows that violated a constraint in a run, even if it ended in ERROR."""
        invalid_df = union_all(
            self.layouts[feed].quarantine(self.staging[feed].read_runs(run_id))
            for feed in FEEDS
        )
        return invalid_df.drop("dataset_no", "run_id")

    def report(self, *run_ids: str) -> DataFrame:
        """Report checks, mismatches and metrics for completed runs, reading only their batches."""
        runs = completed_runs(self.audit.read()).filter(col("run_id").isin(*run_ids))
        result_tables = (self.tests, self.mismatches, self.metrics)
        return run_report(runs, *(table.read_runs(*run_ids) for table in result_tables))

    def published(self) -> "Published":
        """Return a snapshot of the currently published tables."""
        return Published(self)

    def superseded_folders(self) -> list[str]:
        """List the raw, staging and mart folders that no new snapshot will reference.

        A run marked RUNNING may still be active, so its folders are always excluded.
        """
        # Runs are recorded before they write, so listing folders first guarantees that every
        # listed batch is already in the audit table.
        batch_folders = [
            entry
            for table in self._snapshots
            for entry in table.batch_folders().items()
        ]
        retained_ids = {
            row[0]
            for row in self._needed_runs()
            .select(extract_batch_id())
            .distinct()
            .collect()
        }
        return [
            folder for batch_id, folder in batch_folders if batch_id not in retained_ids
        ]

    def prune(self) -> list[str]:
        """Delete raw, staging and mart rows of superseded and failed runs; return deleted folders.

        Only data written through this instance is deleted. Cleanup of other processes' output is
        left to the storage owner, who can list it with `superseded_folders`. Retained rows are
        rewritten to a new folder before the old one is deleted, so pruning is safe to interrupt.
        """
        batches = [
            batch
            for table in self._snapshots
            for batch in list(table.own_batches.values())
        ]
        retained_runs = self._needed_runs()
        deleted_folders = []
        for batch in batches:
            df = batch.read()
            if (
                not df.select("run_id")
                .distinct()
                .join(retained_runs, "run_id", "left_anti")
                .isEmpty()
            ):
                batch.replace(df.join(retained_runs, "run_id", "left_semi"))
            deleted_folders += batch.free_replaced()
        return deleted_folders

    @property
    def _snapshots(self) -> list[RunTable]:
        return [self.raw, *self.staging.values(), self.revenue]

    def _needed_runs(self) -> DataFrame:
        runs = self.audit.read()
        active_runs = runs.filter(col("status") == RUNNING)
        return union_all([current_runs(runs), active_runs]).select("run_id")


def _resolve_decimal_scale(
    spark: SparkSession, root: str, requested_scale: int | None
) -> int:
    """Resolve the decimal scale for amounts. A non-default scale is saved as a marker file name."""
    marker_dir = f"{root}/amount_decimals"
    stored_scale = int(next(iter(filesystem.children(spark, marker_dir)), CENTS))
    if requested_scale is None or requested_scale == stored_scale:
        return stored_scale
    if not CENTS <= requested_scale <= MAX_DECIMALS:
        raise ValueError(f"amounts have {CENTS} to {MAX_DECIMALS} decimals")
    if stored_scale != CENTS or filesystem.exists(spark, f"{root}/staging"):
        raise ValueError(
            f"{root} holds amounts with {stored_scale} decimals, not {requested_scale}"
        )
    filesystem.touch(spark, f"{marker_dir}/{requested_scale}")
    return requested_scale


class _RunOutputFilter:
    """Filters stored rows to the output of a given set of runs."""

    def __init__(self, runs: DataFrame) -> None:
        self._runs = runs.select("data_dir", "run_id")

    @cached_property
    def _count(self) -> int:
        return self._runs.count()

    def stored(self, table: RunTable) -> DataFrame:
        return table.read_all()

    def visible(self, df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, self._runs, ["run_id"], self._count * BYTES_PER_RUN_NAME
        )
        return joined_df.select("data_dir", *df.columns).drop("dataset_no")

    def read(self, table: RunTable) -> DataFrame:
        return self.visible(self.stored(table))


class _CurrentOutputFilter(_RunOutputFilter):
    """Output filter for one run per dataset, a set small enough to prune partitions by batch ID."""

    @cached_property
    def _runs_per_batch(self) -> dict[str, int]:
        return dict(self._runs.groupBy(extract_batch_id()).count().collect())

    @property
    def _count(self) -> int:
        return sum(self._runs_per_batch.values())

    def stored(self, table: RunTable) -> DataFrame:
        return table.read(self._runs_per_batch)


class Published:
    """A point-in-time snapshot of the warehouse, unaffected by runs that finish later.

    Raw, staging and mart tables show each dataset's latest completed run. Result tables show all
    completed runs. Every row includes its `data_dir` and `run_id`.
    """

    TABLES = (
        "orders_raw",
        "payments_raw",
        "orders_clean",
        "payments_clean",
        "quarantined_rows",
        "fact_revenue_daily",
        "test_results",
        "recon_row_mismatches",
        "recon_summary",
        "recon_exceptions",
        "runs",
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._runs = warehouse.audit.read()
        self._current = _CurrentOutputFilter(current_runs(self._runs))
        self._completed = _RunOutputFilter(completed_runs(self._runs))

    def table(self, name: str) -> DataFrame:
        """Return the named table, which must be listed in `TABLES`."""
        if name not in self.TABLES:
            raise KeyError(name)
        return getattr(self, name)()

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.TABLES:
            self.table(name).createOrReplaceTempView(name)

    def _raw(self, feed: Feed) -> DataFrame:
        parsed_df = self._current.stored(self._warehouse.raw)
        return self._current.visible(
            csv_feeds.select_loaded_records(parsed_df, feed, ["run_id"])
        )

    def _staged(self, feed: Feed) -> DataFrame:
        return self._current.stored(self._warehouse.staging[feed])

    def _clean(self, feed: Feed) -> DataFrame:
        return self._current.visible(
            self._warehouse.layouts[feed].clean(self._staged(feed))
        )

    def orders_raw(self) -> DataFrame:
        """Return raw orders ingested from CSV. Table inputs are not copied to the raw layer."""
        return self._raw(ORDERS)

    def payments_raw(self) -> DataFrame:
        """Return raw payments ingested from CSV. Table inputs are not copied to the raw layer."""
        return self._raw(PAYMENTS)

    def orders_clean(self) -> DataFrame:
        """Return the latest version of each valid order, with typed columns."""
        return self._clean(ORDERS)

    def payments_clean(self) -> DataFrame:
        """Return all valid payments, with typed columns."""
        return self._clean(PAYMENTS)

    def quarantined_rows(self) -> DataFrame:
        """Return the rows quarantined by non-strict runs, with their rejection reasons."""
        layouts = self._warehouse.layouts
        quarantined_df = union_all(
            layouts[feed].quarantine(self._staged(feed)) for feed in FEEDS
        )
        return self._current.visible(quarantined_df)

    def fact_revenue_daily(self) -> DataFrame:
        """Return gross revenue per day."""
        return self._current.read(self._warehouse.revenue)

    def test_results(self) -> DataFrame:
        """Return one row per run and quality check."""
        return self._completed.read(self._warehouse.tests)

    def recon_row_mismatches(self) -> DataFrame:
        """Return one row per run and mismatch, including suppressed mismatches."""
        return self._completed.read(self._warehouse.mismatches).fillna(
            MISMATCH_DEFAULTS
        )

    def recon_summary(self) -> DataFrame:
        """Return one row per run, day and metric, whether it passed or failed."""
        return self._completed.read(self._warehouse.metrics)

    def recon_exceptions(self) -> DataFrame:
        """Return the exception registry, including expired entries."""
        return self._warehouse.exceptions.entries.read()

    def runs(self) -> DataFrame:
        """Return the audit table, including unfinished runs and runs that ended in ERROR."""
        return self._runs
