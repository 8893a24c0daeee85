"""Quality gate pipeline: load, clean, validate, reconcile, build the mart and record run status."""

import logging
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, lit, struct, when

from tallygate import __version__
from tallygate.jobs.load import (
    summarize_row_errors,
    summarize_rejected_lines,
    ingest_feeds,
)
from tallygate.jobs.run_table import RunTable, build_run_id
from tallygate.jobs.warehouse import Warehouse
from tallygate.operators.compare import Tolerance
from tallygate.operators.reshape import CounterSpec, aggregate_counters, union_all
from tallygate.plans import quality, reconcile, revenue, staging
from tallygate.plans.audit import exit_code, with_run_metadata
from tallygate.plans.ledger import Ledger
from tallygate.rules import ERROR, FAIL, ORDERS, PAYMENTS, RUNNING, SUCCESS, Feed
from tallygate.session import run_concurrently, create_local_dataframe
from tallygate.sources import csv_feeds
from tallygate.sources.csv_feeds import BAD_TIMESTAMP, CsvFormat

logger = logging.getLogger(__name__)

_DATASET_KEYS = ("dataset_no",)


def code_version() -> str:
    """Return the commit SHA on GitHub Actions, or the package version elsewhere."""
    return os.environ.get("GITHUB_SHA") or f"v{__version__}"


@dataclass(frozen=True)
class RunOptions:
    """Validation and reconciliation settings for a run.

    In `strict` mode, a constraint violation or an invalid timestamp ends the run in ERROR.
    Otherwise those rows are quarantined, processing continues, and the status is FAIL.
    Reconciliation exceptions apply only if they expire after `as_of` (default: the run start time).
    They are read from the warehouse unless `exceptions` is provided.
    """

    strict: bool = True
    tolerance: Tolerance = reconcile.EXACT
    time_zone: str | None = None
    as_of: datetime | None = None
    exceptions: DataFrame | None = None
    git_sha: str = field(default_factory=code_version)
    csv: CsvFormat = CsvFormat()

    def exceptions_for(self, warehouse: Warehouse) -> DataFrame:
        """Return the configured exceptions, falling back to the warehouse's registry."""
        return (
            warehouse.exceptions.entries.read()
            if self.exceptions is None
            else self.exceptions
        )


class StagedData(NamedTuple):
    """Clean and quarantined rows for a batch, excluding datasets in ERROR."""

    ledger: Ledger
    quarantine: DataFrame


class RunBatch:
    """A batch of independent runs, one per dataset, that share the same Spark jobs.

    Rows are keyed by `dataset_no`, so a thousand small datasets need no more jobs than one
    large one. Creating a batch records its runs as RUNNING; `finish` publishes them.
    """

    def __init__(
        self, warehouse: Warehouse, datasets: Sequence[str], options: RunOptions
    ) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._datasets = list(datasets)
        self._options = options
        self._id = uuid.uuid4().hex
        self._started = datetime.now(UTC)
        self._errors: dict[int, str] = {}
        self._parsed: DataFrame | None = None
        self._lines_set_aside: list[DataFrame] = []
        warehouse.audit.record(self._runs().withColumn("status", lit(RUNNING)))

    def load(self, folders: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Ingest the datasets' CSV files into the raw layer and return raw orders and payments."""
        write_raw = partial(self._store, self._warehouse.raw)
        self._parsed, self._errors = ingest_feeds(
            self._spark, folders, self._options.csv, write_raw
        )
        loadable_df = self._without_failed(self._parsed)
        return (
            csv_feeds.select_loaded_records(loadable_df, ORDERS, _DATASET_KEYS),
            csv_feeds.select_loaded_records(loadable_df, PAYMENTS, _DATASET_KEYS),
        )

    def stage(self, orders_raw: DataFrame, payments_raw: DataFrame) -> StagedData:
        """Write both feeds to staging and quarantine, enforcing constraints in strict mode."""

        def write_staging(
            feed: Feed, validated_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            layout = self._warehouse.layouts[feed]
            stored_df = self._store(
                self._warehouse.staging[feed], layout.stored(self._stamp(validated_df))
            )
            return layout.clean(stored_df, "amount_decimals"), layout.quarantine(
                stored_df
            )

        decimals = self._warehouse.decimals
        (orders, invalid_orders), (payments, invalid_payments), parse_errors = (
            run_concurrently(
                self._spark,
                lambda: write_staging(
                    ORDERS, staging.validate_orders(orders_raw, _DATASET_KEYS, decimals)
                ),
                lambda: write_staging(
                    PAYMENTS,
                    staging.validate_payments(payments_raw, _DATASET_KEYS, decimals),
                ),
                self._judge_refused_lines,
            )
        )
        self._errors = parse_errors | self._errors
        invalid_df = self._without_failed(invalid_orders.unionByName(invalid_payments))
        if self._options.strict:
            self._errors |= summarize_row_errors(
                invalid_df,
                "rows that break a constraint",
                struct("feed", "record_id"),
                format_string("%s in %s record '%s'", "reason", "feed", "record_id"),
            )
        orders, payments, invalid_df = map(
            self._without_failed, (orders, payments, invalid_df)
        )
        return StagedData(Ledger(orders, payments, _DATASET_KEYS), invalid_df)

    def check(self, ledger: Ledger) -> DataFrame:
        """Run the four data quality checks, then write and return the results."""
        groups = self._without_failed(self._runs())
        results = quality.check_suite(
            ledger.orders, ledger.payments, _DATASET_KEYS, groups
        )
        return self._store(self._warehouse.tests, results)

    def reconcile_rows(self, ledger: Ledger) -> DataFrame:
        """Write and return the payments that have no matching order."""
        exceptions = self._options.exceptions_for(self._warehouse)
        as_of = self._options.as_of or self._started
        mismatches = reconcile.row_mismatches(ledger, exceptions, as_of)
        return self._store(self._warehouse.mismatches, mismatches)

    def reconcile_days(self, ledger: Ledger) -> DataFrame:
        """Write and return the daily metrics. The revenue mart is built even if they fail."""
        totals = reconcile.daily_totals(ledger, self._options.time_zone)
        metrics = reconcile.daily_metrics(
            totals, self._options.tolerance, _DATASET_KEYS
        )
        stored_df = self._store(self._warehouse.metrics, metrics)
        self._store(
            self._warehouse.revenue,
            revenue.revenue_from_metrics(stored_df, _DATASET_KEYS),
        )
        return stored_df

    def finish(
        self,
        staged: StagedData,
        tests: DataFrame,
        mismatches: DataFrame,
        metrics: DataFrame,
    ) -> DataFrame:
        """Record each run's final status, derived from its stored output; return the audit rows."""
        quarantined_df = self._without_failed(
            union_all([staged.quarantine, *self._lines_set_aside])
        )
        counter_specs = [
            CounterSpec(
                tests,
                failed_tests=~col("passed"),
                clean_order_count=quality.checked_row_count(ORDERS),
                clean_payment_count=quality.checked_row_count(PAYMENTS),
            ),
            CounterSpec(quarantined_df, quarantined_count=True),
            *reconcile.gate_counters(mismatches, metrics),
        ]
        counters = aggregate_counters(counter_specs, _DATASET_KEYS).withColumns(
            {
                "tests_ok": col("failed_tests") == 0,
                "recon_ok": reconcile.is_reconciled(),
            }
        )
        gate_passed = (
            col("tests_ok") & col("recon_ok") & (col("quarantined_count") == 0)
        )
        status = (
            when(isnotnull("error_message"), ERROR)
            .when(gate_passed, SUCCESS)
            .otherwise(FAIL)
        )
        audit_df = (
            self._runs()
            .join(counters, list(_DATASET_KEYS), "left")
            .withColumn("status", status)
        )
        return self._record_finish(audit_df)

    def abort(self, message: str = "") -> DataFrame:
        """Mark all runs as ERROR, with `message` as the default error; return the audit rows."""
        self._errors = dict.fromkeys(range(len(self._datasets)), message) | self._errors
        return self._record_finish(self._runs().withColumn("status", lit(ERROR)))

    def execute(self, read_raw: Callable[[], tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Run all steps on the raw orders and payments from `read_raw`, keyed by `dataset_no`.

        Failed checks do not stop the pipeline. Raised exceptions are logged and recorded as ERROR.
        """
        try:
            staged = self.stage(*read_raw())
            if len(self._errors) == len(self._datasets):
                return self.abort()
            steps = (self.check, self.reconcile_rows, self.reconcile_days)
            results = run_concurrently(
                self._spark, *(partial(step, staged.ledger) for step in steps)
            )
            return self.finish(staged, *results)
        except Exception as error:
            logger.exception("batch %s did not finish", self._id)
            return self.abort(f"{type(error).__name__}: {error}")

    def _judge_refused_lines(self) -> dict[int, str]:
        """Quarantine tolerated rejected lines and return errors by dataset for the rest."""
        if self._parsed is None:
            return {}
        rejected_df = csv_feeds.refused_lines(self._parsed, _DATASET_KEYS)
        if self._options.strict:
            return summarize_rejected_lines(rejected_df)
        self._lines_set_aside.append(rejected_df)
        return summarize_rejected_lines(
            rejected_df.filter(col("reason") != BAD_TIMESTAMP)
        )

    def _runs(self) -> DataFrame:
        rows = [
            (
                dataset_no,
                name,
                self._options.git_sha,
                self._started,
                self._errors.get(dataset_no),
            )
            for dataset_no, name in enumerate(self._datasets)
        ]
        schema = """
            dataset_no int, data_dir string, git_sha string, started_ts timestamp,
            error_message string"""
        return self._stamp(create_local_dataframe(self._spark, rows, schema))

    def _record_finish(self, runs: DataFrame) -> DataFrame:
        finished_runs = runs.withColumn("finished_ts", lit(datetime.now(UTC)))
        return self._warehouse.audit.record(finished_runs).withColumn(
            "exit_code", exit_code()
        )

    def _stamp(self, df: DataFrame) -> DataFrame:
        return with_run_metadata(df, build_run_id(self._id), self._started)

    def _store(self, table: RunTable, df: DataFrame) -> DataFrame:
        return table.write(self._stamp(df), self._id)

    def _without_failed(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("dataset_no").isin(*self._errors)) if self._errors else df


def run_files(
    warehouse: Warehouse, folders: Mapping[str, str], options: RunOptions = RunOptions()
) -> DataFrame:
    """Run the gate on CSV folders keyed by dataset name. Returns audit rows and exit codes."""
    batch = RunBatch(warehouse, list(folders), options)
    return batch.execute(lambda: batch.load(list(folders.values())))


def only_dataset(raw: DataFrame) -> DataFrame:
    """Tag raw rows with `dataset_no` 0 for a single-dataset batch."""
    return raw.withColumn("dataset_no", lit(0))


def run_tables(
    warehouse: Warehouse,
    dataset: str,
    orders_raw: DataFrame,
    payments_raw: DataFrame,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the gate on raw tables from any Spark source. Returns the audit row and exit code."""
    batch = RunBatch(warehouse, [dataset], options)
    return batch.execute(lambda: (only_dataset(orders_raw), only_dataset(payments_raw)))
