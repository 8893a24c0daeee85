"""Human-readable run summaries with the final status and any failure details."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallygate.jobs.run_table import RunTable
from tallygate.jobs.warehouse import Warehouse
from tallygate.plans.reconcile import drift_report, mismatch_sample
from tallygate.rules import ERROR


def describe_run(warehouse: Warehouse, run: Row) -> Iterator[str]:
    """Yield summary lines for a finished run, given its audit row.

    The output stays small regardless of feed size: one line per failed check, a sample of the
    mismatches and at most two lines per calendar day.
    """

    def read_for_run(table: RunTable) -> DataFrame:
        return table.read_runs(run.run_id)

    yield f"{run.status} {run.data_dir} (run {run.run_id})"
    if run.status == ERROR:
        yield f"  {run.error_message}"
        return

    yield (
        f"  staged {run.clean_order_count} orders and {run.clean_payment_count} payments, "
        f"quarantined {run.quarantined_count} rows"
    )
    if not run.tests_ok:
        yield "  failed checks:"
        for check in sorted(
            read_for_run(warehouse.tests).filter(~col("passed")).collect()
        ):
            yield f"    {check.test_name}: {check.details}"

    yield f"  mismatches: {run.mismatch_count} active, {run.suppressed_mismatch_count} suppressed"
    if run.mismatch_count:
        for mismatch in sorted(
            mismatch_sample(read_for_run(warehouse.mismatches)).collect()
        ):
            yield f"    {mismatch.mismatch_type} {mismatch.mismatch_key}: {mismatch.details}"

    yield f"  failing daily metrics: {run.failing_metric_count}"
    if run.failing_metric_count:
        drift_df = drift_report(read_for_run(warehouse.metrics)).select(
            "metric_date", "line"
        )
        yield from (f"    {metric.line}" for metric in sorted(drift_df.collect()))
