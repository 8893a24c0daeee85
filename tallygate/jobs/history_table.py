"""Mismatch history table, with schema evolution for files that predate the suppression columns."""

from pyspark.sql import DataFrame

from tallygate import schemas
from tallygate.plans.history import MISMATCH_DEFAULTS
from tallygate.plans.reconcile import MISMATCH_KEY
from tallygate.sources.table import Table


def append_mismatch_history(path: str, mismatches_df: DataFrame) -> DataFrame:
    """Append mismatches that are not yet stored and return the full history in the current schema.

    Files with the old schema are not rewritten: their rows are read as unsuppressed, with no
    ticket. An upgrade therefore writes only the new rows and is idempotent.
    """
    table = Table(
        mismatches_df.sparkSession,
        path,
        schemas.ROW_MISMATCHES,
        defaults=MISMATCH_DEFAULTS,
    )
    table.append(
        mismatches_df.join(table.read(), ["run_id", *MISMATCH_KEY], "left_anti")
    )
    return table.read()
