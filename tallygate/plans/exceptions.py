"""Exception registry: each entry suppresses a known, ticketed mismatch until it expires."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallygate.functions.money import total
from tallygate.functions.times import add_duration
from tallygate.plans.ledger import Ledger
from tallygate.plans.reconcile import MISMATCH_KEY, with_mismatch_key

DEFAULT_TTL = timedelta(days=7)
REQUIRED_COLUMNS = (*MISMATCH_KEY, "ticket_id", "reason")


def missing_column() -> Column:
    """Return the name of a request's first null required column, or null if it is valid."""
    return coalesce(*(when(isnull(name), name) for name in REQUIRED_COLUMNS))


def build_registry_upserts(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the registry entries to upsert from valid requests.

    The latest request per key is applied, even if it brings the expiry forward. Existing entries
    keep their `created_ts`.
    """
    expiry = coalesce("expires_at", add_duration("requested_ts", DEFAULT_TTL)).alias(
        "expires_at"
    )
    updates = (
        requests.filter(missing_column().isNull())
        .groupBy(*MISMATCH_KEY)
        .agg(
            max_by(
                struct(expiry, "ticket_id", "reason"),
                struct("requested_ts", "request_id"),
            ).alias("last"),
            F.min("requested_ts").alias("first_ts"),
        )
    )
    return updates.join(
        registry.select(*MISMATCH_KEY, "created_ts"), MISMATCH_KEY, "left"
    ).select(
        *MISMATCH_KEY, "last.*", coalesce("created_ts", "first_ts").alias("created_ts")
    )


def _with_covered_amount(registry: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the amount of the orphan payment matching each entry, or null if there is no match."""
    orphan_amounts = with_mismatch_key(ledger.orphans()).select(
        *MISMATCH_KEY, col("amount").alias("covered_amount")
    )
    return registry.join(orphan_amounts, MISMATCH_KEY, "left")


def review_registry(
    registry: DataFrame, ledger: Ledger, mismatch_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Report each entry's expiry state, currently covered amount and past suppression count."""
    suppression_counts = (
        mismatch_history.filter("suppressed").groupBy(*MISMATCH_KEY).count()
    )
    state = (
        when(col("expires_at") <= as_of, "expired")
        .when(col("expires_at") <= as_of + DEFAULT_TTL, "expiring")
        .otherwise("live")
    )
    return (
        _with_covered_amount(registry, ledger)
        .join(suppression_counts, MISMATCH_KEY, "left")
        .select(
            *MISMATCH_KEY,
            "ticket_id",
            "expires_at",
            state.alias("state"),
            isnotnull("covered_amount").alias("covers_mismatch"),
            "covered_amount",
            coalesce("count", lit(0)).alias("past_suppressions"),
        )
    )


def ticket_exposure(registry: DataFrame, ledger: Ledger, as_of: datetime) -> DataFrame:
    """Summarize the orphan payments covered by each ticket's active and expired exceptions.

    `next_lapse_ts` is the next expiry at which one of the ticket's orphans starts failing runs.
    """
    has_orphan = isnotnull("covered_amount")
    is_active = col("expires_at") > as_of
    return (
        _with_covered_amount(registry, ledger)
        .groupBy("ticket_id")
        .agg(
            count("*").alias("entry_count"),
            count_if(has_orphan & is_active).alias("suppressed_count"),
            total("covered_amount", is_active).alias("suppressed_amount"),
            count_if(has_orphan & ~is_active).alias("lapsed_count"),
            total("covered_amount", ~is_active).alias("lapsed_amount"),
            F.min(when(has_orphan & is_active, col("expires_at"))).alias(
                "next_lapse_ts"
            ),
            (~bool_or(has_orphan)).alias("can_close"),
        )
    )
