"""Order id corrections for orphan payments, based on analyst-confirmed matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from tallygate.operators.joins import skew_join
from tallygate.plans.ledger import Ledger

CORRECTED = "corrected"
CONFLICT = "conflict"
UNCONFIRMED = "unconfirmed"


def confirmed_pairs(reviews: DataFrame) -> DataFrame:
    """Return payment-order pairs whose latest review decision is a match, with its `review_id`."""
    latest_review = F.max(struct("reviewed_ts", "review_id", "is_match")).alias("last")
    decisions = (
        reviews.filter(isnotnull("is_match"))
        .groupBy("payment_id", "order_id")
        .agg(latest_review)
    )
    return decisions.filter("last.is_match").select(
        "payment_id", "order_id", "last.review_id"
    )


def classify_orphans(ledger: Ledger, reviews: DataFrame) -> DataFrame:
    """Assign each orphan an `outcome`: corrected if it has exactly one confirmed existing order."""
    order_ids = ledger.orders.select("order_id")
    confirmed_matches = (
        skew_join(confirmed_pairs(reviews), order_ids, ["order_id"], "left_semi")
        .groupBy("payment_id")
        .agg(
            count("*").alias("pairs"),
            F.min(struct("order_id", "review_id")).alias("pair"),
        )
    )
    is_unique_match = col("pairs") == 1
    outcome = (
        when(is_unique_match, CORRECTED)
        .when(~is_unique_match, CONFLICT)
        .otherwise(UNCONFIRMED)
    )
    return (
        ledger.orphans()
        .join(confirmed_matches, "payment_id", "left")
        .select(
            "payment_id",
            col("order_id").alias("stated_order_id"),
            outcome.alias("outcome"),
            when(is_unique_match, col("pair.order_id")).alias("corrected_order_id"),
            when(is_unique_match, col("pair.review_id")).alias("review_id"),
        )
    )


def apply_corrections(payments_raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct the order ids of raw payments, skipping any whose order id has since changed."""
    updates = corrections.filter(col("outcome") == CORRECTED).select(
        "payment_id", col("stated_order_id").alias("order_id"), "corrected_order_id"
    )
    joined = skew_join(payments_raw, updates, ["payment_id", "order_id"], "left")
    order_id = coalesce("corrected_order_id", "order_id")
    return joined.withColumn("order_id", order_id).select(payments_raw.columns)
