"""Model queries that train on data before the cutoff `cut` and score data from the cutoff onward.

If `output` is given, each call saves a new model version there for later scoring.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.models import (
    account_anomalies,
    match_scores,
    payment_anomalies,
    revenue_baseline,
    unpaid_risk,
)
from tallygate.plans.revenue import daily_revenue
from tallygate.queries.common import (
    LAST_QUARTER,
    new_version_path,
    read_ledger,
    read_payments,
)
from tallygate.rules import PAID
from tallygate.scratch import materialize
from tallygate.sources.inputs import read_input, read_inputs


def learned_match_scores(
    spark: SparkSession,
    folder: str,
    cut: datetime = LAST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Predict the match probability of each candidate payment-order pair from past reviews."""
    reviews = read_input(spark, folder, "match_reviews")
    pairs = materialize(
        match_scores.join_pair_records(reviews, read_ledger(spark, folder))
    )
    model_path = new_version_path(spark, output, "match_model")
    match_scores.train(pairs.filter(col("reviewed_ts") < cut), model_path)
    predictions = match_scores.score(
        pairs.filter(col("reviewed_ts") >= cut), model_path
    )
    return predictions.select("review_id", "payment_id", "order_id", "score")


def learned_unpaid_risk(
    spark: SparkSession,
    folder: str,
    cut: datetime = LAST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that each PAID order has no payment, to prioritize review."""
    orders = materialize(unpaid_risk.labelled_orders(read_ledger(spark, folder)))
    model_path = new_version_path(spark, output, "risk_model")
    unpaid_risk.train(orders.filter(col("order_ts") < cut), model_path)
    predictions = unpaid_risk.score(orders.filter(col("order_ts") >= cut), model_path)
    return predictions.select("order_id", "is_unpaid", "score")


def learned_revenue_baseline(
    spark: SparkSession, folder: str, cut: datetime = LAST_QUARTER
) -> DataFrame:
    """Compare daily revenue with a forecast, to detect errors that affect both feeds equally."""
    mart = materialize(daily_revenue(read_payments(spark, folder, PAID)))
    is_training = col("day") < cut.astimezone(UTC).date()
    actuals = mart.filter(~is_training).select("day", "paid_amount")
    residual = col("paid_amount") - col("expected_amount")
    return revenue_baseline.forecast(mart.filter(is_training), actuals).withColumn(
        "residual", residual
    )


def learned_payment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank valid payments by how far they deviate from the same customer's other payments.

    Only PAID payments with a matching order are ranked. The score sums the anomaly scores for
    amount, time of day and delay after the order. The model is unsupervised, so it has no cutoff.
    """
    return payment_anomalies.rank_payments(read_ledger(spark, folder))


def learned_account_anomalies(
    spark: SparkSession,
    folder: str,
    cut: datetime = LAST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that analysts flag each PAID account payment as unusual for its payer.

    The model is trained on analyst reviews before `cut`. Its scores prioritize the review queue.
    """
    tables = read_inputs(spark, folder, "account_orders", "account_payments")
    features = materialize(account_anomalies.with_squared_z_scores(*tables))
    reviews = read_input(spark, folder, "payment_reviews")
    model_path = new_version_path(spark, output, "anomaly_model")
    account_anomalies.train(
        features, reviews.filter(col("reviewed_ts") < cut), model_path
    )
    return account_anomalies.score(features, model_path)
