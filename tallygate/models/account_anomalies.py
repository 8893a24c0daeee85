"""Predict how likely an analyst is to flag an account customer's payment as anomalous.

Each payment is compared with the customer's other payments by amount, delay after the order and
time of day. The weight of each deviation is learned from analyst review labels.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    pmod,
    sin,
    struct,
    try_divide,
    unix_micros,
    zeroifnull,
)

from tallygate.functions.times import DAY, to_microseconds, seconds_between
from tallygate.models import classifier
from tallygate.operators.joins import skew_join
from tallygate.plans.ledger import Ledger
from tallygate.scratch import materialize

# Prior pseudo-count and variance, which stabilise the estimate for customers with few payments.
PRIOR_PAYMENTS = 3
PRIOR_VARIANCE = 0.3

_FEATURE_NAMES = ("size", "delay", "clock_x", "clock_y")


def with_squared_z_scores(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the PAID payments with a squared leave-one-out z-score for each feature.

    A missing feature, such as the delay of a payment with no matching order, scores zero.
    """
    delay = seconds_between("order_ts", "paid_ts")
    angle = pmod(unix_micros("paid_ts"), lit(to_microseconds(DAY))) * (
        2 * math.pi / to_microseconds(DAY)
    )
    features = [log1p(F.abs("amount")), log1p(F.abs(delay)), cos(angle), sin(angle)]
    joined_df = Ledger(orders, payments).join_orders(
        orders.select("order_id", "order_ts"), "left"
    )
    features_df = materialize(
        joined_df.withColumns(dict(zip(_FEATURE_NAMES, features, strict=True)))
    )

    def aggregate_moments(name: str) -> Column:
        sums = (
            count(name).alias("n"),
            F.sum(name).alias("sum"),
            F.sum(F.pow(name, 2)).alias("sq"),
        )
        return struct(*sums).alias(f"{name}_habit")

    def squared_z_score(name: str) -> Column:
        value, stats = col(name), col(f"{name}_habit")
        num_others = stats["n"] - 1
        mean = try_divide(stats["sum"] - value, num_others)
        sum_sq_dev = stats["sq"] - value * value - num_others * mean * mean
        variance = (sum_sq_dev + PRIOR_PAYMENTS * PRIOR_VARIANCE) / (
            num_others + PRIOR_PAYMENTS
        )
        return zeroifnull(F.pow(value - mean, 2) / variance).alias(name)

    customer_stats = features_df.groupBy("customer_id").agg(
        *map(aggregate_moments, _FEATURE_NAMES)
    )
    enriched_df = skew_join(features_df, customer_stats, ["customer_id"], "left")
    return enriched_df.select(
        "payment_id",
        "customer_id",
        "paid_ts",
        "amount",
        *map(squared_z_score, _FEATURE_NAMES),
    )


def _features() -> list[Column]:
    squared_z_scores = [col("size"), col("delay"), col("clock_x") + col("clock_y")]
    return [log1p(value) for value in (*squared_z_scores, greatest(*squared_z_scores))]


def train(z_scores_df: DataFrame, reviews: DataFrame, path: str) -> None:
    """Train on each payment's latest non-null `is_anomaly` label and save the model."""
    latest_label = max_by("is_anomaly", struct("reviewed_ts", "review_id")).alias(
        "is_anomaly"
    )
    labels = (
        reviews.filter(isnotnull("is_anomaly")).groupBy("payment_id").agg(latest_label)
    )
    classifier.train(
        z_scores_df.join(labels, "payment_id"), _features(), "is_anomaly", path
    )


def score(z_scores_df: DataFrame, path: str) -> DataFrame:
    """Replace the feature columns from `with_squared_z_scores` with the saved model's `score`."""
    return classifier.score(z_scores_df, _features(), path).drop(*_FEATURE_NAMES)
