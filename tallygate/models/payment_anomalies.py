"""Detect payments that pass all rules but have an unusual amount or timing for their customer.

Each customer's profile is estimated from their other payments and smoothed toward the global
average, since short histories are unreliable. Each `*_surprise` column is a negative
log-likelihood, so they can be summed into one anomaly score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    log2,
    signum,
)

from tallygate.functions.times import hour_of_day, seconds_between
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import number_rows
from tallygate.plans.ledger import Ledger
from tallygate.scratch import materialize

# Weight of the global prior in each customer's profile, as a number of payments.
PRIOR_PAYMENTS = 5
DAY_PARTS = 6

# Degrees of freedom and variance floor of the Student's t distribution used for log amounts.
TAIL_DEGREES_OF_FREEDOM = 10
MIN_VARIANCE = 0.01


def _extract_payment_features(ledger: Ledger) -> DataFrame:
    """Return PAID payments that have an order, with log amount, day part and lag band features."""
    lag = seconds_between("order_ts", "paid_ts")
    return ledger.join_orders(
        ledger.orders.select("order_id", "customer_id", "order_ts")
    ).select(
        "payment_id",
        "order_id",
        "customer_id",
        "paid_ts",
        "amount",
        (signum("amount") * log1p(F.abs("amount"))).alias("size"),
        floor(hour_of_day("paid_ts") * DAY_PARTS / 24).cast("int").alias("day_part"),
        (signum(lag) * ceil(log2(F.abs(lag) + 1))).cast("int").alias("lag_band"),
    )


def _with_relative_frequency(
    df: DataFrame, observations: DataFrame, bucket_col: str, total_count: int
) -> DataFrame:
    """Add the fraction of all payments in each row's day part or lag band.

    There are fewer than 130 buckets, so the frequencies are safe to broadcast.
    """
    frequencies = observations.groupBy(bucket_col).agg(
        (count("*") / total_count).alias(f"{bucket_col}_share")
    )
    return df.join(broadcast(frequencies), bucket_col)


def rank_payments(ledger: Ledger) -> DataFrame:
    """Rank PAID payments that have an order by descending anomaly score, with its components."""
    observations = materialize(_extract_payment_features(ledger))
    log_amount = col("size")
    total_count, global_mean, global_mean_square = observations.agg(
        count("*"), avg(log_amount), avg(log_amount * log_amount)
    ).first()
    customer_stats = observations.groupBy("customer_id").agg(
        count("*").alias("payments"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
        array(*(count_if(col("day_part") == p) for p in range(DAY_PARTS))).alias(
            "parts"
        ),
    )

    def smoothed_mean(
        customer_sum: Column, current_value: Column, prior_mean: Column
    ) -> Column:
        other_count = col("payments") - 1
        return (customer_sum - current_value + prior_mean * PRIOR_PAYMENTS) / (
            other_count + PRIOR_PAYMENTS
        )

    mean = smoothed_mean(col("sizes"), log_amount, lit(global_mean))
    variance = (
        smoothed_mean(col("squares"), log_amount * log_amount, lit(global_mean_square))
        - mean * mean
    )
    z_squared = F.pow(log_amount - mean, 2) / greatest(variance, lit(MIN_VARIANCE))
    day_part_probability = smoothed_mean(
        get("parts", "day_part"), lit(1), col("day_part_share")
    )
    score_components = {
        "amount_surprise": (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(z_squared / TAIL_DEGREES_OF_FREEDOM),
        "hour_surprise": -log(day_part_probability),
        "lag_surprise": -log("lag_band_share"),
    }
    enriched = skew_join(observations, customer_stats, ["customer_id"])
    for bucket_col in ("day_part", "lag_band"):
        enriched = _with_relative_frequency(
            enriched, observations, bucket_col, total_count
        )
    scored = enriched.select(
        "payment_id",
        "order_id",
        "customer_id",
        "paid_ts",
        "amount",
        F.round(sum(score_components.values()), 6).alias("score"),
        *(
            F.round(component, 6).alias(name)
            for name, component in score_components.items()
        ),
    )
    return number_rows(materialize(scored), [desc("score"), "payment_id"])
