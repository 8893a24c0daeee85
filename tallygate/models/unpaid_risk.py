"""Estimate the probability that a PAID order has no payment from its customer, time and amount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log1p,
    pmod,
    xxhash64,
)

from tallygate.functions.times import hour_of_day
from tallygate.models import classifier
from tallygate.operators.joins import skew_join
from tallygate.plans.ledger import Ledger, filter_paid

NUM_FOLDS = 5
DAY_PARTS = 8

# A customer's history outweighs the global rate once their expected unpaid count exceeds this.
PRIOR_UNPAID_ORDERS = 1.0


def labelled_orders(ledger: Ledger) -> DataFrame:
    """Return PAID orders, with `is_unpaid` true when no PAID payment references the order."""
    referenced_orders = ledger.paid_payments.groupBy("order_id").agg(
        lit(False).alias("is_unpaid")
    )
    return (
        filter_paid(ledger.orders)
        .join(referenced_orders, "order_id", "left")
        .fillna({"is_unpaid": True})
    )


def _features() -> list[Column]:
    """Return the feature columns. The date is excluded to avoid overitting to one-day outages."""
    return [
        coalesce("customer_risk", lit(0.0)),
        log1p(F.abs("amount")),
        *classifier.one_hot(floor(hour_of_day("order_ts") * DAY_PARTS / 24), DAY_PARTS),
    ]


def train(orders: DataFrame, model_dir: str) -> None:
    """Train on materialized `labelled_orders` and save the per-customer risk and the regression.

    Customer risk uses out-of-fold target encoding. Otherwise each order's own label would leak
    into the feature, and the regression would give it far too much weight.
    """
    unpaid_rate = orders.agg(avg(col("is_unpaid").cast("double"))).first()[0] or 0.0

    def log_risk_ratio(unpaid_count: Column, order_count: Column) -> Column:
        ratio = (unpaid_count + PRIOR_UNPAID_ORDERS) / (
            order_count * unpaid_rate + PRIOR_UNPAID_ORDERS
        )
        return log(ratio).alias("customer_risk")

    def sum_out_of_fold(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("customer_id")) - col(column)

    orders_with_fold = orders.withColumn(
        "fold", pmod(xxhash64("order_id"), lit(NUM_FOLDS))
    )
    fold_counts = orders_with_fold.groupBy("customer_id", "fold").agg(
        count_if("is_unpaid").alias("unpaid"), count("*").alias("count")
    )
    customer_risk = fold_counts.groupBy("customer_id").agg(
        log_risk_ratio(F.sum("unpaid"), F.sum("count"))
    )
    customer_risk.write.parquet(f"{model_dir}/customers")
    out_of_fold_risk = fold_counts.select(
        "customer_id",
        "fold",
        log_risk_ratio(sum_out_of_fold("unpaid"), sum_out_of_fold("count")),
    )
    examples = skew_join(orders_with_fold, out_of_fold_risk, ["customer_id", "fold"])
    classifier.train(examples, _features(), "is_unpaid", f"{model_dir}/regression")


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `score` to cleaned orders. Unseen customers get average risk."""
    reader = orders.sparkSession.read.schema("customer_id string, customer_risk double")
    orders_with_risk = skew_join(
        orders, reader.parquet(f"{model_dir}/customers"), ["customer_id"], "left"
    )
    return classifier.score(
        orders_with_risk, _features(), f"{model_dir}/regression"
    ).drop("customer_risk")
