"""Score candidate orders for unmatched payments with a model trained on analyst verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    levenshtein,
    lit,
    log1p,
    struct,
)

from tallygate.functions.text import normalize_id
from tallygate.functions.times import seconds_between
from tallygate.models import classifier
from tallygate.operators.joins import find_hot_keys, skew_join
from tallygate.plans.ledger import Ledger
from tallygate.plans.matching import MATCH_WINDOW


def join_pair_records(pairs: DataFrame, ledger: Ledger) -> DataFrame:
    """Inner join (`payment_id`, `order_id`) pairs to their payment and order records."""
    payments = ledger.payments.select(
        "payment_id", struct("order_id", "paid_ts", "amount").alias("payment")
    )
    orders = ledger.orders.select(
        "order_id", struct("order_ts", "amount").alias("order")
    )
    with_payment = skew_join(pairs, payments, ["payment_id"])
    return skew_join(
        with_payment, orders, ["order_id"], hot=find_hot_keys(pairs, ["order_id"])
    )


def _features() -> list[Column]:
    referenced_id = normalize_id("payment.order_id")
    candidate_id = normalize_id("order_id")
    received = col("payment.amount").cast("double")
    due = col("order.amount").cast("double")
    relative_diff = F.abs(received - due) / greatest(
        F.abs(received), F.abs(due), lit(0.01)
    )
    installments = due / greatest(received, lit(0.01))
    lag = seconds_between("order.order_ts", "payment.paid_ts")
    in_match_window = lag.between(0, MATCH_WINDOW.total_seconds())
    return [
        referenced_id == "",
        (referenced_id != "")
        & (candidate_id.endswith(referenced_id) | referenced_id.endswith(candidate_id)),
        levenshtein(referenced_id, candidate_id, 1) == 1,
        received == due,
        relative_diff < 0.05,
        relative_diff,
        (installments > 1.5) & (F.abs(installments - F.round(installments)) < 0.02),
        in_match_window,
        in_match_window & (received == due),
        lag < 0,
        log1p(F.abs(lag)),
    ]


def train(verdicts: DataFrame, path: str) -> None:
    """Train and save the model on rows from `join_pair_records` with a non-null `is_match`."""
    classifier.train(
        verdicts.filter(isnotnull("is_match")), _features(), "is_match", path
    )


def score(pairs: DataFrame, path: str) -> DataFrame:
    """Add the saved model's match probability as `score` to rows from `join_pair_records`."""
    return classifier.score(pairs, _features(), path)
