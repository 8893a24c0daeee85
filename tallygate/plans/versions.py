"""Order version history, including the versions that deduplication discards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, upper, when

from tallygate.functions.money import is_malformed, parse_amount
from tallygate.operators.keys import latest_per_key
from tallygate.operators.ordered import as_of_join, next_value, running_count, scan
from tallygate.plans.ledger import filter_paid
from tallygate.plans.staging import ORDER_TIE_BREAKERS, drop_blank_keys
from tallygate.rules import ORDERS, PAID


def order_versions(orders_raw: DataFrame) -> DataFrame:
    """One typed row per order and time, faulty or not. A malformed amount is null."""
    orders = drop_blank_keys(orders_raw, ORDERS).filter(isnotnull("order_ts"))
    versions = latest_per_key(
        orders.withColumn("valid_from", col("order_ts")),
        ["valid_from", "order_id"],
        "order_ts",
        ORDER_TIE_BREAKERS,
    )
    return versions.select(
        "order_id",
        "valid_from",
        "customer_id",
        upper("status").alias("status"),
        when(~is_malformed("amount"), parse_amount("amount")).alias("amount"),
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `order_versions` by adding `version_no` and `valid_to`."""
    return scan(
        versions,
        ["order_id"],
        ["valid_from"],
        version_no=running_count(),
        valid_to=next_value("valid_from"),
    ).select(
        "order_id",
        "version_no",
        "valid_from",
        "valid_to",
        "customer_id",
        "status",
        "amount",
    )


def payments_as_of(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each PAID payment with the order version in effect at payment time."""
    payment_cols = ["payment_id", "order_id", "paid_ts", "amount"]
    order_history = versions.select(
        "order_id",
        col("valid_from").alias("version_ts"),
        col("status").alias("version_status"),
        col("amount").alias("version_amount"),
    )
    outcome = (
        when(~col("has_versions"), "no_order")
        .when(isnull("version_ts"), "before_order")
        .when(~col("version_status").eqNullSafe(PAID), "status_differs")
        .when(~col("version_amount").eqNullSafe(col("amount")), "amount_differs")
        .otherwise("agrees")
    )
    paid_payments = filter_paid(payments).select(*payment_cols)
    return as_of_join(
        paid_payments, order_history, ["order_id"], "paid_ts", "version_ts"
    ).select(
        *payment_cols,
        "version_ts",
        "version_status",
        "version_amount",
        outcome.alias("outcome")
    )
