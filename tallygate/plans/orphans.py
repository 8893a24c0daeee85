"""Root causes of orphan payments and wait times for late-arriving orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from tallygate.functions.text import normalize_id
from tallygate.functions.times import DAY, HOUR, calendar_day, seconds_between
from tallygate.operators.joins import skew_join
from tallygate.plans import staging
from tallygate.plans.ledger import Ledger
from tallygate.rules import ORDERS, PAID, PAYMENTS
from tallygate.scratch import materialize


def orphan_causes(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Classify each orphan payment by `cause` so it can be routed to the right owner.

    For 'order_quarantined', `order_fault` is the constraint that the order violates. For
    'misspelt_reference', `likely_order_id` is a raw order id that differs only by case or padding.
    The other causes are 'blank_reference' and 'order_not_delivered'.
    """
    delivered_orders = staging.validate_orders(orders_raw).select(
        "order_id", lit(True).alias("is_delivered"), col("reason").alias("order_fault")
    )
    orphans = materialize(
        Ledger.from_raw(orders_raw, payments_raw)
        .join_orders(delivered_orders, "left")
        .filter(isnull("is_delivered") | isnotnull("order_fault"))
        .withColumn("spelling", normalize_id("order_id"))
    )
    order_id_lookup = (
        orders_raw.groupBy(normalize_id("order_id").alias("spelling"))
        .agg(F.min("order_id").alias("namesake"))
        .filter(col("spelling") != "")
    )
    cause = (
        when(isnotnull("order_fault"), "order_quarantined")
        .when(col("spelling") == "", "blank_reference")
        .when(isnotnull("namesake"), "misspelt_reference")
        .otherwise("order_not_delivered")
    )
    return skew_join(orphans, order_id_lookup, ["spelling"], "left").select(
        "payment_id",
        "order_id",
        "paid_ts",
        "amount",
        cause.alias("cause"),
        "order_fault",
        when(isnull("order_fault"), col("namesake")).alias("likely_order_id"),
    )


def order_waits(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Count PAID payment rows per load day, bucketed by the wait until their order first loaded.

    A payment that arrives before its order is only temporarily an orphan, so these wait times
    indicate how long to delay alerts. The bucket counts sum to `payment_rows`.
    """
    first_order_loads = (
        staging.drop_blank_keys(orders_raw, ORDERS)
        .groupBy("order_id")
        .agg(F.min("loaded_ts").alias("order_loaded_ts"))
    )
    paid_payments = staging.drop_blank_keys(payments_raw, PAYMENTS).filter(
        (upper("status") == PAID) & (col("order_id") != "")
    )
    wait_seconds = seconds_between("loaded_ts", "order_loaded_ts")
    hour_seconds = HOUR.total_seconds()
    day_seconds = DAY.total_seconds()

    def count_rows(bucket: str, condition: Column) -> Column:
        return count_if(condition).alias(f"{bucket}_rows")

    return (
        skew_join(paid_payments, first_order_loads, ["order_id"], "left")
        .groupBy(calendar_day("loaded_ts").alias("load_day"))
        .agg(
            count("*").alias("payment_rows"),
            count_rows("no_wait", wait_seconds <= 0),
            count_rows(
                "within_hour", (wait_seconds > 0) & (wait_seconds <= hour_seconds)
            ),
            count_rows(
                "within_day",
                (wait_seconds > hour_seconds) & (wait_seconds <= day_seconds),
            ),
            count_rows("longer", wait_seconds > day_seconds),
            count_rows("still_waiting", wait_seconds.isNull()),
            F.max(greatest(wait_seconds, lit(0))).alias("max_wait_seconds"),
        )
    )
