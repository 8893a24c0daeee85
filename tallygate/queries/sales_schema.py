"""Queries that apply the reconciliation operators to the TPC-H sales schema."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.functions.money import round_to_amount
from tallygate.operators.compare import Tolerance, align_totals, comparison_columns
from tallygate.operators.keys import audit_foreign_key
from tallygate.operators.reshape import union_all
from tallygate.sources.inputs import read_input

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("nation", "n_regionkey", "region", "r_regionkey"),
)

HEADER_TOLERANCE = Tolerance(Decimal("0.01"))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each foreign key for orphaned child rows and unreferenced parent rows."""
    return union_all(
        audit_foreign_key(
            read_input(spark, folder, child),
            child_key,
            read_input(spark, folder, parent),
            parent_key,
        )
        for child, child_key, parent, parent_key in FOREIGN_KEYS
    )


def recon_other_tables(
    spark: SparkSession, folder: str, tolerance: Tolerance = HEADER_TOLERANCE
) -> DataFrame:
    """Reconcile the sum of each order's line items with its header total."""

    def read_amounts(table: str, key_col: str, price_col: str) -> DataFrame:
        return read_input(spark, folder, table).select(
            col(key_col).cast("long").alias("order_key"),
            round_to_amount(price_col).alias("amount"),
        )

    line_items = read_amounts("lineitem", "l_orderkey", "l_extendedprice")
    headers = read_amounts("orders", "o_orderkey", "o_totalprice")
    return align_totals(line_items, headers, ["order_key"]).select(
        "order_key",
        (col("b_count") > 0).alias("has_order"),
        col("a_count").alias("line_count"),
        *comparison_columns("a_amount", "b_amount", tolerance),
    )
