"""Storage layout for writing a feed's clean and quarantined rows in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from tallygate.functions.money import CENTS, amount_type
from tallygate.plans import staging
from tallygate.rules import Feed


class StagingLayout:
    """Schema for a feed's validated rows, partitioned by the `quarantined` flag.

    `scope` is the DDL schema of any additional lineage columns.
    """

    partition_by = ("quarantined",)

    def __init__(self, feed: Feed, scope: str = "", decimals: int = CENTS) -> None:
        columns = f"""
            {feed.key} string, {feed.ref} string, {feed.time} timestamp, status string,
            amount {amount_type(decimals)}, amount_decimals int,
            raw_status string, raw_amount string, reason string, quarantined boolean"""
        self.feed = feed
        self.scope = StructType.fromDDL(scope).names if scope else []
        self.schema = f"{scope}, {columns}" if scope else columns
        self.decimals = decimals

    def stored(self, validated_df: DataFrame) -> DataFrame:
        """Project validated rows to the storage schema. Quarantined rows keep their raw values."""
        is_invalid = isnotnull("reason")
        return validated_df.select(
            *self.scope,
            *staging.typed_columns(self.feed, self.decimals),
            staging.amount_decimals(),
            when(is_invalid, col("status")).alias("raw_status"),
            when(is_invalid, col("amount")).alias("raw_amount"),
            "reason",
            is_invalid.alias("quarantined"),
        )

    def clean(self, stored_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the stored rows that passed validation."""
        return stored_df.filter(~col("quarantined")).select(
            *self.scope, *self.feed.columns, *extra_columns
        )

    def quarantine(self, stored_df: DataFrame) -> DataFrame:
        """The quarantined rows among stored ones, each with its reason."""
        quarantined_df = stored_df.filter("quarantined").withColumns(
            {"status": col("raw_status"), "amount": col("raw_amount")}
        )
        return staging.get_quarantined_rows(quarantined_df, self.feed, self.scope)
