"""The staged orders and payments tables used by all plans downstream of cleaning."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallygate.operators.joins import (
    HotKeys,
    find_hot_keys,
    skew_join,
    find_unmatched_rows,
)
from tallygate.plans import staging
from tallygate.rules import PAID
from tallygate.scratch import materialize
from tallygate.session import run_concurrently


def filter_paid(df: DataFrame) -> DataFrame:
    """Return the staged orders or payments whose status is PAID."""
    return df.filter(col("status") == PAID)


@dataclass(frozen=True)
class Ledger:
    """Cleaned orders and payments.

    `by` lists the columns that identify a dataset, if there are several. `payments_raw` is the
    source of `payments` when it isn't materialized; the raw feed is much cheaper to sample.
    """

    orders: DataFrame
    payments: DataFrame
    by: tuple[str, ...] = ()
    payments_raw: DataFrame | None = None

    @classmethod
    def from_raw(cls, orders_raw: DataFrame, payments_raw: DataFrame) -> "Ledger":
        """Clean both feeds lazily, dropping rows that violate a constraint."""
        orders = staging.clean_orders(orders_raw)
        payments = staging.clean_payments(payments_raw)
        return cls(orders, payments, payments_raw=payments_raw)

    def stored(self) -> "Ledger":
        """Return a materialized copy of the ledger so repeated reads don't rerun the cleaning."""
        orders, payments = run_concurrently(
            self.orders.sparkSession,
            lambda: materialize(self.orders),
            lambda: materialize(self.payments),
        )
        return replace(self, orders=orders, payments=payments, payments_raw=None)

    @property
    def order_key(self) -> list[str]:
        return ["order_id", *self.by]

    @cached_property
    def paid_payments(self) -> DataFrame:
        """The PAID payments, computed from the cheapest available source."""
        if self.payments_raw is None:
            return filter_paid(self.payments)
        return staging.clean_payments(self.payments_raw, PAID)

    @cached_property
    def _hot_orders(self) -> HotKeys:
        source = self.payments if self.payments_raw is None else self.payments_raw
        return find_hot_keys(source, self.order_key)

    def join_orders(self, orders: DataFrame, how: str = "inner") -> DataFrame:
        """Join PAID payments to `orders`, handling skew on the join key."""
        return skew_join(
            self.paid_payments, orders, self.order_key, how, self._hot_orders
        )

    def orphans(self) -> DataFrame:
        """Return PAID payments whose `order_id` matches no order of any status."""
        return self.join_orders(self.orders.select(*self.order_key), "left_anti")

    def open_items(self) -> tuple[DataFrame, DataFrame]:
        """Find orphan payments and PAID orders with no PAID payment, in a single pass."""
        payments = self.paid_payments.drop("status", "amount_decimals")
        orphans, unmatched_orders = find_unmatched_rows(
            payments, self.orders, self.order_key, self._hot_orders
        )
        return orphans, filter_paid(unmatched_orders)
