"""Definitions of the order and payment feeds, and the constants used in stored results."""

from dataclasses import dataclass

# Order and payment statuses.
PAID = "PAID"
CANCELLED = "CANCELLED"
REFUND = "REFUND"

# The mismatch type and the two daily metrics that reconciliation records.
MISSING_ORDER = "payment_order_missing"
AMOUNT_METRIC = "paid_amount_daily"
COUNT_METRIC = "paid_count_daily"

# Run statuses and the process exit code for each terminal status.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAIL = "FAIL"
ERROR = "ERROR"
EXIT_CODES = {SUCCESS: 0, FAIL: 1, ERROR: 2}

# Generic names for `Feed.columns` in tables that hold records from both feeds.
RECORD_COLUMNS = ("record_id", "ref_id", "event_ts", "status", "amount")


@dataclass(frozen=True)
class Feed:
    """A feed whose records have a primary key, foreign key, event time, status and amount."""

    name: str
    key: str
    ref: str
    time: str
    accepted_statuses: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.ref, self.time, "status", "amount")

    @property
    def record_columns(self) -> dict[str, str]:
        """Mapping from `RECORD_COLUMNS` to this feed's column names."""
        return dict(zip(RECORD_COLUMNS, self.columns, strict=True))


ORDERS = Feed("orders", "order_id", "customer_id", "order_ts", (PAID, CANCELLED))
PAYMENTS = Feed("payments", "payment_id", "order_id", "paid_ts", (PAID, REFUND))
FEEDS = (ORDERS, PAYMENTS)
