"""Schemas of the stored tables. They are always explicit, never inferred from the data."""

from tallygate.functions.money import AMOUNT, TOTAL, amount_type, total_type

ORDERS_RAW = """
    order_id string, customer_id string, order_ts timestamp, status string, amount string,
    loaded_ts timestamp"""

PAYMENTS_RAW = """
    payment_id string, order_id string, paid_ts timestamp, status string, amount string,
    loaded_ts timestamp"""

FEED_LINES = (
    "file_id bigint, line_no bigint, data_dir string, feed string, line_text string"
)

PAYMENTS_CLEAN = """
    payment_id string, order_id string, paid_ts timestamp, status string, amount decimal(18,2)"""

REVENUE_DAILY = "day date, paid_amount decimal(28,2), paid_count bigint"

TEST_RESULTS = (
    "run_id string, test_name string, passed boolean, details string, run_ts timestamp"
)

METRICS = """
    metric_date date, metric_name string, system_a_value decimal(28,2),
    system_b_value decimal(28,2), delta decimal(28,2), delta_pct double, passed boolean"""

RECON_SUMMARY = f"run_id string, {METRICS}, run_ts timestamp"

# Legacy schema for mismatch history written before suppression was introduced.
ROW_MISMATCHES_V1 = """
    run_id string, mismatch_type string, mismatch_key string, details string, run_ts timestamp"""

ROW_MISMATCHES = f"""
    {ROW_MISMATCHES_V1},
    suppressed boolean, exception_ticket_id string, exception_expires_at timestamp"""

EXCEPTIONS = """
    mismatch_type string, mismatch_key string, expires_at timestamp, ticket_id string,
    reason string, created_ts timestamp"""

EXCEPTION_REQUESTS = """
    request_id bigint, mismatch_type string, mismatch_key string, expires_at timestamp,
    ticket_id string, reason string, requested_ts timestamp"""

MATCH_REVIEWS = """
    review_id bigint, payment_id string, order_id string, is_match boolean, reviewed_ts timestamp"""

CORRECTIONS = """
    payment_id string, stated_order_id string, outcome string, corrected_order_id string,
    review_id bigint"""

_VERDICT_FIELDS = """
    status string, tests_ok boolean, recon_ok boolean, mismatch_count bigint,
    failing_metric_count bigint, error_message string, suppressed_mismatch_count bigint"""

RUNS = f"""
    run_id string, data_dir string, git_sha string, started_ts timestamp, finished_ts timestamp,
    {_VERDICT_FIELDS}"""

RUN_UPDATES = f"""
    update_id bigint, run_id string, update_ts timestamp, data_dir string, git_sha string,
    {_VERDICT_FIELDS}"""


def with_decimals(schema: str, scale: int) -> str:
    """Return the schema with its amount and total types set to the given decimal scale."""
    return schema.replace(AMOUNT, amount_type(scale)).replace(TOTAL, total_type(scale))
