"""Helpers for building small test inputs and comparing results with DuckDB or Python references."""

from collections import Counter, defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from tallygate import schemas
from tallygate.queries.sql import statement
from tallygate.session import create_local_dataframe

ORDER_HEADER = "order_id,customer_id,order_ts,status,amount"
PAYMENT_HEADER = "payment_id,order_id,paid_ts,status,amount"

Result = namedtuple("Result", ["rows", "plan"])


def parse_utc(text):
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_orders(spark, *orders):
    return create_local_dataframe(spark, orders, schemas.ORDERS_RAW)


def raw_payments(spark, *payments):
    return create_local_dataframe(spark, payments, schemas.PAYMENTS_RAW)


def write_dataset(data_dir, order_lines, payment_lines):
    """Write orders.csv and payments.csv with the standard headers and the given data lines."""
    data_dir.mkdir(parents=True, exist_ok=True)
    (data_dir / "orders.csv").write_text("\n".join([ORDER_HEADER, *order_lines, ""]))
    (data_dir / "payments.csv").write_text(
        "\n".join([PAYMENT_HEADER, *payment_lines, ""])
    )
    return str(data_dir)


def _to_records(column_names, tuples):
    def localize_to_utc(value):
        is_naive = isinstance(value, datetime) and value.tzinfo is None
        return value.replace(tzinfo=UTC) if is_naive else value

    record_type = namedtuple("record", column_names, rename=True)
    return [record_type(*map(localize_to_utc, values)) for values in tuples]


def rows(df, *columns):
    """Collect rows as named tuples, with aware timestamps independent of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _to_records(
        table.column_names, zip(*table.to_pydict().values(), strict=True)
    )


@contextmanager
def started(queries, *arguments):
    """Run queries concurrently, since a single query is too small to use all cores.

    Yields a function that blocks until the given query finishes and returns its result.
    """
    pool = ThreadPoolExecutor(5)
    futures = {
        query: pool.submit(_execute_query, query, *arguments) for query in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def _execute_query(query, *arguments):
    df = query(*arguments)
    return Result(rows(df), get_physical_plan(df))


def run_duckdb_sql(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in a directory and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return _to_records(result.columns, result.fetchall())


def run_named_statement(data_dir, name):
    """Run the library's named SQL statement in DuckDB and return the rows."""
    return run_duckdb_sql(data_dir, statement(name))


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def to_multiset(tuples):
        return Counter(
            tuple(
                float(f"{value:.10g}") if isinstance(value, float) else value
                for value in values
            )
            for values in tuples
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not (
        unexpected or missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def merge_overlapping_sets(groups):
    """Transitively merge sets that share a member and return the resulting disjoint sets."""
    component_by_member = {}
    for group in groups:
        union = frozenset(group).union(
            *(component_by_member.get(member, ()) for member in group)
        )
        component_by_member.update(dict.fromkeys(union, union))
    return set(component_by_member.values())


def group_values_by_key(pairs):
    """Group (key, value) pairs by key and return the set of values in each group."""
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return [frozenset(group) for group in groups.values()]


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plans(spark):
    """Yield the physical plans of SQL executions retained in the status store, including writes."""
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    while executions.hasNext():
        yield executions.next().physicalPlanDescription()


def collect_stage_metrics(spark, action):
    """Run an action and return its per-stage metrics. No other jobs may run concurrently."""
    sc = spark.sparkContext

    def get_next_stage_id():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc._jsc.sc().dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    store = sc._jsc.sc().statusStore()
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, get_next_stage_id())
    ]


def count_records_read(spark, action):
    """Count the records an action reads from files. No other jobs may run concurrently."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
