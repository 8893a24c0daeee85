"""Test ordered and interval operators against window functions and brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lead, row_number, when

from tallygate.functions.times import HOUR
from tallygate.operators import intervals, ordered
from tallygate.session import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    parse_utc,
    group_values_by_key,
    merge_overlapping_sets,
    rows,
    setting,
)

EVENT_SCHEMA = "k string, id int, ts timestamp"


def generate_skewed_events(seed, count):
    """Generate events with one hot key, many tied timestamps and gaps of exactly one hour."""
    rng = random.Random(seed)
    timestamps = [
        parse_utc("1969-12-31T12:00") + timedelta(minutes=20 * n) for n in range(90)
    ]
    event_ids = rng.sample(range(count), count)
    return [
        (rng.choice("hhhhhabc"), event_id, rng.choice(timestamps))
        for event_id in event_ids
    ]


@pytest.mark.parametrize("blocks", [1, 13])
@pytest.mark.parametrize(
    ("scan", "keys"),
    [(ordered.scan, ["k"]), (ordered.scan_in_blocks, ["k"]), (ordered.scan, [])],
)
def test_scan_matches_window_regardless_of_partitioning(spark, scan, keys, blocks):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot"] * 9 + [None, "", *"abcxyz"]),
            n,
            rng.randint(-5, 5),
            rng.random(),
        )
        for n in range(500)
    ]
    df = create_local_dataframe(
        spark, records, "k string, n int, change int, luck double"
    )
    sparse_col = when(col("luck") < 0.01, col("n"))
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(desc("n"))
    expected_df = df.select(
        "*",
        F.sum("change").over(ordered_window),
        row_number().over(ordered_window),
        F.last(sparse_col, True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("n").over(ordered_window),
        F.min(sparse_col).over(
            ordered_window.rowsBetween(0, Window.unboundedFollowing)
        ),
        bool_or(sparse_col.isNotNull()).over(group_window),
    )
    with setting(spark, "spark.sql.shuffle.partitions", blocks):
        actual_df = scan(
            df,
            keys,
            [desc("n")],
            total=ordered.running_sum("change"),
            place=ordered.running_count(),
            last_rare=ordered.previous_value(sparse_col),
            next_n=ordered.next_value("n"),
            least_rare=ordered.suffix_min(sparse_col),
            has_rare=ordered.any_in_group(sparse_col.isNotNull()),
        )
        assert_rows_equal(rows(actual_df), rows(expected_df))


def test_rows_are_numbered_across_blocks_without_gaps(spark):
    numbered_df = ordered.number_rows(spark.range(1000), [desc("id")])
    assert_rows_equal(rows(numbered_df), [(1000 - n, n) for n in range(1000)])


def test_as_of_join_selects_latest_version_at_or_before_event(spark):
    events = [*generate_skewed_events(2, 200), ("unknown", 0, parse_utc("1970-01-01"))]
    versions = list(
        {(k, ts): (k, n, ts) for k, n, ts in generate_skewed_events(3, 40)}.values()
    )

    def build_expected_row(key, event_id, event_ts):
        key_versions = [(ts, n) for k, n, ts in versions if k == key]
        valid_from, version = max(
            (v for v in key_versions if v[0] <= event_ts), default=(None, None)
        )
        return (key, event_id, event_ts, version, valid_from, bool(key_versions))

    joined_df = ordered.as_of_join(
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        create_local_dataframe(
            spark, versions, "k string, version int, since timestamp"
        ),
        ["k"],
        "ts",
        "since",
    )
    assert_rows_equal(rows(joined_df), [build_expected_row(*event) for event in events])


@pytest.mark.parametrize(
    ("earlier_count", "later_count"), [(300, 300), (60, 400), (400, 60)]
)
def test_closest_pairs_match_greedy_reference(spark, earlier_count, later_count):
    earlier = generate_skewed_events(4, earlier_count)
    later = generate_skewed_events(5, later_count)
    candidates = [
        (b[2] - a[2], b[1], a[1])
        for a, b in product(earlier, later)
        if a[0] == b[0] and a[2] <= b[2] <= a[2] + HOUR
    ]
    expected = {}
    for _, later_id, earlier_id in sorted(candidates):
        if later_id not in expected and earlier_id not in expected.values():
            expected[later_id] = earlier_id

    input_dfs = (
        create_local_dataframe(spark, events, EVENT_SCHEMA)
        for events in (earlier, later)
    )
    pairs_df = intervals.match_closest_pairs(*input_dfs, ["k"], HOUR)
    assert_rows_equal(rows(pairs_df, "later_id", "earlier_id"), expected.items())


def test_interval_join_finds_every_point_in_every_interval(spark):
    points = generate_skewed_events(6, 150)
    spans = [
        (k, n, ts, ts + (n % 4 - 1) * HOUR)
        for k, n, ts in generate_skewed_events(7, 60)
    ]
    pairs = [
        (key, span_id, point_id)
        for (key, span_id, start, end), (point_key, point_id, ts) in product(
            spans, points
        )
        if key == point_key and start <= ts <= end
    ]
    matches_per_span = Counter(pair[1] for pair in pairs)
    matches_per_point = Counter(pair[2] for pair in pairs)

    joined_df = intervals.interval_join(
        create_local_dataframe(
            spark, spans, "k string, id int, start timestamp, end timestamp"
        ),
        create_local_dataframe(spark, points, EVENT_SCHEMA),
        ["k"],
    )
    assert_rows_equal(
        rows(joined_df),
        [
            (*pair, matches_per_span[pair[1]], matches_per_point[pair[2]])
            for pair in pairs
        ],
    )


def test_chain_ids_match_connected_components(spark):
    events = generate_skewed_events(8, 120)
    edges = [
        {a[1], b[1]}
        for a, b in product(events, events)
        if a == b
        or (a[0] == b[0] and a[1] < 60 <= b[1] and a[2] <= b[2] <= a[2] + HOUR)
    ]
    events_df = create_local_dataframe(spark, events, EVENT_SCHEMA)
    chained_rows = rows(
        intervals.assign_chain_ids(events_df, ["k"], col("id") < 60, HOUR)
    )
    assert set(
        group_values_by_key(((row.k, row.chain), row.id) for row in chained_rows)
    ) == merge_overlapping_sets(edges)


def test_expand_range_handles_ranges_spanning_multiple_chunks(spark):
    last = 2 * intervals.RANGE_CHUNK + 5
    ranges_df = create_local_dataframe(
        spark, [(3, last), (9, 8)], "first bigint, last bigint"
    )
    expanded = rows(intervals.expand_range(ranges_df, "first", "last", "n"), "n")
    assert sorted(row.n for row in expanded) == list(range(3, last + 1))
