"""Tests for open-item matching, checked against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, product

import pytest

from tallygate.functions.times import HOUR, SECOND
from tallygate.operators.components import connected_components
from tallygate.operators.pair_sums import find_unique_sum_pairs
from tallygate.operators.similarity import find_pairs_within_one_edit
from tallygate.plans import item_sets, settlements
from tallygate.plans.matching import OpenItems
from tallygate.queries import matching
from tallygate.session import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    parse_utc,
    group_values_by_key,
    merge_overlapping_sets,
    rows,
    started,
    run_named_statement,
)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    queries = [
        matching.match_orphans_one_to_one,
        matching.open_item_cases,
        matching.match_many_to_many,
    ]
    with started(queries, spark, folder) as get_result:
        yield get_result


def find_match_candidates(folder):
    """Pair unpaid orders with equal-amount orphan payments in the next hour, smallest gap first."""
    pairs = product(
        run_named_statement(folder, "orphan_payments"),
        run_named_statement(folder, "unpaid_orders"),
    )
    return sorted(
        (
            payment.paid_ts - order.order_ts,
            payment.payment_id,
            order.order_id,
            order.amount,
        )
        for payment, order in pairs
        if payment.amount == order.amount
        and order.order_ts <= payment.paid_ts <= order.order_ts + HOUR
    )


def test_one_to_one_matches_equal_greedy_reference(result_of, folder):
    expected = []
    matched_payments = set()
    matched_orders = set()
    for gap, payment_id, order_id, amount in find_match_candidates(folder):
        if payment_id not in matched_payments and order_id not in matched_orders:
            matched_payments.add(payment_id)
            matched_orders.add(order_id)
            expected.append((payment_id, order_id, amount, gap // SECOND))
    assert_rows_equal(result_of(matching.match_orphans_one_to_one).rows, expected)


def test_open_item_cases_are_connected_components(result_of, folder):
    items = {
        f"payment:{row.payment_id}": row
        for row in run_named_statement(folder, "orphan_payments")
    }
    items |= {
        f"order:{row.order_id}": row
        for row in run_named_statement(folder, "unpaid_orders")
    }
    time_links = [
        {f"payment:{pair[1]}", f"order:{pair[2]}"}
        for pair in find_match_candidates(folder)
    ]
    id_links = group_values_by_key(
        (row.order_id.strip(" ").upper() or label, label)
        for label, row in items.items()
    )

    def compute_balance(case):
        return sum(
            items[label].amount * (-1 if label.startswith("order") else 1)
            for label in case
        )

    expected = [
        (*label.split(":", 1), min(case), len(case), compute_balance(case))
        for case in merge_overlapping_sets(id_links + time_links)
        for label in case
    ]
    assert_rows_equal(result_of(matching.open_item_cases).rows, expected)


def test_connected_components_handles_long_chains_and_large_groups(spark):
    rng = random.Random(0)
    chain = [(f"c{n}", f"link{n + step}") for n in range(200) for step in (0, 1)]
    large_group = [(f"s{n}", "crowd") for n in range(300)]
    random_edges = [
        (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(330)
    ]
    memberships = chain + large_group + random_edges + random_edges[:9]

    components_df = connected_components(
        create_local_dataframe(spark, memberships, "item string, group string")
    )
    expected = merge_overlapping_sets(
        group_values_by_key((group, item) for item, group in memberships)
    )
    assert (
        set(group_values_by_key(rows(components_df, "component", "item"))) == expected
    )
    assert components_df.count() == sum(map(len, expected))


def test_finds_all_pairs_within_edit_distance_one(spark):
    alphabet = "aé\U0001f600"
    words = [
        "".join(word) for size in range(1, 5) for word in product(alphabet, repeat=size)
    ]

    def generate_edits(word):
        for index, inserted, delete_count in product(
            range(len(word) + 1), ["", *alphabet], (0, 1)
        ):
            yield word[:index] + inserted + word[index + delete_count :]

    left_df = create_local_dataframe(spark, [(word,) for word in words * 2], "a string")
    pairs_df = find_pairs_within_one_edit(left_df, "a", left_df.toDF("b"), "b")
    expected = {
        (a, b, int(a != b)) for a in words for b in generate_edits(a) if b in words
    }
    assert_rows_equal(rows(pairs_df), expected)


def settle(spark, orders, payments):
    """Run many-to-many matching and return the rule and item IDs of each settlement.

    Inputs are (id, party, minute, amount) tuples, where party is the customer ID of an order
    or the order reference of a payment.
    """

    def make_item(item_type, item_id, order_id, customer_id, minute, amount):
        ts = parse_utc("2024-05-06") + timedelta(minutes=minute)
        return (item_type, item_id, order_id, ts, Decimal(amount), customer_id)

    items = [make_item("order", key, key, party, *rest) for key, party, *rest in orders]
    items += [
        make_item("payment", key, party, None, *rest) for key, party, *rest in payments
    ]
    schema = """
        item_type string, item_id string, order_id string, ts timestamp, amount decimal(18,2),
        customer_id string"""
    settlement_rows = rows(
        settlements.many_to_many(
            OpenItems(create_local_dataframe(spark, items, schema))
        )
    )
    groups = group_values_by_key((row.settlement_id, row) for row in settlement_rows)
    return sorted(
        (min(group).rule, *sorted(row.item_id for row in group)) for group in groups
    )


def test_settlements_use_only_items_unmatched_by_simpler_rules(spark):
    orders = [
        ("A1", "ann", 0, 30),
        ("A2", "ann", 2, 45),
        ("A3", "bo", 1, 99),
        ("A4", "bo", 300, 11),
        ("A5", "bo", 302, 13),
        ("A9", "cy", 301, 500),
        ("A6", "di", 600, 17),
        ("A7", "ed", 601, 19),
        ("A8", "ann", 1430, 64),
    ]
    payments = [
        ("B1", "INV-1", 5, 50),
        ("B2", " inv-1", 200, 25),
        ("B3", "X", 3, 99),
        ("B4", "Y", 310, 20),
        ("B5", "Z", 311, 4),
        ("B6", "W", 700, 36),
        ("B7", "V", 1435, 32),
        ("B8", "V", 9000, 32),
    ]
    assert settle(spark, orders, payments) == [
        ("customer_day", "A1", "A2", "B1", "B2"),
        ("instalments", "A8", "B7", "B8"),
        ("sole_explanation", "A4", "A5", "B4", "B5"),
    ]


def test_finds_settlements_without_shared_reference_among_unrelated_items(spark):
    rng = random.Random(0)

    def generate_noise(prefix, cents):
        amounts = {
            f"{prefix}{n}": f"{rng.randrange(5000)}.{cents}" for n in range(3000)
        }
        return [
            (key, key, rng.uniform(0, 60), amount) for key, amount in amounts.items()
        ]

    orders = [
        ("A1", "ann", 3, "11.03"),
        ("A2", "ann", 9, "13.04"),
        ("A3", "ann", 200, "1.99"),
    ]
    orders += [
        ("A4", "bo", 5, "70.31"),
        ("A5", "cy", 1, "20.40"),
        ("A6", "cy", 30, "30.45"),
    ]
    payments = [
        ("B1", "V", 40, "24.07"),
        ("B2", "W", 6, "50.11"),
        ("B3", "X", 59, "20.20"),
    ]
    payments += [("B4", "Y", 31, "10.60"), ("B5", "Z", 80, "40.25")]
    assert settle(
        spark, orders + generate_noise("O", "01"), payments + generate_noise("P", "00")
    ) == [
        ("sole_explanation", "A1", "A2", "B1"),
        ("sole_explanation", "A4", "B2", "B3"),
        ("sole_explanation", "A5", "A6", "B4", "B5"),
    ]


@pytest.mark.parametrize("block_size", [3, 4096])
def test_unique_sum_pairs_match_brute_force(spark, block_size):
    rng = random.Random(1)
    addends = [(rng.randrange(2), rng.randrange(1, 150)) for _ in range(70)]
    pairs_by_sum = defaultdict(list)
    for (bucket, low), (other_bucket, high) in combinations(sorted(addends), 2):
        pairs_by_sum[bucket, low + high] += [(low, high)] * (bucket == other_bucket)

    addend_counts = [(*addend, count) for addend, count in Counter(addends).items()]
    pairs_df = find_unique_sum_pairs(
        create_local_dataframe(
            spark, addend_counts, "bucket long, value long, count long"
        ),
        create_local_dataframe(
            spark, list(product(range(3), range(300))), "bucket long, total long"
        ),
        block_size,
    )
    assert_rows_equal(
        rows(pairs_df),
        [(*key, *pairs[0]) for key, pairs in pairs_by_sum.items() if len(pairs) == 1],
    )


def test_disjoint_sets_are_selected_greedily(spark):
    rng = random.Random(2)
    candidates = [
        (sorted(rng.sample("abcdefghijklmnop", rng.randint(2, 3))), n)
        for n in range(25)
    ]
    expected = []
    for items, _ in sorted(
        candidates, key=lambda candidate: (len(candidate[0]), candidate[1])
    ):
        expected += [frozenset(items)] * all(
            selected.isdisjoint(items) for selected in expected
        )
    selected_df = item_sets.select_disjoint_sets(
        create_local_dataframe(spark, candidates, "items array<string>, delay long")
    )
    assert set(group_values_by_key(rows(selected_df, "set_id", "label"))) == set(
        expected
    )


def test_settlements_balance_and_use_each_item_once(result_of, folder, shop_folder):
    settlement_rows = result_of(matching.match_many_to_many).rows
    assert settlement_rows or folder != shop_folder
    assert_balanced(settlement_rows)


def test_account_payments_settle_multiple_orders_of_same_customer(spark, shop_folder):
    settlement_rows = rows(matching.settle_account_payments(spark, shop_folder))
    assert_balanced(settlement_rows)
    assert {(1, 2), (2, 1), (2, 2)} <= {
        (row.order_count, row.payment_count) for row in settlement_rows
    }
    for members in group_values_by_key(
        (row.settlement_id, row) for row in settlement_rows
    ):
        assert len({row.customer_id for row in members}) == 1
        item_types = [
            item_type
            for _, item_type in sorted((row.event_ts, row.item_type) for row in members)
        ]
        assert item_types == sorted(item_types)


def assert_balanced(settlement_rows):
    assert len({(row.item_type, row.item_id) for row in settlement_rows}) == len(
        settlement_rows
    )
    for members in group_values_by_key(
        (row.settlement_id, row) for row in settlement_rows
    ):
        due = [row.amount for row in members if row.item_type == "order"]
        received = [row.amount for row in members if row.item_type == "payment"]
        assert {row[-3:] for row in members} == {(sum(due), len(due), len(received))}
        assert sum(due) == sum(received) > 0
