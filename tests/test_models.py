"""Test that models beat chance on a time-based holdout set without data leakage."""

import os
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import pytest

from tallygate.models import payment_anomalies, revenue_baseline, unpaid_risk
from tallygate.plans.ledger import Ledger
from tallygate.queries import learned
from tallygate.queries.common import LAST_QUARTER, read_ledger
from tallygate.session import create_local_dataframe
from tests import tangled
from tests.support import (
    parse_utc,
    run_duckdb_sql,
    raw_orders,
    raw_payments,
    rows,
    run_named_statement,
)

CLASSIFIERS = [learned.learned_match_scores, learned.learned_unpaid_risk]


@pytest.fixture(scope="module")
def larger_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(labelled_scores):
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    negatives = sorted(score for label, score in labelled_scores if label is False)
    positives = [score for label, score in labelled_scores if label]
    mean_rank = fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score in positives
    )
    return mean_rank / len(negatives)


def test_match_scores_meet_holdout_auc_threshold(spark, larger_shop):
    labels = dict(
        run_duckdb_sql(larger_shop, "SELECT review_id, is_match FROM match_reviews")
    )
    predictions = rows(learned.learned_match_scores(spark, larger_shop))
    assert (
        area_under_curve([(labels[row.review_id], row.score) for row in predictions])
        >= 0.85
    )


def test_unpaid_risk_meets_holdout_auc_threshold(spark, larger_shop):
    unpaid_ids = {
        order.order_id for order in run_named_statement(larger_shop, "unpaid_orders")
    }
    orders = run_named_statement(larger_shop, "paid_orders")
    holdout_ids = sorted(
        order.order_id for order in orders if order.order_ts >= LAST_QUARTER
    )
    predictions = rows(learned.learned_unpaid_risk(spark, larger_shop))

    assert sorted(row[:2] for row in predictions) == [
        (key, key in unpaid_ids) for key in holdout_ids
    ]
    assert area_under_curve([row[1:] for row in predictions]) >= 0.6


def test_account_anomalies_meet_holdout_auc_threshold(spark, shop_folder):
    holdout_sql = """
        SELECT payment_id, bool_or(is_anomaly) FROM payment_reviews
        GROUP BY payment_id HAVING min(reviewed_ts) >= '2024-10-01'"""
    paid_ids = run_duckdb_sql(
        shop_folder, "SELECT payment_id FROM account_payments WHERE status = 'PAID'"
    )
    predictions = rows(
        learned.learned_account_anomalies(spark, shop_folder), "payment_id", "score"
    )
    assert sorted(row[:1] for row in predictions) == sorted(paid_ids)
    labels = dict(run_duckdb_sql(shop_folder, holdout_sql))
    assert (
        area_under_curve([(labels.get(key), score) for key, score in predictions])
        >= 0.85
    )


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_scores_default_to_half_without_training_data(spark, tangled_folder, query):
    assert {
        row.score for row in rows(query(spark, tangled_folder, parse_utc("2000-01-01")))
    } == {0.5}


def test_holdout_labels_do_not_leak_into_match_scores(spark, tangled_folder, tmp_path):
    tables = tangled.generate_tables(seed=1)
    tables["match_reviews"] = [
        (*fields, not label if ts >= LAST_QUARTER else label, ts)
        for *fields, label, ts in tables["match_reviews"]
    ]
    before, after = (
        dict(rows(learned.learned_match_scores(spark, folder), "review_id", "score"))
        for folder in (tangled_folder, tangled.write_tables(tmp_path, tables))
    )
    assert len(set(before.values())) > 1
    assert after == pytest.approx(before, abs=1e-3)


def test_holdout_payments_do_not_leak_into_unpaid_risk(spark, tangled_folder, tmp_path):
    before = rows(learned.learned_unpaid_risk(spark, tangled_folder))
    tables = tangled.generate_tables(seed=1)
    holdout_ids = {row.order_id for row in before}
    tables["payments_raw"] = [
        (payment_id, "another" if order_id in holdout_ids else order_id, *rest)
        for payment_id, order_id, *rest in tables["payments_raw"]
    ]
    after = rows(
        learned.learned_unpaid_risk(spark, tangled.write_tables(tmp_path, tables))
    )
    assert all(row.is_unpaid for row in after) and not all(
        row.is_unpaid for row in before
    )
    scores = {row.order_id: row.score for row in before}
    assert len(set(scores.values())) > 1
    assert {row.order_id: row.score for row in after} == pytest.approx(scores, abs=1e-3)


def test_revenue_baseline_beats_the_training_mean(spark, shop_folder):
    revenue_by_day = {
        day: float(amount)
        for day, amount, _ in run_named_statement(shop_folder, "revenue_mart")
    }
    holdout_days = sorted(day for day in revenue_by_day if day >= LAST_QUARTER.date())
    train_mean = fmean(
        amount for day, amount in revenue_by_day.items() if day not in holdout_days
    )
    forecasts = rows(learned.learned_revenue_baseline(spark, shop_folder))

    assert sorted(row.day for row in forecasts) == holdout_days
    assert all(
        row.residual == pytest.approx(revenue_by_day[row.day] - row[2])
        for row in forecasts
    )
    naive_mae = fmean(abs(revenue_by_day[row.day] - train_mean) for row in forecasts)
    assert fmean(abs(row.residual) for row in forecasts) <= 0.85 * naive_mae


@pytest.mark.parametrize(
    ("amounts", "expected"), [([], 0), ([40], 40), ([40] * 30 + [900], 40)]
)
def test_forecast_handles_short_history_and_outliers(spark, amounts, expected):
    daily_totals = [
        (date(2024, 1, 2) + timedelta(n), Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    history_df = create_local_dataframe(
        spark, daily_totals, "day date, paid_amount decimal(28,2)"
    )
    horizon_df = create_local_dataframe(
        spark, [(date(2024, 3, day),) for day in range(2, 9)], "day date"
    )
    forecasts = [
        row.expected_amount
        for row in rows(revenue_baseline.forecast(history_df, horizon_df))
    ]
    assert forecasts == pytest.approx([expected] * 7, rel=0.1)


def test_hour_and_lag_anomalies_are_detected_independently(spark):
    hour_offsets = [(12, 12)] * 100 + [(3, 3), (-84, 12)]
    orders, payments = [], []
    for i, pair in enumerate(hour_offsets):
        order_ts, paid_ts = (
            parse_utc("2024-01-01") + timedelta(days=i, hours=hour) for hour in pair
        )
        orders.append((f"A{i}", "ann", order_ts, "PAID", "10", paid_ts))
        payments.append((f"B{i}", f"A{i}", paid_ts, "PAID", "10", paid_ts))

    ledger = Ledger.from_raw(raw_orders(spark, *orders), raw_payments(spark, *payments))
    ranked = rows(payment_anomalies.rank_payments(ledger))
    assert [row.payment_id for row in ranked if row.hour_surprise > 1] == ["B100"]
    assert [row.payment_id for row in ranked if row.lag_surprise > 1] == ["B101"]


def test_amount_anomalies_are_scored_per_customer(spark):
    rng = random.Random(0)
    sales = [
        (name, rng.randint(low, 2 * low))
        for name, low in [("ann", 10), ("bo", 900)] * 100
    ]
    sales.append(("ann", 1200))
    orders, payments = [], []
    for i, (customer, amount) in enumerate(sales):
        ts = parse_utc("2024-01-01T12:00") + timedelta(days=i)
        orders.append((f"A{i}", customer, ts, "PAID", str(amount), ts))
        payments.append((f"B{i}", f"A{i}", ts, "PAID", str(amount), ts))

    ledger = Ledger.from_raw(raw_orders(spark, *orders), raw_payments(spark, *payments))
    ranked = sorted(rows(payment_anomalies.rank_payments(ledger)))
    assert [row.position for row in ranked] == list(range(1, 202))
    assert ranked[0].payment_id == "B200"
    assert ranked[0].amount_surprise > 3 * ranked[1].amount_surprise


@pytest.mark.parametrize("query", [*CLASSIFIERS, learned.learned_payment_anomalies])
def test_empty_input_returns_no_scores(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []


def test_each_call_saves_a_new_model_version(spark, tangled_folder, tmp_path):
    learned.learned_unpaid_risk(
        spark, tangled_folder, parse_utc("2024-06-01"), str(tmp_path)
    )
    scored_df = learned.learned_unpaid_risk(spark, tangled_folder, output=str(tmp_path))
    scores = rows(scored_df, "order_id", "score")
    orders_df = read_ledger(spark, tangled_folder).orders
    old_model_scores, new_model_scores = (
        set(rows(unpaid_risk.score(orders_df, str(model_path)), "order_id", "score"))
        for model_path in sorted((tmp_path / "risk_model").iterdir())
    )
    assert new_model_scores.issuperset(scores) and not old_model_scores.issuperset(
        scores
    )
