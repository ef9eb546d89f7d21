"""Test models for holdout accuracy, temporal data leakage and edge case handling."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

import loantrail
from loantrail.models import logistic
from loantrail.models.logistic import ConvergenceWarning, LogisticModel
from loantrail.models.points import Band, merge_to_monotonic_bands
from loantrail.models.segments import BEHAVIOUR_FEATURES, assign_clusters
from loantrail.sources.tables import create_small_dataframe
from tests.odd_book import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    make_loan,
    month,
    query_duckdb,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(params=["odd_book", "medium_book"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(result) -> pd.DataFrame:
    return (result.toArrow() if hasattr(result, "toArrow") else result).to_pandas()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos = (labels == 1).sum()
    num_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def with_review_facts(data_dir, predictions) -> pd.DataFrame:
    features = to_pandas(
        run_reference_query(data_dir, "point_in_time_features")
    ).dropna(subset="snapshot_date")
    labels = to_pandas(
        query_duckdb(data_dir, "SELECT review_id, defaulted FROM credit_reviews")
    )
    predictions = to_pandas(predictions)
    assert sorted(predictions.review_id) == sorted(features.review_id)
    reviews = predictions.merge(features).merge(labels)
    is_labelled = reviews.defaulted.isin([0, 1])
    assert reviews.is_training.equals(
        is_labelled & (reviews.review_date < date(2023, 1, 1))
    )
    return reviews.assign(held_out=is_labelled & ~reviews.is_training)


def test_future_labels_do_not_leak_into_scorecard(spark, odd_book, book):
    tables = generate_edge_case_tables()
    for review in tables["credit_reviews"]:
        if review["review_date"] >= date(2023, 1, 1):
            review["defaulted"] = 1
    relabelled_df = loantrail.default_scorecard(spark, book(**tables))
    assert_tables_equal(relabelled_df, loantrail.default_scorecard(spark, odd_book))


@pytest.mark.parametrize(
    "job", [loantrail.default_scorecard, loantrail.points_scorecard]
)
def test_single_class_training_data_yields_null_probabilities(spark, book, job):
    review = {
        "review_id": 1,
        "customer_id": 1,
        "review_date": month(-19),
        "defaulted": 0,
    }
    predictions = job(
        spark, book(loan_snapshots=[make_loan(-20)], credit_reviews=[review])
    )
    assert collect_sorted_rows(predictions, "is_training", "default_probability") == [
        (True, None)
    ]


def test_bands_are_merged_until_large_enough_and_monotonic():
    bands = [
        Band(1, 100, 2),
        Band(2, 100, 9),
        Band(3, 100, 5),
        Band(4, 100, 30),
        Band(5, 3, 3),
    ]
    assert merge_to_monotonic_bands(bands, -1, 10) == [
        Band(1, 100, 2),
        Band(3, 200, 14),
        Band(5, 103, 33),
    ]
    assert merge_to_monotonic_bands(bands, 1, 10) == [Band(5, 403, 49)]


def test_cure_labels_use_next_calendar_month(spark, odd_book):
    transitions = collect_sorted_rows(
        run_reference_query(odd_book, "bucket_moves"),
        "customer_id",
        "snapshot_date",
        "to_bucket",
    )
    cure_labels = {
        (customer, snapshot_date): int(bucket == 0)
        for customer, snapshot_date, bucket in transitions
    }
    risk_status = run_reference_query(odd_book, "customer_standing")
    result = collect_sorted_rows(loantrail.cure_probability(spark, odd_book))
    assert [row[:4] for row in result] == [
        (
            customer,
            snapshot_date,
            snapshot_date < date(2023, 7, 1),
            cure_labels.get((customer, snapshot_date)),
        )
        for customer, snapshot_date, dpd in collect_sorted_rows(
            risk_status, "customer_id", "snapshot_date", "dpd"
        )
        if dpd > 0
    ]
    assert all(0 <= row[4] <= 1 for row in result)


def test_cure_probabilities_beat_base_rate_on_holdout(spark, medium_book):
    result = to_pandas(loantrail.cure_probability(spark, medium_book)).dropna()
    holdout = result[~result.is_training]
    base_rate = result[result.is_training].cured.mean()
    brier_score = ((holdout.cure_probability - holdout.cured) ** 2).mean()
    assert (
        len(holdout) > 500
        and brier_score < 0.9 * ((base_rate - holdout.cured) ** 2).mean()
    )


def test_forecast_beats_naive_baseline(spark, medium_book):
    result = to_pandas(loantrail.balance_forecast(spark, medium_book))
    assert np.isfinite(result.forecast).all()
    labelled_df = result.dropna()[["d154", "actual", "forecast"]].astype(float)
    forecast_error, baseline_error = (
        (labelled_df[n] - labelled_df.actual).abs().median()
        for n in ("forecast", "d154")
    )
    assert len(labelled_df) > 1000 and forecast_error < 0.5 * baseline_error


def test_forecast_actuals_match_next_month_balance(spark, odd_book):
    monthly_balances = run_reference_query(odd_book, "monthly_balance_payment")
    balance_by_key = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            monthly_balances, "customer_id", "snapshot_date", "d154"
        )
    }
    next_month = {month(n): month(n + 1) for n in range(-7, 9)}
    assert [
        row[:4]
        for row in collect_sorted_rows(loantrail.balance_forecast(spark, odd_book))
    ] == [
        (
            customer,
            snapshot_date,
            d154,
            balance_by_key.get((customer, next_month[snapshot_date])),
        )
        for (customer, snapshot_date), d154 in balance_by_key.items()
        if snapshot_date in next_month and d154 is not None
    ]


@pytest.mark.parametrize(
    "job", [loantrail.balance_forecast, loantrail.cure_probability]
)
def test_predictions_do_not_depend_on_later_months(spark, odd_book, book, job):
    historical_rows = [
        row
        for row in generate_edge_case_tables()["loan_snapshots"]
        if row["snapshot_date"] <= month(-3)
    ]
    historical_df = job(spark, book(loan_snapshots=historical_rows)).drop(
        "actual", "cured"
    )
    full_df = job(spark, odd_book).drop("actual", "cured")
    assert_tables_equal(
        historical_df, full_df.where(full_df.snapshot_date <= month(-3))
    )


def test_segments_do_not_depend_on_partitioning(spark, medium_book):
    expected = loantrail.behaviour_segments(spark, medium_book).toArrow()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_tables_equal(loantrail.behaviour_segments(spark, medium_book), expected)


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_rare_points_get_separate_clusters_up_to_k(spark, distinct_points):
    rows = [(0.0,) * 6] * 500 + [
        (float(n), *(0.0,) * 5) for n in range(distinct_points)
    ]
    customers_df = create_small_dataframe(
        spark, rows, dict.fromkeys(BEHAVIOUR_FEATURES, "double")
    )
    cluster_ids = set(collect_sorted_rows(assign_clusters(customers_df, 5), "group_no"))
    assert cluster_ids == {
        (cluster_id,) for cluster_id in range(min(distinct_points, 5))
    }


def test_individual_spike_is_flagged_but_segment_wide_spike_is_not(spark, book):
    def get_balance(customer, month_offset):
        has_spike = month_offset == 0 and (customer == 7 or customer >= 20)
        return (1000 + customer + month_offset) * (50 if has_spike else 1)

    rows = [
        make_loan(n, c, c, average=get_balance(c, n))
        for c in range(30)
        for n in range(-8, 1)
    ]
    data_dir = book(
        loan_snapshots=[
            *rows,
            make_loan(0, 99, 99, average=1010),
            make_loan(-1, 98, 98),
        ],
        borrowers=[{"customer_id": c, "segment_code": "SME"} for c in range(20, 30)],
    )
    ranked_df = to_pandas(loantrail.unusual_behaviour(spark, data_dir)).sort_values(
        "rank_no"
    )
    assert (
        list(ranked_df.rank_no) == list(range(1, 32))
        and ranked_df.score.is_monotonic_decreasing
    )
    assert ranked_df[ranked_df.is_unusual][
        ["customer_id", "feature"]
    ].values.tolist() == [[7, "d154"]]
    assert ranked_df.iloc[0].usual_value == pytest.approx(1002.5, abs=0.1)
    assert ranked_df.set_index("customer_id").score[99] < 0.01


def test_new_customer_is_scored_against_peer_baseline(spark, book):
    rows = [make_loan(n, c, c, average=1000 + c) for c in range(20) for n in (-1, 0)]
    data_dir = book(loan_snapshots=[*rows, make_loan(0, 99, 99, average=10**9)])
    flagged_df = loantrail.unusual_behaviour(spark, data_dir).where("is_unusual")
    assert collect_sorted_rows(flagged_df, "customer_id", "feature", "own_z") == [
        (99, "d154", None)
    ]


@pytest.mark.parametrize("payment", [5_000, 5_000_000])
def test_segment_wide_shift_is_not_flagged_at_any_scale(spark, book, payment):
    rows = [
        make_loan(n, c, c, payment=payment * (n < 0))
        for c in range(100)
        for n in range(-4, 1)
    ]
    ranked_df = loantrail.unusual_behaviour(spark, book(loan_snapshots=rows))
    assert set(collect_sorted_rows(ranked_df, "is_unusual", "score")) == {(False, 0.0)}


def test_forecast_is_accurate_when_average_and_closing_balances_differ_tenfold(
    spark, book
):
    rows = [
        make_loan(n, c, c, average=1000 + 7 * c - n, balance=100)
        for c in range(20)
        for n in range(-14, 1)
    ]
    labelled_df = loantrail.balance_forecast(spark, book(loan_snapshots=rows)).dropna()
    assert set(
        collect_sorted_rows(
            labelled_df.selectExpr("d154 - actual", "forecast - actual")
        )
    ) == {(1, 0.0)}


def test_fit_warns_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    training_df = spark.range(20, numPartitions=1).selectExpr(
        "id", "int(id % 5 + id > 12) AS label"
    )
    with pytest.warns(ConvergenceWarning, match="limit of 1 passes"):
        LogisticModel.fit(training_df, "label", ["id"], 0.01)


def test_stored_weights_are_not_reused_for_different_cutoff(spark, odd_book, store):
    loantrail.default_scorecard(spark, odd_book, store_dir=store.path)
    new_cutoff = date(2023, 6, 1)
    result = loantrail.default_scorecard(spark, odd_book, new_cutoff, store.path)
    assert_tables_equal(
        result, loantrail.default_scorecard(spark, odd_book, new_cutoff)
    )
