"""Report tests on datasets small enough to verify by hand or by brute-force pairwise comparison."""

from datetime import date
from itertools import combinations, product

import pytest

import loantrail
from tests.support import ROOT, make_correction, make_loan, month, collect_sorted_rows


def make_overdue_loan(month_offset, customer_id, dpd):
    return make_loan(month_offset, customer_id, customer_id, dpd=dpd, peak_dpd=dpd)


def test_gini_matches_pairwise_difference_formula(spark, book):
    balances = [1] * 70 + [5] * 40 + [9, 30, 400, 400, 400]
    rows = [
        make_loan(0, n, n, balance=balance)
        for n, balance in enumerate([*balances, 0, -50, None])
    ]
    actual = loantrail.exposure_concentration(spark, book(loan_snapshots=rows)).first()
    abs_diff_sum = sum(abs(a - b) for a, b in combinations(balances, 2))
    assert actual.gini == pytest.approx(abs_diff_sum / len(balances) / sum(balances))
    assert actual.top_percent_share == pytest.approx(800 / sum(balances))


def test_auc_matches_pairwise_concordance(spark, book):
    dpd_by_label = {1: [0, 5, 40, 40, 95], 0: [0, 0, 0, 5, 40, 60]}
    cases = list(
        enumerate((label, dpd) for label in dpd_by_label for dpd in dpd_by_label[label])
    )
    data_dir = book(
        loan_snapshots=[make_overdue_loan(0, n, dpd) for n, (_, dpd) in cases],
        credit_reviews=[
            {
                "review_id": n,
                "customer_id": n,
                "review_date": month(1),
                "defaulted": label,
            }
            for n, (label, _) in cases
        ],
    )
    actual = (
        loantrail.feature_discrimination(spark, data_dir)
        .filter("feature = 'd32'")
        .first()
    )
    pair_scores = [
        (bad > good) + (bad == good) / 2
        for bad, good in product(dpd_by_label[1], dpd_by_label[0])
    ]
    assert (actual.auc, actual.ks) == pytest.approx(
        (sum(pair_scores) / len(pair_scores), 3 / 6 - 1 / 5)
    )


def test_month_end_review_excludes_same_day_snapshot(spark, book):
    review_dates = [
        month(-9),
        date(2023, 6, 1),
        ROOT,
        date(2024, 3, 1),
        date(2030, 1, 1),
    ]
    data_dir = book(
        loan_snapshots=[make_loan(-9), make_loan(0)],
        credit_reviews=[
            {"review_id": n, "customer_id": 1, "review_date": day}
            for n, day in enumerate(review_dates)
        ],
    )
    actual = collect_sorted_rows(
        loantrail.point_in_time_features(spark, data_dir), "review_id", "snapshot_date"
    )
    assert actual == list(enumerate([None, month(-9), month(-9), ROOT, ROOT]))


def test_roll_rates_compound_with_default_as_absorbing_state(spark, book):
    previous_rows = [
        make_overdue_loan(-1, customer_id, 0) for customer_id in range(4)
    ] + [make_overdue_loan(-1, 4, 99)]
    current_rows = [
        make_overdue_loan(0, 0, 0),
        make_overdue_loan(0, 1, 0),
        make_overdue_loan(0, 2, 99),
        make_overdue_loan(0, 4, 0),
    ]
    probabilities_df = loantrail.default_term_structure(
        spark, book(loan_snapshots=previous_rows + current_rows), months=2
    )
    assert collect_sorted_rows(
        probabilities_df.filter("from_bucket <= 1").drop("segment")
    ) == [
        (0, 1, 0.25, 0.25),
        (0, 2, 0.375, 0.375),
        (1, 1, 0.0, 0.0),
        (1, 2, 0.0, 0.0),
    ]


def test_balance_movement_includes_months_without_snapshots(spark, book):
    data_dir = book(loan_snapshots=[make_loan(-3, balance=7), make_loan(0, balance=5)])
    assert collect_sorted_rows(loantrail.balance_movement(spark, data_dir)) == [
        (month(-2), 7, 0, 0, 0, 7, 0),
        (month(-1), 0, 0, 0, 0, 0, 0),
        (month(0), 0, 5, 0, 0, 0, 5),
    ]


def test_reconciliation_detects_one_cent_change_in_max_amount(spark, book):
    data_dir = book(
        loan_snapshots=[make_loan(average="9999999999999999.99")],
        loan_corrections=[
            make_correction(1, "U", make_loan(average="9999999999999999.98"))
        ],
    )
    changed_features = collect_sorted_rows(
        loantrail.feature_reconciliation(spark, data_dir), "feature"
    )
    assert changed_features == [("d154",), ("d1_d4",)]


def test_dropped_exposure_includes_unpaid_loans_past_maturity(spark, book):
    unpaid_fields = {"matures": month(-4), "balance": 100, "dpd": 120, "peak_dpd": 120}
    rows = [
        make_loan(0, 1, 1, **unpaid_fields),
        make_loan(0, 2, 2, **unpaid_fields),
        make_overdue_loan(0, 2, 95),
        make_loan(0, 3, 3),
    ]
    dropped_df = loantrail.dropped_exposure(spark, book(loan_snapshots=rows))
    assert collect_sorted_rows(dropped_df) == [(ROOT, 2, 200, 1, 1)]


def test_peer_ranks_skip_nulls_and_count_duplicate_borrowers(spark, book):
    rows = [
        make_loan(0, 1, average=5, dpd=0, peak_dpd=0),
        *[make_loan(0, 2, average=5, dpd=0, peak_dpd=0)] * 2,
        make_loan(0, 3, average=7, payment=1, dpd=9, peak_dpd=9),
        make_loan(0, 4),
        make_loan(0, 5, average=1),
        make_loan(0, None, average=2),
    ]
    borrowers = [
        {"customer_id": n, "segment_code": "SME"} for n in (1, 1, 2, 3, 4, None)
    ]
    ranks_df = loantrail.peer_percentile_ranks(
        spark, book(loan_snapshots=rows, borrowers=borrowers)
    )
    assert collect_sorted_rows(ranks_df) == [
        (1, ROOT, "SME", 0.0, None, 0.0),
        (2, ROOT, "SME", 1.0, None, 0.0),
        (3, ROOT, "SME", 2 / 3, 0.0, 1.0),
        (4, ROOT, "SME", None, None, None),
        (5, ROOT, "UNKNOWN", 0.0, None, None),
    ]
