"""Tests for risk and monitoring reports on a shared dataset with hand-calculated results."""

from datetime import date
from math import log

import pytest

import loantrail
from tests.support import make_loan, month, collect_sorted_rows, write_tables

# Customer ID -> month offset -> (days past due, credit bureau class, balance).
HISTORIES = {
    1: {
        0: (0, 1, 100),
        1: (20, 1, 100),
        2: (95, 3, 100),
        3: (0, 1, 100),
        4: (5, 1, 100),
    },
    2: {0: (0, 1, 300), 12: (40, 2, 200)},
    3: {0: (35, 3, 100), 12: (0, 9, 50)},
}


@pytest.fixture(scope="module")
def worked_book(tmp_path_factory):
    rows = [
        make_loan(
            offset,
            customer_id,
            customer_id,
            paid_out=date(2024, 2, 3),
            dpd=dpd,
            peak_dpd=dpd,
            bureau_class=bureau_class,
        )
        | {"instr_oustanding_lcy_amt": balance, "instr_avg_oustanding_lcy_amt": balance}
        for customer_id, history in HISTORIES.items()
        for offset, (dpd, bureau_class, balance) in history.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked_book"),
        loan_snapshots=rows,
        borrowers=[
            {"customer_id": 1, "segment_code": " sme", "region_code": "R01"},
            {"customer_id": 2, "segment_code": "SME", "region_code": "R02"},
        ],
        credit_reviews=[
            {
                "review_id": customer_id,
                "customer_id": customer_id,
                "review_date": month(1),
                "defaulted": int(customer_id == 3),
            }
            for customer_id in HISTORIES
        ],
    )


def test_vintage_curve_counts_bad_contracts_cumulatively(spark, worked_book):
    curve_df = loantrail.vintage_curves(spark, worked_book)
    counts_by_age = {0: (3, 0), 1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (1, 1), 12: (2, 1)}
    assert collect_sorted_rows(curve_df) == [
        (month(0), age, 3, n, n_bad, n_bad / 3)
        for age, (n, n_bad) in counts_by_age.items()
    ]


def test_survival_halves_when_one_of_two_defaults(spark, worked_book):
    curve = collect_sorted_rows(loantrail.default_survival_curve(spark, worked_book))
    expected = [("SME", 0, 2, 0, 1.0), ("SME", 1, 2, 0, 1.0), ("SME", 2, 2, 1, 0.5)]
    expected += [("SME", n, 1, 0, 0.5) for n in range(3, 13)]
    assert curve == expected + [("UNKNOWN", n, 1, 0, 1.0) for n in range(13)]


def test_delinquency_episodes_are_classified_by_outcome(spark, worked_book):
    assert collect_sorted_rows(loantrail.delinquency_episodes(spark, worked_book)) == [
        (1, month(1), month(2), 2, 95, "cured"),
        (1, month(4), month(4), 1, 5, "left"),
        (2, month(12), month(12), 1, 40, "open"),
        (3, month(0), month(0), 1, 35, "left"),
    ]


def test_flag_onsets_require_previous_month_snapshot(spark, worked_book):
    assert collect_sorted_rows(loantrail.flag_onsets(spark, worked_book)) == [
        *((1, month(1), flag, None) for flag in ("d43_d46", "d63")),
        *((1, month(2), flag, None) for flag in ("d64", "d65", "d66", "d91_d94")),
        (1, month(4), "d43_d46", month(2)),
    ]


def test_credit_class_migration_includes_exited_and_unrated_customers(
    spark, worked_book
):
    assert collect_sorted_rows(
        loantrail.credit_class_migration(spark, worked_book)
    ) == [
        (month(0), 1, -1, 1, 0.5),
        (month(0), 1, 2, 1, 0.5),
        (month(0), 3, 0, 1, 1.0),
    ]


def test_default_rate_includes_cured_defaults(spark, worked_book):
    rates_df = loantrail.observed_default_rates(spark, worked_book)
    assert collect_sorted_rows(rates_df) == [
        (month(0), 0, 2, 1, 0.5),
        (month(0), 3, 1, 0, 0.0),
    ]


def test_rollup_subtotals_match_detail_rows(spark, worked_book):
    rollup = collect_sorted_rows(loantrail.portfolio_rollup(spark, worked_book))
    r01_metrics = (1, 0, 100, 0, 0.0)
    r02_metrics = (1, 0, 300, 0, 0.0)
    unknown_metrics = (1, 1, 100, 100, 1.0)
    assert {row[1:3]: row[3:] for row in rollup if row[0] == month(0)} == {
        **dict.fromkeys([("SME", "R01"), ("all", "R01")], r01_metrics),
        **dict.fromkeys([("SME", "R02"), ("all", "R02")], r02_metrics),
        **dict.fromkeys(
            [("UNKNOWN", "UNKNOWN"), ("UNKNOWN", "all"), ("all", "UNKNOWN")],
            unknown_metrics,
        ),
        ("SME", "all"): (2, 0, 400, 0, 0.0),
        ("all", "all"): (3, 1, 500, 100, 0.2),
    }


def test_peer_ranks_are_equal_for_ties_and_null_for_missing_values(spark, worked_book):
    ranks = collect_sorted_rows(loantrail.peer_percentile_ranks(spark, worked_book))
    assert [row[2:] for row in ranks if row[1] == month(0)] == [
        ("SME", 0.0, None, 0.0),
        ("SME", 1.0, None, 0.0),
        ("UNKNOWN", 0.0, None, 0.0),
    ]


def test_psi_compares_band_shares_with_baseline_month(spark, worked_book):
    drift_df = loantrail.feature_stability(spark, worked_book, month(0)).filter(
        "feature = 'd32'"
    )
    psi_by_month = dict(collect_sorted_rows(drift_df, "snapshot_date", "psi"))
    # Baseline max days past due are 0, 0 and 35; the only customer in the next month has 20.
    band_shares = [(2 / 3, 0.0001), (1 / 3, 1)]
    assert psi_by_month[month(1)] == pytest.approx(
        sum((q - p) * log(q / p) for p, q in band_shares)
    )


def test_bands_include_weight_of_evidence_and_information_value(spark, worked_book):
    bands = collect_sorted_rows(
        loantrail.default_rate_by_band(spark, worked_book).filter("feature = 'd32'")
    )
    information_value = pytest.approx(
        (1.25 - 0.5) * log(2.5) + (0.25 - 1.5) * log(1 / 6)
    )
    assert bands == [
        ("d32", 0, 2, 0, 0.0, pytest.approx(log(2.5)), information_value),
        ("d32", 1, 1, 1, 1.0, pytest.approx(log(1 / 6)), information_value),
    ]


def test_changed_terms_and_gaps_start_new_versions(spark, book):
    terms_by_month = {0: (5, 30), 1: (5, 30), 2: (5, 36), 4: (5, 36), 5: (None, 36)}
    rows = [
        make_loan(offset, limit=limit, matures=month(maturity))
        for offset, (limit, maturity) in terms_by_month.items()
    ]
    versions = collect_sorted_rows(
        loantrail.contract_terms_history(spark, book(loan_snapshots=rows))
    )
    assert [row[2:] for row in versions] == [
        (1, month(0), month(1), 5, month(30), False),
        (2, month(2), month(2), 5, month(36), True),
        (3, month(4), month(4), 5, month(36), False),
        (4, month(5), month(5), None, month(36), False),
    ]
