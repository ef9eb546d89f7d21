"""Tests for trailing measures: hand-calculated cases and consistency across query plans."""

from itertools import groupby, product

import pytest

from loantrail import active_contracts
from loantrail.catalogue import HORIZONS
from loantrail.functions.arithmetic import Rules
from loantrail.functions.months import snapshot_date_in
from loantrail.operators.monthly import compute_monthly_measures
from loantrail.operators.trailing import (
    compute_rolling_measures,
    compute_trailing_measures,
)
from loantrail.periods import Span
from loantrail.sources.tables import create_small_dataframe
from tests.support import (
    ROOT,
    assert_tables_equal,
    make_loan,
    month,
    collect_sorted_rows,
    snapshots,
)


def collect_measures_at_root(spark, rows, length, *measures, **options):
    monthly_df = compute_monthly_measures(snapshots(spark, *rows))
    return collect_sorted_rows(
        compute_trailing_measures(
            monthly_df, [Span(ROOT, length)], measures, **options
        ),
        *measures,
    )


def test_averages_divide_by_full_horizon_when_months_are_missing(spark):
    rows = [make_loan(offset, average=60, payment=1) for offset in (-12, -11, 0, 1)]
    assert collect_measures_at_root(spark, rows, 12, "d1", "d5", "d123") == [
        (10.0, 60, 2 / 12)
    ]


def test_excludes_customer_without_snapshot_at_root_date(spark):
    assert (
        collect_measures_at_root(
            spark, [make_loan(-1, average=5), make_loan(1, average=5)], 3, "d1"
        )
        == []
    )


GROWING_LOAN_ROWS = [
    make_loan(offset, average=average, original=1, disbursed=ltv, ltv=1)
    for offset, average, ltv in [(-3, 10, 1), (-2, 10, 2), (-1, 9, 3), (0, 11, 3)]
]


def test_published_growth_is_scaled_by_holding_months_plus_two(spark):
    assert collect_measures_at_root(
        spark, GROWING_LOAN_ROWS, 3, "d19", "holding_months"
    ) == [((2 + 2) * 1.5 / 3, 2)]


def test_growth_factor_and_formula_are_configurable(spark):
    rules = Rules(
        growth=lambda current, previous: f"{current} - {previous}", growth_factor=False
    )
    assert collect_measures_at_root(
        spark, GROWING_LOAN_ROWS, 3, "d19", rules=rules
    ) == [(2 / 3,)]


def test_longest_gap_matches_reference_for_all_patterns_and_month_offsets(spark):
    patterns = list(product([1.0, 0.5, None, "absent"], repeat=3))
    histories = {n: pattern * 25 for n, pattern in enumerate(patterns)}
    histories[-1] = [
        value for pattern in product([1.0, 0.9], repeat=5) for value in pattern
    ]
    rows = [
        (customer_id, month(offset), ratio)
        for customer_id, history in histories.items()
        for offset, ratio in enumerate(history)
        if ratio != "absent"
    ]
    lengths = [1, 3, 12, 64]

    def compute_longest_gap(history, end, length):
        holding_flags = [
            i >= 0 and history[i] == 1.0 for i in range(end - length + 1, end + 1)
        ]
        return max(
            (
                len(list(run))
                for is_holding, run in groupby(holding_flags)
                if not is_holding
            ),
            default=0,
        )

    expected = sorted(
        (
            customer_id,
            month(offset),
            length,
            compute_longest_gap(history, offset, length),
        )
        for customer_id, history in histories.items()
        for offset, ratio in enumerate(history)
        if ratio != "absent"
        for length in lengths
    )
    schema = {"customer_id": "bigint", "snapshot_date": "date", "d149": "double"}
    monthly_df = create_small_dataframe(spark, rows, schema)
    assert (
        collect_sorted_rows(compute_rolling_measures(monthly_df, lengths, ["d103"]))
        == expected
    )


def test_trailing_and_rolling_measures_match_at_selected_root_dates(spark, odd_book):
    monthly_df = compute_monthly_measures(active_contracts(spark, odd_book))
    root_dates = [month(n) for n in (-22, -12, -6, -3, 2)]
    lengths = [1, *HORIZONS, 24]
    assert_tables_equal(
        compute_trailing_measures(
            monthly_df, [Span(*pair) for pair in product(root_dates, lengths)]
        ),
        compute_rolling_measures(monthly_df, lengths).filter(
            snapshot_date_in(root_dates)
        ),
    )


def test_overdue_counts_are_monotonic_and_sum_to_total(spark, odd_book):
    measures_df = compute_rolling_measures(
        compute_monthly_measures(active_contracts(spark, odd_book))
    )
    invariant_expr = """
        d59 <= d55 AND d55 <= d51 AND d51 <= d47 AND d47 <= d43 AND d43 <= period_window
        AND d67 + d71 + d75 + d79 + d59 = d43 AND d103 BETWEEN 0 AND period_window"""
    assert collect_sorted_rows(
        measures_df.selectExpr(f"{invariant_expr} AS holds").distinct()
    ) == [(True,)]


@pytest.mark.parametrize("length, measure", [(0, "d1"), (65, "d103")])
def test_rejects_invalid_window_lengths(spark, length, measure):
    with pytest.raises(ValueError, match="month"):
        collect_measures_at_root(spark, [make_loan()], length, measure)


def test_aggregate_measures_support_long_windows(spark):
    rows = [make_loan(-offset, average=2, payment=1) for offset in range(90)]
    assert collect_measures_at_root(spark, rows, 120, "d1", "d123") == [(1.5, 0.75)]


def test_large_amount_comparisons_keep_cent_precision(spark):
    smaller = "900000000000000.00"
    larger = "900000000000000.01"
    rows = [
        make_loan(-1, average=larger),
        make_loan(0, average=smaller, balance=smaller, payment=larger),
    ]
    assert collect_measures_at_root(spark, rows, 1, "d119", "holding_months") == [
        (1.0, 0)
    ]
