"""Test monthly measures against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from loantrail.functions.arithmetic import Rules
from loantrail.operators.contracts import filter_active_rows, compute_contract_limits
from loantrail.operators.monthly import compute_monthly_measures
from tests.support import make_loan, month, collect_sorted_rows, snapshots


def collect_monthly_measures(spark, rows, *measures, **options):
    result = compute_monthly_measures(
        filter_active_rows(snapshots(spark, *rows)), measures, **options
    )
    return [
        tuple(row[2:])
        for row in result.orderBy("customer_id", "snapshot_date").collect()
    ]


def test_contract_is_active_through_its_final_month(spark):
    snapshots_df = snapshots(
        spark,
        make_loan(contract=1),
        make_loan(contract=2, withdrawn=date(2024, 2, 1)),
        make_loan(contract=3, withdrawn=date(2024, 1, 31)),
        make_loan(contract=4, matures=date(2024, 1, 31), balance=500, dpd=40),
        make_loan(
            contract=5, drawdown_matures=date(2023, 2, 28), matures=date(2030, 1, 1)
        ),
        make_loan(contract=6, customer=None),
        make_loan(date(2024, 2, 28), contract=7),
    )
    assert collect_sorted_rows(filter_active_rows(snapshots_df), "instr_nbr") == [
        (1,),
        (2,),
    ]


def test_limit_falls_back_to_disbursed_amount_then_balance(spark):
    snapshots_df = snapshots(
        spark,
        *[make_loan(contract=1, limit=100, disbursed=70, balance=30)] * 2,
        *[make_loan(contract=2, limit=0, disbursed=50, balance=25)] * 2,
        make_loan(contract=3, disbursed=0, balance=8),
        make_loan(contract=4, balance=8),
        make_loan(contract=5),
    )
    columns = ["instr_nbr", "credit_limit", "limit_source", "utilisation"]
    assert collect_sorted_rows(compute_contract_limits(snapshots_df), *columns) == [
        (1, 100, "authorised", 0.6),
        (2, 100, "disbursed", 0.5),
        (3, 0, "disbursed", 8.0),
        (4, 8, "outstanding", 1.0),
        (5, None, "outstanding", None),
    ]


def test_row_with_one_null_dpd_counts_only_in_per_column_maxima(spark):
    rows = [
        make_loan(dpd=95),
        make_loan(contract=2, dpd=3, peak_dpd=12),
        make_loan(customer=2, dpd=95),
    ]
    assert collect_monthly_measures(
        spark, rows, "d32_d35", "d148", "d66", "d71_d74"
    ) == [
        (12, 95, 0, 1),
        (None, None, 0, 0),
    ]


def test_small_payment_on_zero_balance_is_flagged_despite_ratio_below_one(spark):
    assert collect_monthly_measures(
        spark, [make_loan(balance=0, payment="0.50")], "d119_d122", "d159"
    ) == [(1, 0.5)]


def test_exactly_eighty_percent_is_not_high_utilisation(spark):
    assert 0.56 / 0.70 > 0.8
    rows = [
        make_loan(0, 1, balance="0.56", limit="0.70"),
        make_loan(0, 2, balance="0.57", limit="0.71"),
    ]
    assert collect_monthly_measures(spark, rows, "d140_d143", "d144_d147") == [
        (0, 0),
        (1, 0),
    ]


def test_unsecured_loan_adds_only_to_ltv_numerator(spark):
    rows = [
        make_loan(contract=1, original=50, disbursed=50, ltv="0.5"),
        make_loan(contract=2, original=20, disbursed=20, ltv=0),
        make_loan(contract=3, original=30, disbursed=30),
    ]
    assert collect_monthly_measures(spark, rows, "ltv_ratio") == [
        (pytest.approx(100 / 120),)
    ]


def test_month_over_month_ratio_requires_previous_calendar_month(spark):
    rows = [
        make_loan(month_offset, average=amount)
        for month_offset, amount in [(-4, 10), (-2, 0), (-1, 7), (0, 14)]
    ]
    assert collect_monthly_measures(spark, rows, "d149") == [
        (None,),
        (None,),
        (7.0,),
        (2.0,),
    ]


def test_sum_of_max_decimal_amounts_is_exact(spark):
    rows = [make_loan(contract=n, average="9999999999999999.99") for n in range(30)]
    assert collect_monthly_measures(spark, rows, "d154", "d127") == [
        (Decimal("299999999999999999.70"), None)
    ]


def test_divisor_rule_can_be_overridden(spark):
    rules = Rules(divisor=lambda value: f"coalesce(nullif({value}, 0), 1)")
    assert collect_monthly_measures(
        spark, [make_loan(month(0), average=7)], "d149", rules=rules
    ) == [(7.0,)]


@pytest.mark.parametrize(
    "amounts, ltv", [([0.1, 0.2, -0.3], 1), ([0.1, 0.1, 0.1, -0.3], 0.3)]
)
def test_collateral_netting_to_zero_is_treated_as_zero_divisor(spark, amounts, ltv):
    rows = [
        make_loan(contract=n, original=amount, ltv=ltv)
        for n, amount in enumerate(amounts)
    ]
    assert collect_monthly_measures(
        spark, [*rows, make_loan(disbursed=300)], "ltv_ratio"
    ) == [(300.0,)]
