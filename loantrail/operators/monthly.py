"""Compute the 32 monthly measures for each customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loantrail.catalogue import MONTHLY_METRIC_NAMES
from loantrail.functions.arithmetic import (
    PUBLISHED_RULES,
    Rules,
    flag,
    greatest_or_null,
    cast_to_money,
    ratio,
    ratio_exceeds_percent,
    ratio_preserving_comparison,
)
from loantrail.functions.months import previous_month_value
from loantrail.functions.risk import is_bad_debt, overdue_bucket
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY, aggregate_customer_totals
from loantrail.operators.frames import add_columns
from loantrail.operators.skew import anti_join

# Flags for overdue bucket >= n (1 to 5) and overdue bucket = n (1 to 4), respectively.
OVERDUE_FLAGS = ("d43_d46", "d63", "d64", "d65", "d66")
BUCKET_FLAGS = ("d67_d70", "d71_d74", "d75_d78", "d79_d82")

# Maps each month-on-month ratio to its source measure.
MONTH_ON_MONTH = {"d149": "d154", "d150": "d123_d126"}
SINGLE_MONTH_NAMES = tuple(
    name for name in MONTHLY_METRIC_NAMES if name not in MONTH_ON_MONTH
)

# Treat near-zero sums as 0. Row values are rounded to 15 decimal places, so the rounding error
# left when they cancel out is far below the smallest row value.
_COLLATERAL = "if(abs(double(collateral)) < 1E-11, 0, double(collateral))"


def _base_formulas(rules: Rules) -> dict[str, str]:
    return {
        "d9": "loan_age",
        "d11": "remaining_term",
        "d12": "full_term",
        "d1_d4": cast_to_money("average_balance"),
        "d154": cast_to_money("average_balance"),
        "d155": "largest_balance",
        "d123_d126": cast_to_money("payment"),
        "d119_d122": flag("payment > balance"),
        "d159": ratio_preserving_comparison("payment", rules.divisor("balance")),
        "ltv_ratio": ratio("disbursed", rules.divisor(_COLLATERAL)),
        "d32_d35": "most_days",
        "d36_d39": "fewest_days",
        "d148": greatest_or_null("closing_days", "peak_days"),
        **{
            name: flag(f"bucket >= {n}")
            for n, name in enumerate(OVERDUE_FLAGS, start=1)
        },
        **{name: flag(f"bucket = {n}") for n, name in enumerate(BUCKET_FLAGS, start=1)},
        "d158": "bureau_class",
        "d87_d90": "own_class",
        "d91_d94": flag(is_bad_debt("bureau_class")),
        "d95_d98": flag(is_bad_debt("own_class")),
    }


def _limit_formulas(rules: Rules) -> dict[str, str]:
    limit = rules.divisor("credit_limit")
    return {
        "d127": ratio("balance", limit),
        "d156": ratio("payment", limit),
        "d140_d143": flag(ratio_exceeds_percent("balance", limit, percent=80)),
        "d144_d147": flag(ratio_exceeds_percent("balance", limit, percent=100)),
    }


def compute_monthly_measures(
    active_df: DataFrame,
    measures: Sequence[str] = MONTHLY_METRIC_NAMES,
    rules: Rules = PUBLISHED_RULES,
    copies: int = 1,
) -> DataFrame:
    """Compute the requested measures for each active customer-month in one scan, without joins.

    This takes one shuffle, or two if a measure needs credit limits or the previous month. With
    credit limits, the last shuffle is sized for each task to hold ``copies`` copies of its rows.
    """
    mom_measures = [name for name in measures if name in MONTH_ON_MONTH]
    base_measures = list(
        dict.fromkeys(MONTH_ON_MONTH.get(name, name) for name in measures)
    )
    with_limit = not _limit_formulas(rules).keys().isdisjoint(base_measures)
    # Salting determines the order of a customer's months, which affects floating-point sums.
    # Salting only hot keys is therefore safe only when the month-on-month window re-sorts the rows.
    totals_df = aggregate_customer_totals(
        active_df, with_limit, rules, copies, salt_all=not mom_measures
    )
    monthly_df = compute_single_month_measures(totals_df, base_measures, rules)
    return with_month_on_month(monthly_df, mom_measures, rules).selectExpr(
        *CUSTOMER_MONTH_KEY, *measures
    )


def compute_single_month_measures(
    totals_df: DataFrame,
    measures: Sequence[str] = SINGLE_MONTH_NAMES,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Compute the measures that depend only on a single customer-month's totals."""
    formulas = _base_formulas(rules) | _limit_formulas(rules)
    return add_columns(totals_df, bucket=overdue_bucket("most_days")).selectExpr(
        *CUSTOMER_MONTH_KEY, *(f"{formulas[name]} AS {name}" for name in measures)
    )


def upsert_monthly_measures(
    monthly_df: DataFrame,
    updates_df: DataFrame,
    stale_keys_df: DataFrame,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Replace stale monthly rows with the single-month measures in ``updates_df``.

    All month-on-month ratios are recomputed using only the resulting rows.
    """
    unchanged_df = anti_join(monthly_df, stale_keys_df).drop(*MONTH_ON_MONTH)
    return with_month_on_month(unchanged_df.unionByName(updates_df), rules=rules)


def with_month_on_month(
    monthly_df: DataFrame,
    measures: Sequence[str] = tuple(MONTH_ON_MONTH),
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Add month-on-month ratios, which are null if the previous calendar month is missing."""
    lag_exprs = {
        f"{name}_base": previous_month_value(MONTH_ON_MONTH[name]) for name in measures
    }
    ratio_exprs = {
        n: ratio_preserving_comparison(MONTH_ON_MONTH[n], rules.divisor(f"{n}_base"))
        for n in measures
    }
    return add_columns(add_columns(monthly_df, **lag_exprs), **ratio_exprs).drop(
        *lag_exprs
    )
