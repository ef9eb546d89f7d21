"""Compute individual measure families over the full history without persisting results.

Each job reads only the loan columns and performs only the shuffles that its measures require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loantrail.functions.arithmetic import PUBLISHED_RULES, Rules
from loantrail.operators.contracts import filter_active_rows, compute_contract_limits
from loantrail.operators.history import growth_by_lag
from loantrail.operators.monthly import (
    BUCKET_FLAGS,
    OVERDUE_FLAGS,
    compute_monthly_measures,
)
from loantrail.operators.span_measures import get_required_monthly_measures
from loantrail.operators.trailing import compute_rolling_measures
from loantrail.sources.tables import read_snapshots

GROWTH_LAGS = (1, 3, 6)
_GROWTH_SOURCE_MEASURES = {
    "balance_growth": "d154",
    "payment_growth": "d123_d126",
    "utilisation_growth": "d127",
    "ltv_growth": "ltv_ratio",
}


def active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contracts active in each snapshot month, the base input for every feature."""
    return filter_active_rows(read_snapshots(spark, data_dir))


def contract_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract-month's authorised limit, falling back to disbursement, then balance."""
    return compute_contract_limits(active_contracts(spark, data_dir))


def monthly_tenor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum loan age, remaining term and full term per customer-month."""
    return _build_monthly_measures(spark, data_dir, ["d9", "d11", "d12"])


def monthly_balance_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances, payments and their ratios per customer-month."""
    return _build_monthly_measures(
        spark, data_dir, ["d1_d4", "d119_d122", "d123_d126", "d154", "d155", "d159"]
    )


def monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max and min days past due, overdue flags and buckets per customer-month."""
    return _build_monthly_measures(
        spark, data_dir, ["d32_d35", "d36_d39", *OVERDUE_FLAGS, *BUCKET_FLAGS, "d148"]
    )


def monthly_credit_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst lender and bureau debt classes and bad-debt flags per customer-month."""
    return _build_monthly_measures(
        spark, data_dir, ["d87_d90", "d91_d94", "d95_d98", "d158"]
    )


def monthly_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan-to-value (disbursed amount / implied collateral) per customer-month."""
    return _build_monthly_measures(spark, data_dir, ["ltv_ratio"])


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation, payment-to-limit ratio and high-utilisation flags per customer-month."""
    return _build_monthly_measures(
        spark, data_dir, ["d127", "d140_d143", "d144_d147", "d156"]
    )


def prev_month_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer-month's average balance and payment with the prior calendar month."""
    return _build_monthly_measures(
        spark, data_dir, ["d154", "d123_d126", "d149", "d150"]
    )


def trailing_balance_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and peak balance and payment behaviour per customer-month and horizon."""
    return _build_trailing_measures(
        spark, data_dir, ["d1", "d5", "d107", "d119", "d123"]
    )


def trailing_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilisation and payment-to-limit measures per customer-month and horizon."""
    return _build_trailing_measures(
        spark, data_dir, ["d23", "d27", "d31", "d128", "d132", "d136", "d140", "d144"]
    )


def trailing_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max/min days past due and overdue months by severity per customer-month and horizon."""
    count_measures = ["d43", "d47", "d51", "d55", "d59", "d67", "d71", "d75", "d79"]
    return _build_trailing_measures(spark, data_dir, ["d35", "d39", *count_measures])


def trailing_credit_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst debt classes and months in bad debt per customer-month and horizon."""
    return _build_trailing_measures(spark, data_dir, ["d83", "d87", "d91", "d95"])


def trailing_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max, min and average loan-to-value per customer-month and horizon."""
    return _build_trailing_measures(spark, data_dir, ["d160", "d161", "d162"])


def growth_gap_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average LTV growth per customer-month and horizon with ``growth_factor`` disabled."""
    return _build_trailing_measures(
        spark, data_dir, ["d19", "d103", "holding_months"], Rules(growth_factor=False)
    )


def lagged_growth(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = GROWTH_LAGS
) -> DataFrame:
    """Compute balance, payment, utilisation and loan-to-value growth at each lag.

    Returns one row per customer-month and lag. ``has_earlier`` indicates whether the customer was
    active exactly that many months earlier; if not, growth is null.
    """
    return growth_by_lag(
        _build_monthly_measures(
            spark, data_dir, list(_GROWTH_SOURCE_MEASURES.values())
        ),
        _GROWTH_SOURCE_MEASURES,
        lags,
    )


def _build_monthly_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    return compute_monthly_measures(active_contracts(spark, data_dir), measures)


def _build_trailing_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    monthly_df = _build_monthly_measures(
        spark, data_dir, get_required_monthly_measures(measures)
    )
    return compute_rolling_measures(monthly_df, measures=measures, rules=rules)
