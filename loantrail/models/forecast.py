"""Forecast each customer's average balance for the next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loantrail.functions.months import (
    date_literal,
    next_month_value,
    previous_month_value,
)
from loantrail.functions.risk import overdue_bucket
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY, aggregate_customer_totals
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.ranking import compute_percentiles
from loantrail.periods import validate_root
from loantrail.plans.families import active_contracts
from loantrail.sources.scratch import checkpoint

FIRST_FORECAST_MONTH = date(2023, 7, 31)

# Shrinkage weight of the pooled median, as an equivalent number of cohort samples.
POOLED_WEIGHT = 5

_COHORT_KEY = ["bucket", "closing_trend", "average_trend"]
_POOL_KEY = ["basis", "trend"]
_FORECAST_EXPR = "level + multiple * step"


def balance_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast next month's average balance for each customer-month from ``first_month`` onwards.

    The forecast is a basis (the average or closing balance) plus a multiple of a step. The step
    is the basis's last change if negative, otherwise the basis itself. The basis and multiple are
    fitted per cohort (overdue bucket and both balance trends) on months before ``first_month``.
    The multiple is a median, for robustness to new loans and early repayments, and is shrunk
    towards the pooled median for small cohorts. The basis with the lower median absolute error
    is selected. Unseen cohorts fall back to the current average balance.
    """
    cutoff = date_literal(validate_root(first_month))
    balances_df = add_columns(
        aggregate_customer_totals(active_contracts(spark, data_dir), with_limit=False),
        average=_build_basis_expr("average_balance"),
        closing=_build_basis_expr("coalesce(balance, average_balance)"),
        actual=next_month_value("average_balance"),
    )
    monthly_df = checkpoint(
        balances_df.filter("average_balance IS NOT NULL").selectExpr(
            *CUSTOMER_MONTH_KEY,
            "average_balance AS d154",
            "actual",
            f"{overdue_bucket('closing_days')} AS bucket",
            "closing.trend AS closing_trend",
            "average.trend AS average_trend",
            "array(average, closing) AS bases",
        )
    )
    params_df = _fit_forecast_params(
        monthly_df.filter(f"snapshot_date < {cutoff} AND actual IS NOT NULL")
    )
    return (
        monthly_df.filter(f"snapshot_date >= {cutoff}")
        .join(broadcast(params_df), _COHORT_KEY, "left")
        .fillna(0, ["basis", "multiple"])
        .selectExpr("*", "bases[basis].level AS level", "bases[basis].step AS step")
        .selectExpr(
            *CUSTOMER_MONTH_KEY, "d154", "actual", f"{_FORECAST_EXPR} AS forecast"
        )
    )


def _build_basis_expr(amount: str) -> str:
    change = f"double({amount} - {previous_month_value(amount)})"
    return f"""struct(
        double({amount}) AS level,
        if({change} < 0, {change}, double({amount})) AS step,
        coalesce(string(signum({change})), 'unknown') AS trend)"""


def _fit_forecast_params(train_df: DataFrame) -> DataFrame:
    """Fit ``basis`` and ``multiple`` per cohort. Returns at most 96 rows (6 buckets x 4 x 4 trends)."""
    samples_df = train_df.selectExpr(
        *_COHORT_KEY, "actual", "posexplode(bases) AS (basis, start)"
    )
    samples_df = samples_df.select(*_COHORT_KEY, "actual", "basis", "start.*")
    observed_multiple = "(actual - level) / nullif(step, 0)"
    group_keys = [*_COHORT_KEY, *_POOL_KEY]
    cohort_medians_df = compute_percentiles(
        samples_df, group_keys, observed_multiple, own=0.5
    )
    pooled_medians_df = compute_percentiles(
        samples_df, _POOL_KEY, observed_multiple, pooled=0.5
    ).drop("n")
    shrinkage_expr = (
        f"own + (pooled - own) * {POOLED_WEIGHT} / (n + {POOLED_WEIGHT}) AS multiple"
    )
    multiples_df = checkpoint(
        cohort_medians_df.join(pooled_medians_df, _POOL_KEY).selectExpr(
            *group_keys, shrinkage_expr
        )
    )

    candidates_df = samples_df.join(broadcast(multiples_df), group_keys, "left").fillna(
        0, ["multiple"]
    )
    errors_df = compute_percentiles(
        candidates_df,
        [*group_keys, "multiple"],
        f"abs({_FORECAST_EXPR} - actual)",
        error=0.5,
    )
    best_df = aggregate(
        errors_df, _COHORT_KEY, best="min(struct(error, basis, multiple))"
    )
    return best_df.select(*_COHORT_KEY, "best.basis", "best.multiple")
