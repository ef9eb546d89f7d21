"""Predict which overdue customers will cure (return to current status) next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.functions.arithmetic import flag, nonzero, ratio
from loantrail.functions.months import (
    date_literal,
    trailing_months_window,
    next_month_value,
    previous_month_value,
)
from loantrail.functions.risk import OVERDUE_THRESHOLDS, is_bad_debt
from loantrail.models.logistic import LogisticModel
from loantrail.operators.contracts import (
    CUSTOMER_MONTH_KEY,
    aggregate_customer_totals,
    latest_month,
)
from loantrail.operators.frames import add_columns
from loantrail.plans.families import active_contracts
from loantrail.sources.scratch import checkpoint

TRAINING_CUTOFF = date(2023, 7, 1)
REG_PARAM = 0.005

# Features use only data available at month end and are never null.
_FEATURE_EXPRS = {
    "log_days": "log1p(greatest(dpd, 0))",
    **{f"over_{days}": flag(f"dpd > {days}") for days in OVERDUE_THRESHOLDS[1:]},
    "settled_by_month_end": flag("closing_days <= 0"),
    "log_closing_days": "log1p(greatest(closing_days, 0))",
    "log_days_before": f"log1p(greatest({previous_month_value('dpd')}, 0))",
    "recent_overdue_months": f"sum({flag('dpd > 0')}) OVER ({trailing_months_window(6)})",
    "paid": flag("payment > 0"),
    "share_paid": f"least(1, greatest({ratio('payment', nonzero('balance'))}, 0))",
    "bad_by_bureau": flag(is_bad_debt("bureau_class")),
    "matures": flag("remaining_term <= 0"),
}


def cure_probability(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each overdue customer-month's probability of being active and current a month later.

    Uses a logistic regression on delinquency severity and history, trained on earlier months.
    """
    active_df = active_contracts(spark, data_dir)
    monthly_df = add_columns(
        aggregate_customer_totals(active_df, with_limit=False),
        dpd="coalesce(most_days, 0)",
    )
    features_df = add_columns(
        monthly_df, **_FEATURE_EXPRS, next_dpd=next_month_value("dpd")
    ).filter("dpd > 0")
    is_labelled = "snapshot_date < last_month"
    overdue_df = checkpoint(
        features_df.withColumn("last_month", latest_month(active_df)).selectExpr(
            *CUSTOMER_MONTH_KEY,
            f"{is_labelled} AND snapshot_date < {date_literal(trained_before)} AS is_training",
            f"if({is_labelled}, {flag('next_dpd <= 0')}, NULL) AS cured",
            *_FEATURE_EXPRS,
        )
    )
    model = LogisticModel.fit(
        overdue_df.filter("is_training"), "cured", list(_FEATURE_EXPRS), REG_PARAM
    )
    return add_columns(overdue_df, cure_probability=model.probability()).drop(
        *_FEATURE_EXPRS
    )
