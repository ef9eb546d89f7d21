"""Serve features in the formats required by downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import FEATURES, HORIZONS, ANNUAL_HORIZON, ANNUAL_METRIC_NAMES
from loantrail.functions.months import date_literal
from loantrail.operators.frames import feature_name_sql, melt
from loantrail.operators.history import history_lengths
from loantrail.operators.point_in_time import join_as_of
from loantrail.operators.trailing import build_rolling_vectors
from loantrail.periods import DEFAULT_ROOT, validate_root
from loantrail.plans.families import active_contracts
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.store import MONTH_KEY
from loantrail.sources.tables import read_table

_LONG_COLUMNS = {
    **MONTH_KEY,
    "feature": "string",
    "period_window": "int",
    "feature_value": "double",
}


def reviews_with_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    horizons: Sequence[int] = (ANNUAL_HORIZON,),
    how: str = "inner",
) -> DataFrame:
    """As-of join credit reviews to earlier features; a ``left`` join keeps unmatched reviews."""
    reviews_df = read_table(spark, data_dir, "credit_reviews")
    monthly_df = FeatureSteps.open(spark, data_dir, store_dir).whole_history()
    return join_as_of(
        reviews_df, "review_date", build_rolling_vectors(monthly_df, horizons), how
    )


def customer_feature_vector(
    spark: SparkSession,
    data_dir: str,
    root: date = DEFAULT_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Return all 164 features in wide format, one row per customer active in the reporting month."""
    return FeatureSteps.open(spark, data_dir, store_dir).vectors(validate_root(root))


def feature_long_table(
    spark: SparkSession,
    data_dir: str,
    root: date = DEFAULT_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Write and return the reporting month's 164 features, one row per customer and feature.

    ``period_window`` is 1 for monthly measures. Rows with null feature values are retained.
    """
    root = validate_root(root)
    steps = FeatureSteps.for_writing(spark, data_dir, store_dir)
    period_windows = ", ".join(
        str(feature.period_window) for feature in FEATURES.values()
    )
    # A literal partition column lets Spark skip sorting by it before the write.
    long_df = melt(steps.vectors(root), ["customer_id"], FEATURES).selectExpr(
        "customer_id",
        f"{date_literal(root)} AS snapshot_date",
        f"{feature_name_sql(FEATURES)} AS feature",
        f"array({period_windows})[feature_no] AS period_window",
        "value AS feature_value",
    )
    table = steps.store.table("features_long", _LONG_COLUMNS)
    table.replace(long_df, [root])
    return table.read([root])


def point_in_time_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each credit review to the 12-month features of the last active month-end before it.

    Snapshots on or after the review date are excluded to prevent leakage into training data.
    Reviews without an earlier active month are retained with null features.
    """
    return reviews_with_features(spark, data_dir, store_dir, how="left").selectExpr(
        "review_id", "customer_id", "review_date", "snapshot_date", *ANNUAL_METRIC_NAMES
    )


def cohort_at_root(
    spark: SparkSession, data_dir: str, root: date = DEFAULT_ROOT
) -> DataFrame:
    """Return history lengths for customers active at ``root``; short histories dilute averages."""
    return history_lengths(
        active_contracts(spark, data_dir), validate_root(root), HORIZONS
    )
