"""Feature selection reports: predictive power for default and redundancy between features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import FEATURES, ANNUAL_METRIC_NAMES
from loantrail.operators.evidence import (
    IS_LABELLED,
    compute_weight_of_evidence,
    compute_auc_and_ks,
    count_labels_by_feature,
)
from loantrail.operators.frames import feature_name_sql
from loantrail.operators.moments import MIN_RANGE, compute_pairwise_moments
from loantrail.periods import DEFAULT_ROOT
from loantrail.plans.serving import customer_feature_vector, reviews_with_features


def default_rate_by_band(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the default rate and weight of evidence by decile band for each 12-month feature.

    Uses labelled reviews with their point-in-time features; band -1 holds the nulls. A positive
    ``woe`` means lower risk than average. ``information_value`` is per feature, not per band.
    """
    return compute_weight_of_evidence(
        _count_labels_for_year_features(spark, data_dir, store_dir)
    ).selectExpr(
        f"{feature_name_sql(ANNUAL_METRIC_NAMES)} AS feature",
        "band",
        "reviews",
        "defaults",
        "defaults / reviews AS default_rate",
        "woe",
        "information_value",
    )


def feature_discrimination(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the univariate ROC AUC and KS statistic of each 12-month feature against default.

    Uses labelled reviews where the feature is non-null. An AUC below 0.5 means that defaults
    tend to have lower values. Both metrics are null unless both labels are present.
    """
    feature_indices = spark.range(len(ANNUAL_METRIC_NAMES), numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )
    metrics = compute_auc_and_ks(
        _count_labels_for_year_features(spark, data_dir, store_dir)
    )
    return feature_indices.join(metrics, "feature_no", "left").selectExpr(
        f"{feature_name_sql(ANNUAL_METRIC_NAMES)} AS feature",
        "coalesce(reviews, 0) AS reviews",
        "coalesce(defaults, 0) AS defaults",
        "auc",
        "ks",
    )


def feature_correlation(
    spark: SparkSession,
    data_dir: str,
    root: date = DEFAULT_ROOT,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of horizon features, over customers with both.

    The result is null if fewer than two customers have both, or if either is constant among them.
    """
    feature_names = [
        name for name, feature in FEATURES.items() if feature.period_window > 1
    ]
    feature_names.sort(key=lambda name: int(name.removeprefix("d")))
    moments = compute_pairwise_moments(
        customer_feature_vector(spark, data_dir, root, store_dir), feature_names
    )
    # Upper triangle of the correlation matrix; its size depends on the catalogue, not on the data.
    feature_pairs = spark.range(len(feature_names) - 1, numPartitions=1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {len(feature_names) - 1})) AS b"
    )
    pearson_sql = "greatest(-1, least(1, products / sqrt(squares_a) / sqrt(squares_b)))"
    return feature_pairs.join(moments, ["a", "b"], "left").selectExpr(
        f"{feature_name_sql(feature_names, 'a')} AS feature_a",
        f"{feature_name_sql(feature_names, 'b')} AS feature_b",
        "coalesce(n, 0) AS customers",
        f"if(least(range_a, range_b) >= {MIN_RANGE}, {pearson_sql}, NULL) AS correlation",
    )


def _count_labels_for_year_features(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    reviews = reviews_with_features(spark, data_dir, store_dir)
    return count_labels_by_feature(reviews.filter(IS_LABELLED), ANNUAL_METRIC_NAMES)
