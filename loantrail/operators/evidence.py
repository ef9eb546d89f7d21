"""Measure how well features predict the default label, using counts per distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loantrail.operators.banding import (
    melt_comparable_values,
    compute_decile_cuts,
    with_band,
)
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.ranking import with_running_totals
from loantrail.sources.scratch import checkpoint

IS_LABELLED = "coalesce(defaulted IN (0, 1), false)"

# Additive smoothing keeps the weight of evidence finite for bands with no defaults.
SMOOTHING = 0.5


def count_labels_by_value(values_df: DataFrame) -> DataFrame:
    """Count reviews and defaults per ``feature_no`` and ``value``."""
    return aggregate(
        values_df,
        ["feature_no", "value"],
        reviews="count(*)",
        defaults="sum(defaulted)",
    )


def count_labels_by_feature(
    labelled_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Count reviews and defaults per distinct value of each given feature."""
    return count_labels_by_value(
        melt_comparable_values(labelled_df, ["defaulted"], feature_names)
    )


def compute_weight_of_evidence(counts_df: DataFrame) -> DataFrame:
    """Compute weight of evidence per feature and decile band, and information value per feature.

    ``highest`` is the maximum value in the band.
    """
    counts_df = checkpoint(counts_df)
    bands_df = aggregate(
        with_band(counts_df, compute_decile_cuts(counts_df, "reviews")),
        ["feature_no", "band"],
        highest="max(value)",
        reviews="sum(reviews)",
        defaults="sum(defaults)",
    )
    feature_window = "OVER (PARTITION BY feature_no)"
    proportions_df = add_columns(
        bands_df,
        good=f"(reviews - defaults + {SMOOTHING}D) / nullif(sum(reviews - defaults) {feature_window}, 0)",
        bad=f"(defaults + {SMOOTHING}D) / nullif(sum(defaults) {feature_window}, 0)",
    )
    woe_df = add_columns(proportions_df, woe="ln(good / bad)")
    iv_df = add_columns(
        woe_df, information_value=f"sum((good - bad) * woe) {feature_window}"
    )
    return iv_df.drop("good", "bad")


def compute_auc_and_ks(counts_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (ties count as 0.5) and KS statistic for each feature."""
    non_null_df = counts_df.filter("value IS NOT NULL").selectExpr(
        "feature_no", "value", "defaults AS bad", "reviews - defaults AS good"
    )
    cumulative_df = add_columns(
        with_running_totals(non_null_df, ["feature_no"], ["value"], ["bad", "good"]),
        all_bad="nullif(bad_total, 0)",
        all_good="nullif(good_total, 0)",
    )
    return aggregate(
        cumulative_df,
        ["feature_no"],
        reviews="sum(bad + good)",
        defaults="sum(bad)",
        auc="sum(bad * (good_below + good / 2)) / max(all_bad) / max(all_good)",
        ks="max(abs((bad_below + bad) / all_bad - (good_below + good) / all_good))",
    )
