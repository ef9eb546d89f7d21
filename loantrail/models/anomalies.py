"""Detect customer anomalies relative to their own history and their segment peers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.functions.arithmetic import signed_log
from loantrail.functions.months import snapshot_date_in
from loantrail.operators.borrowers import with_segment_and_region
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY
from loantrail.operators.frames import aggregate, add_columns, feature_name_sql, melt
from loantrail.operators.monthly import compute_monthly_measures
from loantrail.operators.ranking import compute_percentiles, with_running_totals
from loantrail.operators.skew import broadcast_if_small, left_join_lookup
from loantrail.periods import DEFAULT_ROOT, validate_root, months_ending
from loantrail.plans.families import active_contracts
from loantrail.sources.scratch import checkpoint
from loantrail.sources.tables import read_table

# Minimum log-scale standard deviation for each monitored feature, so that small changes are not
# flagged for a customer with a constant history.
BASELINE_SPREAD = {
    "d154": 0.25,
    "d123_d126": 1.0,
    "d127": 0.08,
    "d148": 0.75,
    "ltv_ratio": 0.05,
}
HISTORY_MONTHS = 12

# Flag customers for manual review if they reach this score and rank in this top percent of the portfolio.
ANOMALY_SCORE_THRESHOLD = 3.0
ANOMALY_PERCENT = 2

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_EVIDENCE_COLUMNS = ("feature", "feature_value", "usual_value", "own_z", "peer_z")


def unusual_behaviour(
    spark: SparkSession, data_dir: str, root: date = DEFAULT_ROOT
) -> DataFrame:
    """Rank customers in the ``root`` month by anomaly score.

    Each feature's deviation is measured from the customer's mean over the previous twelve months.
    ``own_z`` divides it by the customer's standard deviation; ``peer_z`` compares it with the
    deviations in the segment, so segment-wide shifts are not flagged. A feature's score is the
    smaller absolute z-score, and each row reports the customer's highest-scoring feature.
    For a feature with no history, ``own_z`` is null and ``peer_z`` compares its current value
    with the current values in the segment instead.
    """
    root = validate_root(root)
    active_df = active_contracts(spark, data_dir).filter(
        snapshot_date_in(months_ending(root, HISTORY_MONTHS + 1))
    )
    deviations_df = _compute_deviations_from_history(
        compute_monthly_measures(active_df, list(BASELINE_SPREAD)), root
    )
    deviations_df = checkpoint(
        with_segment_and_region(deviations_df, read_table(spark, data_dir, "borrowers"))
    )

    score_struct = f"struct(least(abs(own_z), abs(peer_z)) AS score, {', '.join(_EVIDENCE_COLUMNS)})"
    customers_df = aggregate(
        _with_z_scores(deviations_df),
        [*CUSTOMER_MONTH_KEY, "segment"],
        worst=f"max({score_struct}) FILTER (WHERE peer_z IS NOT NULL)",
    )
    sortable_df = add_columns(
        customers_df, descending="-coalesce(worst.score, 0)", n="1"
    )
    ranked_df = with_running_totals(
        sortable_df, ["snapshot_date"], ["descending", "customer_id"], ["n"]
    )
    in_top_percent = f"100 * n_below < {ANOMALY_PERCENT} * n_total"
    return ranked_df.selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        "n_below + 1 AS rank_no",
        "abs(descending) AS score",
        f"abs(descending) >= {ANOMALY_SCORE_THRESHOLD} AND {in_top_percent} AS is_unusual",
        *(f"worst.{name}" for name in _EVIDENCE_COLUMNS),
    )


def _compute_deviations_from_history(monthly_df: DataFrame, root: date) -> DataFrame:
    """Compare the ``root`` month's value with the historical mean, per customer and feature."""
    long_df = add_columns(
        melt(monthly_df, CUSTOMER_MONTH_KEY, BASELINE_SPREAD),
        log_value=signed_log("value"),
        is_root=snapshot_date_in([root]),
    )
    current_filter = "FILTER (WHERE is_root)"
    history_filter = "FILTER (WHERE NOT is_root)"
    historical_mean = f"avg(log_value) {history_filter}"
    stats_df = aggregate(
        long_df,
        ["customer_id", "feature_no"],
        snapshot_date="max(snapshot_date)",
        feature_value=f"max(value) {current_filter}",
        usual_value=f"signum({historical_mean}) * expm1(abs({historical_mean}))",
        level=f"max(log_value) {current_filter}",
        departure=f"max(log_value) {current_filter} - {historical_mean}",
        spread=f"stddev_pop(log_value) {history_filter}",
    )
    return stats_df.filter(snapshot_date_in([root]))


def _with_z_scores(deviations_df: DataFrame) -> DataFrame:
    peer_keys = ["segment", "feature_no", "by_level"]
    stacked_df = deviations_df.selectExpr(
        "*", "stack(2, false, departure, true, level) AS (by_level, seen)"
    )
    quartiles_df = checkpoint(
        compute_percentiles(
            stacked_df, peer_keys, "seen", low=0.25, middle=0.5, high=0.75
        )
    )
    spread_literals = ", ".join(f"{spread}D" for spread in BASELINE_SPREAD.values())
    min_spread = f"array({spread_literals})[feature_no]"
    peer_spread = f"greatest((high - low) / {_NORMAL_IQR}, {min_spread})"
    keyed_df = add_columns(deviations_df, by_level="departure IS NULL")
    return add_columns(
        left_join_lookup(keyed_df, broadcast_if_small(quartiles_df), peer_keys),
        feature=feature_name_sql(BASELINE_SPREAD),
        own_z=f"departure / greatest(spread, {min_spread})",
        peer_z=f"(coalesce(departure, level) - middle) / {peer_spread}",
    )
