"""Feature quality and drift monitoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import FEATURES, HORIZONS, ANNUAL_HORIZON, ANNUAL_METRIC_NAMES
from loantrail.functions.months import date_literal, month_end_after
from loantrail.functions.risk import ROW_DPD, SERIOUS_DPD_THRESHOLD
from loantrail.operators.banding import (
    melt_comparable_values,
    compute_decile_cuts,
    with_band,
)
from loantrail.operators.frames import (
    aggregate,
    explode_distinct_sql,
    add_columns,
    feature_name_sql,
    melt,
)
from loantrail.operators.trailing import build_rolling_vectors
from loantrail.periods import validate_root
from loantrail.plans.families import active_contracts
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.scratch import checkpoint

DEFAULT_BASE_MONTH = date(2022, 7, 31)
MIN_SHARE = 0.0001

CAPPED_MEASURES = ("d154", "d123_d126", "d127", "d148", "d156", "d159", "ltv_ratio")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def feature_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the monthly null count, range, mean and standard deviation of all 164 features.

    Returns one row per month and feature, over that month's active customers. Values are not
    capped, so a broken feed shows up as a sudden change.
    """
    monthly_measures = FeatureSteps.open(spark, data_dir, store_dir).whole_history()
    profile = aggregate(
        melt(build_rolling_vectors(monthly_measures), ["snapshot_date"], FEATURES),
        ["snapshot_date", "feature_no"],
        customers="count(*)",
        null_values="count(*) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        stddev_value="stddev_samp(value)",
    )
    return profile.selectExpr(
        "snapshot_date",
        f"{feature_name_sql(FEATURES)} AS feature",
        *profile.columns[2:],
    )


def feature_stability(
    spark: SparkSession,
    data_dir: str,
    base_month: date = DEFAULT_BASE_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each 12-month feature's population stability index (PSI) against a base month.

    The bands are the base month's exact deciles, plus one for nulls. Returns one row per later
    month and feature; a PSI above 0.25 is commonly read as drift that calls for a new model.
    """
    base_date_sql = date_literal(validate_root(base_month))
    monthly_measures = FeatureSteps.open(spark, data_dir, store_dir).whole_history()
    vectors = build_rolling_vectors(monthly_measures, [ANNUAL_HORIZON]).filter(
        f"snapshot_date >= {base_date_sql}"
    )
    feature_values = melt_comparable_values(
        checkpoint(vectors.selectExpr("snapshot_date", *ANNUAL_METRIC_NAMES)),
        ["snapshot_date"],
        ANNUAL_METRIC_NAMES,
    )
    is_base_month = f"snapshot_date = {base_date_sql}"
    decile_cuts = compute_decile_cuts(
        aggregate(
            feature_values.filter(is_base_month), ["feature_no", "value"], n="count(*)"
        ),
        "n",
    )

    feature_month_key = ["feature_no", "snapshot_date"]
    band_counts = aggregate(
        with_band(feature_values, decile_cuts),
        [*feature_month_key, "band"],
        n="count(*)",
    )
    # From here on, there is one row per feature and month, holding at most eleven bands.
    histograms = aggregate(
        band_counts,
        feature_month_key,
        counts="map_from_entries(sort_array(collect_list(struct(band, n))))",
        customers="sum(n)",
    )
    distributions = add_columns(
        histograms, shares="transform_values(counts, (band, n) -> n / customers)"
    )
    with_baseline = add_columns(
        distributions,
        base=f"first(if({is_base_month}, shares, NULL), true) OVER (PARTITION BY feature_no)",
    )
    p, q = (f"greatest({share}, {MIN_SHARE}D)" for share in "pq")
    psi_terms_sql = (
        f"map_zip_with(base, shares, (band, p, q) -> ({q} - {p}) * ln({q} / {p}))"
    )
    return with_baseline.filter(f"base IS NOT NULL AND NOT {is_base_month}").selectExpr(
        "snapshot_date",
        f"{feature_name_sql(ANNUAL_METRIC_NAMES)} AS feature",
        f"aggregate(map_values({psi_terms_sql}), 0D, (total, term) -> total + term) AS psi",
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate monthly percentiles of the main measures, for capping outliers.

    Each percentile is an observed value whose rank is within 0.05% of the exact rank.
    """
    steps = FeatureSteps.open(spark, data_dir, store_dir)
    monthly_measures = steps.whole_history(CAPPED_MEASURES, by_customer=False)
    percentiles_sql = ", ".join(map(str, PERCENTILES))
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    sketches_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS value_count,"
        f" percentile_approx(double({name}), array({fractions_sql}), {QUANTILE_ACCURACY}) AS quantiles)"
        for name in CAPPED_MEASURES
    )
    return (
        aggregate(
            monthly_measures, ["snapshot_date"], sketches=f"array({sketches_sql})"
        )
        .selectExpr("snapshot_date", "inline(sketches)")
        .selectExpr("*", "posexplode(quantiles) AS (place, quantile_value)")
        .selectExpr(
            "snapshot_date",
            "feature",
            f"array({percentiles_sql})[place] AS percentile",
            "value_count",
            "quantile_value",
        )
    )


def approx_window_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, overdue customers and contracts in each trailing window.

    HyperLogLog sketches are built once per month and then merged for each window.
    """
    distinct_exprs = {
        "customers": "customer_id",
        "overdue_customers": f"if({ROW_DPD} > {SERIOUS_DPD_THRESHOLD}, customer_id, NULL)",
        "contracts": "instr_nbr",
    }
    monthly_sketches = aggregate(
        active_contracts(spark, data_dir),
        ["snapshot_date"],
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
            for name, expr in distinct_exprs.items()
        },
    )
    windows = add_columns(
        monthly_sketches, period_window=explode_distinct_sql([1, *HORIZONS])
    )
    window_months = add_columns(windows, age="explode(sequence(0, period_window - 1))")
    merged = aggregate(
        add_columns(window_months, root=month_end_after("snapshot_date", "age")),
        ["root", "period_window"],
        has_rows="min(age) = 0",
        row_count="sum(row_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in distinct_exprs
        },
    )
    return (
        merged.filter("has_rows")
        .drop("has_rows")
        .withColumnRenamed("root", "snapshot_date")
    )
