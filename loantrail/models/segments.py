"""Segment customers by repayment behaviour using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from loantrail.catalogue import (
    HORIZON_METRIC_NAMES,
    ANNUAL_HORIZON,
    ANNUAL_METRIC_NAMES,
)
from loantrail.functions.months import date_literal
from loantrail.models.logistic import warn_if_unconverged
from loantrail.operators.frames import aggregate, add_columns
from loantrail.periods import DEFAULT_ROOT, Span, validate_root
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore

N_CLUSTERS = 5

# Months overdue, in bad debt and without growth; shares of months overpaid, paid and at high utilisation.
BEHAVIOUR_FEATURES = ("d46", "d94", "d106", "d122", "d126", "d143")

# Each feature takes one of 13 values, so there are at most 13 ** 6 distinct points regardless of
# customer count. Fixed partitioning and ordering make seeded k-means reproducible on any Spark cluster.
_POINT_PARTITIONS = 8
_SEEDS = range(1, 21)
_MAX_ITERATIONS = 300

_SCALED_COLUMNS = tuple(f"z_{name}" for name in BEHAVIOUR_FEATURES)

Point = tuple[float, ...]


def get_segment_profiles_table(store: FeatureStore) -> PartitionedTable:
    base_schema = {"snapshot_date": "date", "group_no": "int", "customers": "bigint"}
    return store.table(
        "segment_profiles", base_schema | dict.fromkeys(BEHAVIOUR_FEATURES, "double")
    )


def behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    root: date = DEFAULT_ROOT,
    groups: int = N_CLUSTERS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the behaviour cluster and centroid distance for each customer in the ``root`` month.

    Each cluster's size and feature means are stored in ``segment_profiles``.
    """
    root = validate_root(root)
    steps = FeatureSteps.open(spark, data_dir, store_dir)
    horizon_names = dict(zip(ANNUAL_METRIC_NAMES, HORIZON_METRIC_NAMES))
    features_df = steps.measure(
        [Span(root, ANNUAL_HORIZON)],
        [horizon_names[name] for name in BEHAVIOUR_FEATURES],
    )
    customers_df = checkpoint(
        features_df.selectExpr(
            "customer_id", *(f"{horizon_names[n]} AS {n}" for n in BEHAVIOUR_FEATURES)
        )
    )
    clustered_df = assign_clusters(customers_df, groups)
    profiles_df = aggregate(
        clustered_df,
        ["group_no"],
        snapshot_date=date_literal(root),
        customers="count(*)",
        **{name: f"avg({name})" for name in BEHAVIOUR_FEATURES},
    )
    get_segment_profiles_table(steps.store).replace(profiles_df, [root])
    return clustered_df.select("customer_id", "group_no", "distance")


def assign_clusters(customers_df: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``group_no`` and ``distance``. K-means is fitted on distinct points, weighted by count."""
    points_df = checkpoint(
        aggregate(customers_df, BEHAVIOUR_FEATURES, weight="count(*)")
        .repartition(_POINT_PARTITIONS, *BEHAVIOUR_FEATURES)
        .sortWithinPartitions(*BEHAVIOUR_FEATURES)
    )
    scaling = _build_standardisation_exprs(points_df)
    return _assign_nearest_centroid(
        add_columns(customers_df, **scaling),
        _fit_centroids(add_columns(points_df, **scaling), n_clusters),
    )


def _build_standardisation_exprs(points_df: DataFrame) -> dict[str, str]:
    """Build expressions that scale features to zero mean and unit variance; constants become 0.

    Values are summed as integer twelfths, so the sums are exact and independent of row order.
    """
    sum_exprs = {
        f"{name}_{power}": f"sum(weight * bigint(pow(rint({name} * {ANNUAL_HORIZON}), {power})))"
        for name in BEHAVIOUR_FEATURES
        for power in (1, 2)
    }
    totals = aggregate(points_df, [], n="sum(weight)", **sum_exprs).fillna(0).first()
    scaling = {}
    for name, scaled_col in zip(BEHAVIOUR_FEATURES, _SCALED_COLUMNS):
        total = totals[f"{name}_1"]
        sum_squares = totals[f"{name}_2"]
        scale = (totals.n * sum_squares - total**2) ** 0.5
        centred_expr = f"(rint({name} * {ANNUAL_HORIZON}) * {totals.n} - {total})"
        scaling[scaled_col] = f"{centred_expr} / {scale!r}D" if scale else "0D"
    return scaling


def _fit_centroids(points_df: DataFrame, n_clusters: int) -> list[Point]:
    """Fit k-means and return the centroids in sorted order."""
    first_points = points_df.select(*_SCALED_COLUMNS).take(n_clusters + 1)
    if len(first_points) <= n_clusters:
        return sorted(map(tuple, first_points)) or [(0.0,) * len(_SCALED_COLUMNS)]
    vectors_df = points_df.select(
        "weight", array_to_vector(array(*_SCALED_COLUMNS)).alias("features")
    )
    # K-means can produce an empty cluster; if so, retry with the next seed.
    for seed in _SEEDS:
        kmeans = KMeans(
            k=n_clusters,
            weightCol="weight",
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        )
        model = kmeans.fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            warn_if_unconverged("k-means", model.summary.numIter, _MAX_ITERATIONS)
            return sorted(
                tuple(map(float, centroid)) for centroid in model.clusterCenters()
            )
    raise RuntimeError(f"k-means did not find {n_clusters} occupied groups")


def _assign_nearest_centroid(
    scaled_df: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    def build_distance_expr(centroid: Point) -> str:
        squared_diffs = (
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    candidates = ", ".join(
        f"struct({build_distance_expr(centroid)} AS distance, {cluster_id} AS group_no)"
        for cluster_id, centroid in enumerate(centroids)
    )
    nearest_df = add_columns(scaled_df, nearest=f"array_min(array({candidates}))")
    return nearest_df.selectExpr(*scaled_df.columns, "nearest.*")
