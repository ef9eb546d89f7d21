"""Principal component analysis (PCA) of the highly correlated 12-month features."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from loantrail.catalogue import (
    HORIZON_METRIC_NAMES,
    ANNUAL_HORIZON,
    ANNUAL_METRIC_NAMES,
)
from loantrail.operators.frames import add_columns
from loantrail.operators.moments import MIN_RANGE, compute_pairwise_moments
from loantrail.periods import DEFAULT_ROOT, Span, validate_root
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.tables import create_small_dataframe

N_COMPONENTS = 5

_LOADINGS_SCHEMA = {
    "component": "int",
    "feature": "string",
    "eigenvalue": "double",
    "loading": "double",
}


def feature_components(
    spark: SparkSession,
    data_dir: str,
    root: date = DEFAULT_ROOT,
    components: int = N_COMPONENTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the leading principal components of the standardised 12-month features.

    Nulls are mean-imputed. Spark aggregates the customer rows into pairwise moments in one
    pass; only the resulting 33 x 33 matrix is decomposed on the driver.
    """
    features_df = FeatureSteps.open(spark, data_dir, store_dir).measure(
        [Span(validate_root(root), ANNUAL_HORIZON)]
    )
    # Add a constant column whose non-null count gives the total number of customers.
    moments_df = compute_pairwise_moments(
        add_columns(features_df, everyone="0"), [*HORIZON_METRIC_NAMES, "everyone"]
    )
    moments = {(pair.a, pair.b): pair for pair in moments_df.collect()}
    if max((pair.n for pair in moments.values()), default=0) < 2:
        return create_small_dataframe(spark, [], _LOADINGS_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_imputed_correlation(moments, len(ANNUAL_METRIC_NAMES))
    )
    rows = [
        (rank, name, max(float(eigenvalues[-rank]), 0.0), float(loading))
        for rank in range(1, components + 1)
        for name, loading in zip(ANNUAL_METRIC_NAMES, eigenvectors[:, -rank])
    ]
    return create_small_dataframe(spark, rows, _LOADINGS_SCHEMA)


def _compute_imputed_correlation(
    moments: dict[tuple[int, int], Row], n_features: int
) -> np.ndarray:
    """Compute the correlation matrix with mean imputation, so nulls contribute zero deviation."""
    non_constant = {
        a: m for (a, b), m in moments.items() if a == b and m.range_a >= MIN_RANGE
    }
    matrix = np.zeros((n_features, n_features))
    for (a, b), pair in moments.items():
        if a in non_constant and b in non_constant:
            offset = (pair.mean_a - non_constant[a].mean_a) * (
                pair.mean_b - non_constant[b].mean_a
            )
            denominator = np.sqrt(non_constant[a].squares_a * non_constant[b].squares_a)
            matrix[a, b] = matrix[b, a] = (
                pair.products + pair.n * offset
            ) / denominator
    return matrix
