"""Logistic regression on SQL terms: fitted by MLlib, scored as plain SQL, stored as a table."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import create_small_dataframe

INTERCEPT = "1"
MAX_PASSES = 50
TOLERANCE = 1e-4

_WEIGHTS_SCHEMA = {"model": "string", "term": "string", "weight": "double"}


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit, so the result may be suboptimal."""


def warn_if_unconverged(model_name: str, n_iterations: int, limit: int) -> None:
    if n_iterations >= limit:
        warnings.warn(
            f"{model_name} stopped at its limit of {limit} passes",
            ConvergenceWarning,
            2,
        )


def model_weights(store: FeatureStore) -> PartitionedTable:
    return store.table("model_weights", _WEIGHTS_SCHEMA, "model")


@dataclass(frozen=True)
class LogisticModel:
    """Model weights keyed by SQL term. A model with no weights is unfitted and predicts null."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, terms: Sequence[str], reg_param: float
    ) -> LogisticModel:
        """Fit an L2-regularised model of P(``label_col`` = 1). Terms must never be null."""
        if train_df.selectExpr(f"count(DISTINCT {label_col})").first()[0] < 2:
            return cls({})
        feature_array = expr(f"array({', '.join(f'double({term})' for term in terms)})")
        vectors_df = train_df.select(
            label_col, array_to_vector(feature_array).alias("features")
        )
        estimator = LogisticRegression(
            labelCol=label_col, regParam=reg_param, maxIter=MAX_PASSES, tol=TOLERANCE
        )
        model = estimator.fit(vectors_df)
        warn_if_unconverged(
            f"the model of {label_col}", model.summary.totalIterations, MAX_PASSES
        )
        weights = dict(zip(terms, map(float, model.coefficients)))
        return cls({INTERCEPT: model.intercept, **weights})

    def probability(self) -> str:
        if not self.weights:
            return "double(NULL)"
        log_odds = " + ".join(
            f"{w!r}D * ({term})" for term, w in sorted(self.weights.items())
        )
        return f"1 / (1 + exp(-({log_odds})))"

    def save(self, store: FeatureStore, name: str) -> None:
        rows = [(name, term, weight) for term, weight in self.weights.items()]
        model_weights(store).replace(
            create_small_dataframe(store.spark, rows, _WEIGHTS_SCHEMA).coalesce(1),
            [name],
        )

    @classmethod
    def load(cls, store: FeatureStore, name: str) -> LogisticModel:
        """Load the stored model, or return an unfitted model if no weights are stored."""
        return cls(
            {
                row.term: row.weight
                for row in model_weights(store).read([name]).collect()
            }
        )
