"""Apply the scorecard to the full portfolio to produce default probabilities and risk grades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import ANNUAL_HORIZON
from loantrail.functions.months import previous_month_value
from loantrail.models.scorecard import (
    TRAINING_CUTOFF,
    fit_scorecard,
    load_labelled_reviews,
    load_scorecard,
)
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY
from loantrail.operators.frames import add_columns
from loantrail.operators.sizing import spread
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import MONTH_KEY, FeatureStore

GRADE_BOUNDS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def get_customer_ratings_table(store: FeatureStore) -> PartitionedTable:
    rating_schema = {
        "default_probability": "double",
        "grade": "int",
        "previous_grade": "int",
    }
    return store.table("customer_ratings", MONTH_KEY | rating_schema)


def rate_customers(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = TRAINING_CUTOFF,
    grade_bounds: Sequence[float] = GRADE_BOUNDS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store and return every active customer-month's probability of default and risk grade.

    Scores the stored 12-month table with the ``default_scorecard`` model, which is fitted only if
    none is stored for this cut-off. ``grade`` is 1 plus the number of bounds below the probability;
    ``previous_grade`` is the customer's grade in the previous calendar month, if any.
    """
    steps = FeatureSteps.for_writing(spark, data_dir, store_dir)
    steps.complete_monthly()
    steps.complete_horizons([ANNUAL_HORIZON])
    store = steps.store

    model = load_scorecard(store, trained_before)
    if not model.weights:
        reviews_df = load_labelled_reviews(spark, data_dir, store.path, trained_before)
        model = fit_scorecard(store, trained_before, reviews_df)

    scored_df = store.horizon(ANNUAL_HORIZON).read()
    scored_df = scored_df.selectExpr(
        *CUSTOMER_MONTH_KEY, f"{model.probability()} AS default_probability"
    )
    bounds_exceeded = "".join(
        f" + int(default_probability > {float(bound)!r}D)" for bound in grade_bounds
    )
    graded_df = add_columns(
        scored_df, grade=f"if(default_probability IS NULL, NULL, 1{bounds_exceeded})"
    )
    table = get_customer_ratings_table(store)
    table.replace_all(
        add_columns(
            spread(graded_df, "customer_id"),
            previous_grade=previous_month_value("grade"),
        )
    )
    return table.read()
