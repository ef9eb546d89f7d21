"""Behavioural scorecard that predicts the probability of default at a credit review."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import ANNUAL_METRIC_NAMES
from loantrail.functions.arithmetic import signed_log
from loantrail.functions.months import date_literal
from loantrail.models.logistic import LogisticModel
from loantrail.operators.evidence import (
    IS_LABELLED,
    count_labels_by_value,
    compute_auc_and_ks,
)
from loantrail.operators.frames import add_columns, melt
from loantrail.plans.serving import reviews_with_features
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore

MODEL_NAME = "default_scorecard"
TRAINING_CUTOFF = date(2023, 1, 1)
REG_PARAM = 0.01

_logger = logging.getLogger(__name__)


def get_model_validation_table(store: FeatureStore) -> PartitionedTable:
    counts_schema = {"model": "string", "reviews": "bigint", "defaults": "bigint"}
    return store.table(
        "model_validation", {**counts_schema, "auc": "double", "ks": "double"}, "model"
    )


def with_training_flag(reviews_df: DataFrame, trained_before: date) -> DataFrame:
    """Flag labelled reviews before the cut-off as ``is_training``, so validation is out-of-time."""
    before_cutoff = f"review_date < {date_literal(trained_before)}"
    return add_columns(reviews_df, is_training=f"{before_cutoff} AND {IS_LABELLED}")


def report_validation(
    store: FeatureStore, model_name: str, scored_df: DataFrame
) -> None:
    """Store and log the AUC and KS of ``default_probability`` on the labelled holdout reviews."""
    holdout_df = scored_df.filter(f"{IS_LABELLED} AND NOT is_training")
    counts_df = count_labels_by_value(
        melt(holdout_df, ["defaulted"], ["default_probability"])
    )
    table = get_model_validation_table(store)
    table.replace(
        add_columns(compute_auc_and_ks(counts_df), model=repr(model_name)), [model_name]
    )
    _logger.info("validation of %s: %s", model_name, table.read([model_name]).first())


def load_labelled_reviews(
    spark: SparkSession, data_dir: str, store_dir: str | None, trained_before: date
) -> DataFrame:
    """Load the features, label and ``is_training`` flag for reviews that have 12-month features."""
    reviews_df = with_training_flag(
        reviews_with_features(spark, data_dir, store_dir), trained_before
    )
    feature_exprs = (f"double({name}) AS {name}" for name in ANNUAL_METRIC_NAMES)
    return checkpoint(
        reviews_df.selectExpr("review_id", "is_training", "defaulted", *feature_exprs)
    )


def load_scorecard(store: FeatureStore, trained_before: date) -> LogisticModel:
    return LogisticModel.load(store, _build_weights_key(store, trained_before))


def fit_scorecard(
    store: FeatureStore, trained_before: date, reviews_df: DataFrame
) -> LogisticModel:
    terms = [f"coalesce({signed_log(name)}, 0)" for name in ANNUAL_METRIC_NAMES]
    model = LogisticModel.fit(
        reviews_df.filter("is_training"), "defaulted", terms, REG_PARAM
    )
    model.save(store, _build_weights_key(store, trained_before))
    return model


def _build_weights_key(store: FeatureStore, trained_before: date) -> str:
    """Build the storage key. Weights are valid only for their training cut-off and feature rules."""
    return f"{MODEL_NAME}_{trained_before}_{store.rules().tag}"


def default_scorecard(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = TRAINING_CUTOFF,
    store_dir: str | None = None,
    relearn: bool = False,
) -> DataFrame:
    """Predict the probability of default for every review that has 12-month features.

    The model is a regularised logistic regression on log-scaled features with nulls imputed as 0.
    It is stored in ``model_weights`` and reused for the same cut-off unless ``relearn`` is set.
    Its ROC AUC on the out-of-time holdout is written to ``model_validation``.
    """
    store = FeatureStore(spark, store_dir)
    reviews_df = load_labelled_reviews(spark, data_dir, store_dir, trained_before)
    model = load_scorecard(store, trained_before)
    if relearn or not model.weights:
        model = fit_scorecard(store, trained_before, reviews_df)

    scored_df = checkpoint(
        add_columns(reviews_df, default_probability=model.probability()).drop(
            *ANNUAL_METRIC_NAMES
        )
    )
    report_validation(store, MODEL_NAME, scored_df)
    return scored_df.drop("defaulted")
