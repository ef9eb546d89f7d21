"""Additive points scorecard built from a small set of banded features, with reason codes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import FEATURES, HORIZONS
from loantrail.models.logistic import INTERCEPT, LogisticModel
from loantrail.models.scorecard import (
    TRAINING_CUTOFF,
    report_validation,
    with_training_flag,
)
from loantrail.operators.banding import NULL_BAND, comparable
from loantrail.operators.evidence import (
    SMOOTHING,
    compute_weight_of_evidence,
    count_labels_by_value,
)
from loantrail.operators.frames import add_columns, melt
from loantrail.operators.moments import compute_pairwise_moments
from loantrail.plans.serving import reviews_with_features
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import create_small_dataframe

MODEL_NAME = "points_scorecard"

# Score scaling: 600 points at good:bad odds of 50:1, with 20 points to double the odds (PDO).
BASE_SCORE = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE = 20
_FACTOR = POINTS_TO_DOUBLE / math.log(2)
_OFFSET = BASE_SCORE - _FACTOR * math.log(BASE_ODDS)

MAX_FEATURES = 8
MIN_INFORMATION_VALUE = 0.02
MAX_CORRELATION = 0.7
MIN_BAND_SHARE = 0.02
REG_PARAM = 0.005
N_REASON_CODES = 3

_SCORECARD_SCHEMA = {
    "model": "string",
    "feature": "string",
    "meaning": "string",
    "band": "int",
    "above": "double",
    "up_to": "double",
    "reviews": "bigint",
    "defaults": "bigint",
    "woe": "double",
    "points": "int",
}


class Band(NamedTuple):
    """Training counts for values above the previous band, up to and including ``highest``."""

    highest: float | None
    reviews: int
    defaults: int

    def joined(self, upper: Band) -> Band:
        return Band(
            upper.highest, self.reviews + upper.reviews, self.defaults + upper.defaults
        )

    def log_odds(self) -> float:
        return math.log(
            (self.reviews - self.defaults + SMOOTHING) / (self.defaults + SMOOTHING)
        )


@dataclass(frozen=True)
class Characteristic:
    """A feature binned into bands with monotonic risk, plus a separate band for nulls."""

    name: str
    bands: Sequence[Band]
    missing: Band
    everyone: Band

    def all_bands(self) -> list[Band]:
        return [self.missing, *self.bands]

    def woe(self, band: Band) -> float:
        """Return the weight of evidence (WoE), or 0 if the band is too small to be reliable."""
        if band.reviews < MIN_BAND_SHARE * self.everyone.reviews:
            return 0.0
        return band.log_odds() - self.everyone.log_odds()

    def information(self) -> float:
        n_good = self.everyone.reviews - self.everyone.defaults
        n_bad = self.everyone.defaults
        return sum(
            ((band.reviews - band.defaults) / n_good - band.defaults / n_bad)
            * self.woe(band)
            for band in self.all_bands()
        )

    def lookup(self, band_exprs: Sequence[str]) -> str:
        """Build a SQL CASE mapping each band to its expression, given in ``all_bands`` order."""
        bounded_bands = zip(self.bands[:-1], band_exprs[1:])
        cases = "".join(
            f" WHEN {self.name} <= {b.highest!r}D THEN {expr}"
            for b, expr in bounded_bands
        )
        return f"CASE WHEN {self.name} IS NULL THEN {band_exprs[0]}{cases} ELSE {band_exprs[-1]} END"

    def evidence(self) -> str:
        return self.lookup([f"{self.woe(band)!r}D" for band in self.all_bands()])


# The selected characteristics, each paired with its points per band.
Scorecard = list[tuple[Characteristic, list[int]]]


def get_points_card_table(store: FeatureStore) -> PartitionedTable:
    return store.table("points_card", _SCORECARD_SCHEMA, "model")


def points_scorecard(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = TRAINING_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit a points scorecard from all 164 features and score every review that has features.

    Deciles are merged until risk is monotonic. A logistic regression is fitted on the WoE of the
    most informative features that are not highly correlated, and the scorecard is written to
    ``points_card``. Reason codes are the features on which a review loses the most points relative
    to the best band. Scores are null if no feature separates defaults from non-defaults.
    """
    store = FeatureStore(spark, store_dir)
    reviews_df = reviews_with_features(spark, data_dir, store_dir, HORIZONS)
    reviews_df = with_training_flag(reviews_df, trained_before)
    feature_exprs = (f"{comparable(name)} AS {name}" for name in FEATURES)
    reviews_df = checkpoint(
        reviews_df.selectExpr("review_id", "is_training", "defaulted", *feature_exprs)
    )

    train_df = reviews_df.filter("is_training")
    scorecard = _fit_points(
        train_df, _select_characteristics(train_df, _rank_characteristics(train_df))
    )
    _save_scorecard(store, scorecard)
    scored_df = _score_reviews(reviews_df, scorecard)
    report_validation(store, MODEL_NAME, scored_df)
    return scored_df.drop("defaulted")


def merge_to_monotonic_bands(
    bands: Sequence[Band], direction: int, min_size: float
) -> list[Band]:
    """Merge adjacent bands until each has at least ``min_size`` reviews and the odds are monotonic."""
    merged: list[Band] = []
    for band in bands:
        merged.append(band)
        while len(merged) > 1 and (
            min(merged[-2].reviews, merged[-1].reviews) < min_size
            or direction * (merged[-1].log_odds() - merged[-2].log_odds()) <= 0
        ):
            merged[-2:] = [merged[-2].joined(merged[-1])]
    return merged


def _rank_characteristics(train_df: DataFrame) -> list[Characteristic]:
    """Filter and rank features by information value. Collects at most eleven bands per feature."""
    names = list(FEATURES)
    woe_df = compute_weight_of_evidence(
        count_labels_by_value(melt(train_df, ["defaulted"], names))
    )
    deciles: dict[str, dict[int, Band]] = defaultdict(dict)
    for row in woe_df.filter("woe IS NOT NULL").collect():
        deciles[names[row.feature_no]][row.band] = Band(
            row.highest, row.reviews, row.defaults
        )

    candidates = []
    for name, bands in deciles.items():
        _, review_counts, default_counts = zip(*bands.values())
        population = Band(None, sum(review_counts), sum(default_counts))
        null_band = bands.pop(NULL_BAND, Band(None, 0, 0))
        sorted_bands, min_size = (
            sorted(bands.values()),
            MIN_BAND_SHARE * population.reviews,
        )
        monotonic_variants = (
            Characteristic(
                name,
                merge_to_monotonic_bands(sorted_bands, direction, min_size),
                null_band,
                population,
            )
            for direction in (1, -1)
        )
        candidates.append(max(monotonic_variants, key=Characteristic.information))
    informative = [c for c in candidates if c.information() >= MIN_INFORMATION_VALUE]
    return sorted(informative, key=lambda c: (-c.information(), c.name))


def _select_characteristics(
    train_df: DataFrame, candidates: Sequence[Characteristic]
) -> list[Characteristic]:
    """Select candidates greedily, skipping any highly correlated with one already selected."""
    if not candidates:
        return []
    woe_df = train_df.selectExpr(*(f"{c.evidence()} AS {c.name}" for c in candidates))
    moments_df = compute_pairwise_moments(woe_df, woe_df.columns)
    correlated_df = moments_df.filter(
        f"abs(products) > {MAX_CORRELATION} * sqrt(squares_a * squares_b)"
    )
    correlated_pairs = {
        (row.a, row.b) for row in correlated_df.select("a", "b").collect()
    }
    selected: list[int] = []
    for idx in range(len(candidates)):
        if len(selected) < MAX_FEATURES and not any(
            (other_idx, idx) in correlated_pairs for other_idx in selected
        ):
            selected.append(idx)
    return [candidates[idx] for idx in selected]


def _fit_points(
    train_df: DataFrame, characteristics: Sequence[Characteristic]
) -> Scorecard:
    """Fit points per band, refitting without any feature whose weight would reward higher risk."""
    if not characteristics:
        return []
    terms = [characteristic.evidence() for characteristic in characteristics]
    weights = LogisticModel.fit(train_df, "defaulted", terms, REG_PARAM).weights
    correctly_signed = [
        c for c, term in zip(characteristics, terms) if weights[term] < 0
    ]
    if len(correctly_signed) < len(characteristics):
        return _fit_points(train_df, correctly_signed)
    base_points = (_OFFSET - _FACTOR * weights[INTERCEPT]) / len(characteristics)
    return [
        (
            c,
            [
                round(base_points - _FACTOR * weights[term] * c.woe(band))
                for band in c.all_bands()
            ],
        )
        for c, term in zip(characteristics, terms)
    ]


def _save_scorecard(store: FeatureStore, scorecard: Scorecard) -> None:
    rows = []
    for characteristic, points in scorecard:
        name = characteristic.name
        description = f"{FEATURES[name].meaning} ({FEATURES[name].period_window}m)"
        edges = [None, *(band.highest for band in characteristic.bands[:-1]), None]
        bounds = [(None, None), *zip(edges, edges[1:])]
        band_entries = zip(characteristic.all_bands(), bounds, points)
        for band_no, (band, (lower, upper), band_points) in enumerate(
            band_entries, start=NULL_BAND
        ):
            band_stats = (band.reviews, band.defaults, characteristic.woe(band))
            rows.append(
                (
                    MODEL_NAME,
                    name,
                    description,
                    band_no,
                    lower,
                    upper,
                    *band_stats,
                    band_points,
                )
            )
    scorecard_df = create_small_dataframe(
        store.spark, rows, _SCORECARD_SCHEMA
    ).coalesce(1)
    get_points_card_table(store).replace(scorecard_df, [MODEL_NAME])


def _score_reviews(reviews_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    points_df = reviews_df.selectExpr(
        "review_id",
        "is_training",
        "defaulted",
        *(
            f"{c.lookup([str(p) for p in points])} AS {c.name}"
            for c, points in scorecard
        ),
    )
    shortfalls = ", ".join(
        f"struct({c.name} - {max(points)} AS points, '{c.name}' AS feature)"
        for c, points in scorecard
    )
    sorted_shortfalls = f"sort_array(CAST(array({shortfalls}) AS array<struct<points int, feature string>>))"
    scored_df = add_columns(
        points_df,
        score=" + ".join(c.name for c, _ in scorecard) or "int(NULL)",
        losses=f"filter({sorted_shortfalls}, shortfall -> shortfall.points < 0)",
    )
    return scored_df.selectExpr(
        "review_id",
        "is_training",
        "defaulted",
        "score",
        f"1 / (1 + exp((score - {_OFFSET!r}D) / {_FACTOR!r}D)) AS default_probability",
        *(
            f"get(losses, {idx}).feature AS reason_{idx + 1}"
            for idx in range(N_REASON_CODES)
        ),
    )
