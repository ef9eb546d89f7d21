"""A sparse multinomial logistic regression that predicts licence families from word n-grams.

The model is trained on a small, fixed-size labelled set generated from the notice templates and a
sample of negative paragraphs. The ``licences`` module applies it to a corpus in SQL.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loantrail.llm.licence_notices import NOTICE_PREFIXES, HARD_NEGATIVES, NOTICES

UNKNOWN = "unknown"
# Excludes ASCII capitals, whitespace, and ASCII, Latin-1 and Unicode general punctuation.
WORD_PATTERN = r"[^\x00-/:-`{-\xbf -⁯]+"

_EXAMPLES_PER_CLASS = 120
_TRAINING_ITERATIONS = 250
_STEP, _MOMENTUM, _L1, _L2 = 1.0, 0.95, 2e-5, 1e-4


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier. Class zero is ``UNKNOWN``.

    ``weights`` has a row per n-gram and a column per class, and is already divided by the
    calibrated temperature. A family is predicted only if its probability is at least ``threshold``.
    """

    classes: list[str]
    ngrams: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    notices: Mapping[str, Sequence[str]]


def ngrams(text: str) -> list[str]:
    """Return the distinct lower-case unigrams and bigrams, normalising "licence" to "license"."""
    words = re.findall(WORD_PATTERN, text.lower().replace("licenc", "licens"))
    return list(dict.fromkeys([*words, *map(" ".join, pairwise(words))]))


def fit(
    negatives: Sequence[str] = (),
    notices: Mapping[str, Sequence[str]] = NOTICES,
    false_positive_rate: float = 0.01,
    seed: int = 0,
) -> LicenceModel:
    """Train a classifier for the families in ``notices`` against ``negatives`` and hard negatives.

    A second set of examples, using the held-out half of ``negatives``, calibrates the temperature
    and sets a threshold that at most ``false_positive_rate`` of its unknown-class examples reach.
    """
    classes = [UNKNOWN, *notices]
    phrases = [
        *(text for texts in notices.values() for text in texts),
        *NOTICE_PREFIXES,
    ]
    vocabulary = sorted({ngram for text in phrases for ngram in ngrams(text)})
    ngram_ids = {ngram: index for index, ngram in enumerate(vocabulary)}
    rng = random.Random(seed)

    def build_dataset(paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        texts, labels = zip(*_generate_training_examples(notices, paragraphs, rng))
        features = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
        features[:, -1] = 1
        for row, text in enumerate(texts):
            features[
                row, [ngram_ids[ngram] for ngram in ngrams(text) if ngram in ngram_ids]
            ] = 1
        return features, np.array([classes.index(label) for label in labels])

    weights = _fit_weights(*build_dataset(negatives[::2]), len(classes))
    held_out, labels = build_dataset(negatives[1::2])
    logits = (held_out @ weights).astype(float)
    temperature = min(
        np.geomspace(0.5, 4, 19), key=lambda t: _log_loss(logits / t, labels)
    )
    negative_scores = _softmax(logits / temperature)[labels == 0, 1:].max(axis=1)
    threshold = max(
        0.5,
        float(np.quantile(negative_scores, 1 - false_positive_rate, method="higher")),
    )
    weights = (weights / temperature).astype(float).round(4)
    return LicenceModel(
        classes, vocabulary, weights[:-1], weights[-1], threshold, notices
    )


def _generate_training_examples(
    notices: Mapping[str, Sequence[str]], negatives: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield ``(text, label)`` pairs, augmented with rewording, word dropout and unrelated text."""
    distractors = [*negatives, *HARD_NEGATIVES]

    def augment(text: str) -> str:
        words = text.replace(
            "Licensed under", rng.choice(["Licensed under", *NOTICE_PREFIXES])
        ).split()
        if len(words) > 10:
            words = [word for word in words if rng.random() > 0.05]
        return " ".join([rng.choice(distractors)] * (rng.random() < 0.3) + words)

    for family, texts in notices.items():
        for index in range(_EXAMPLES_PER_CLASS):
            # "All rights reserved" often precedes a licence grant and does not override it.
            copyright_prefix = "Copyright 2020. All rights reserved. " * (
                rng.random() < 0.25
            )
            yield copyright_prefix + augment(texts[index % len(texts)]), family
    for index in range(3 * _EXAMPLES_PER_CLASS):
        yield augment(HARD_NEGATIVES[index % len(HARD_NEGATIVES)]), UNKNOWN
    for text in [*negatives, *[""] * _EXAMPLES_PER_CLASS]:
        yield text, UNKNOWN


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    """Fit weights by accelerated proximal gradient descent; the L1 step makes them sparse."""
    targets = np.eye(n_classes, dtype=np.float32)[labels]
    weights = lookahead = np.zeros((features.shape[1], n_classes), np.float32)
    for _ in range(_TRAINING_ITERATIONS):
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets) / len(labels)
            + _L2 * lookahead
        )
        updated = lookahead - _STEP * gradient
        updated -= np.clip(updated, -_STEP * _L1, _STEP * _L1)
        weights, lookahead = updated, updated + _MOMENTUM * (updated - weights)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(_softmax(logits)[np.arange(len(labels)), labels]).mean()
