"""Detect licence notices by classifying each paragraph and checking predictions against templates.

The trained model is compiled into one SQL expression over constant lookup tables, so paragraphs are
scored map-side in the JVM and only the few findings are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    col,
    crc32,
    exp,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    zip_with,
)

from loantrail.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts, join_findings
from loantrail.llm.expressions import nested_literal, let, with_pushdown_barrier
from loantrail.llm.licence_model import UNKNOWN, WORD_PATTERN, LicenceModel, fit, ngrams
from loantrail.operators.frames import aggregate

# A line break ends a paragraph after the end of a sentence or before a line without words.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[^\p{L}\p{N}\n]*\n)"
_LEGAL_TERMS_PATTERN = (
    "(?i)licen[sc]|copyright|rights|permi|public domain|redistribut|proprietary"
)
_LOOKUP_BUCKETS = 1024


def train_licence_model(
    docs: DataFrame, sample_size: int = 400, max_example_chars: int = 20_000
) -> LicenceModel:
    """Fit the classifier, using ``sample_negative_paragraphs`` for unknown-class examples."""
    return fit(sample_negative_paragraphs(docs, sample_size, max_example_chars))


def sample_negative_paragraphs(
    docs: DataFrame, sample_size: int, max_example_chars: int
) -> list[str]:
    """Sample up to ``sample_size`` distinct paragraphs without legal terms, at most one per document.

    Paragraphs are split as in ``scan_licences`` and never truncated, so the model is calibrated on
    what it will score. Blank paragraphs and those longer than ``max_example_chars`` are excluded.
    Sampling is hash-based, so it is deterministic and most rows are filtered out before the shuffle.
    """
    hashed_docs = select_keyed_texts(docs).selectExpr(
        "xxhash64(doc_key, version) / pow(2, 64) + 0.5 AS lot", "text"
    )
    candidates = hashed_docs.filter(col("lot") * docs.count() <= 2 * sample_size)
    paragraph = col("paragraph")
    eligible = candidates.select("lot", _explode_paragraphs()).filter(
        (length(paragraph) <= max_example_chars)
        & paragraph.rlike(r"\S")
        & ~paragraph.rlike(_LEGAL_TERMS_PATTERN)
    )
    one_per_doc = aggregate(
        eligible, ["lot"], paragraph="min_by(paragraph, xxhash64(lot, paragraph))"
    )
    sample = (
        aggregate(one_per_doc, ["paragraph"], lot="min(lot)")
        .orderBy("lot")
        .limit(sample_size)
    )
    return [row.paragraph for row in sample.collect()]


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, the sorted licence ``families`` and the ``notices`` for each input row.

    A notice is a paragraph whose ``predicted`` family has a ``probability`` of at least the model
    threshold. Its ``similarity`` is the largest fraction of a template's bigrams that it contains,
    across that family's templates. If this is at least ``min_similarity``, the prediction becomes
    the ``family``. Otherwise the family is ``unknown``, marking licence-like text for manual review.

    A null or empty text has no notices. Rows with null or duplicate ids are evaluated on their own
    text. Other columns are ignored.
    """
    paragraph_keys = [*DOC_KEY_COLUMNS, "paragraph_no"]
    features = with_pushdown_barrier(
        _extract_ngram_features(col("paragraph"), model)
    ).alias("features")
    with_features = (
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, _explode_paragraphs())
        .select(*paragraph_keys, features)
    )
    scored = with_features.select(
        "*", with_pushdown_barrier(_predict_class(col("features"), model)).alias("best")
    )
    predictions = scored.filter(
        f"best.class > 0 AND best.probability >= {model.threshold}D"
    ).select(
        *paragraph_keys,
        lit(model.classes)[col("best.class")].alias("predicted"),
        F.round("best.probability", 6).alias("probability"),
        _compute_similarity(col("features"), col("best.class"), model).alias(
            "similarity"
        ),
    )
    family_sql = (
        f"if(similarity >= {min_similarity}D, predicted, '{UNKNOWN}') AS family"
    )
    notice_sql = (
        f"struct(paragraph_no, {family_sql}, predicted, probability, similarity)"
    )
    findings = aggregate(
        predictions, DOC_KEY_COLUMNS, notices=f"sort_array(collect_set({notice_sql}))"
    )
    return join_findings(docs.select("doc_id", "text"), findings).selectExpr(
        "row.doc_id",
        "sort_array(array_distinct(coalesce(notices.family, array()))) AS families",
        "coalesce(notices, array()) AS notices",
    )


def _explode_paragraphs() -> Column:
    return posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "paragraph"
    )


def _extract_ngram_features(text: Column, model: LicenceModel) -> Column:
    """Return the vocabulary ids of the model's n-grams that occur in ``text``."""
    ngram_ids = {ngram: index for index, ngram in enumerate(model.ngrams)}
    next_word_ids: list[list[int]] = [[] for _ in ngram_ids]
    bigram_ids: list[list[int | None]] = [[None] for _ in ngram_ids]
    for ngram, ngram_id in ngram_ids.items():
        if " " in ngram:
            first_id, second_id = (ngram_ids[word] for word in ngram.split(" "))
            next_word_ids[first_id].append(second_id)
            bigram_ids[first_id].append(ngram_id)
    next_word_table, bigram_table = (
        nested_literal(table, "array<array<int>>")
        for table in (next_word_ids, bigram_ids)
    )

    def add_bigrams(word_ids: Column) -> Column:
        def lookup_bigram(word_id: Column, position: Column) -> Column:
            return bigram_table[word_id][
                array_position(next_word_table[word_id], get(word_ids, position + 1))
            ]

        return array_compact(array_union(word_ids, transform(word_ids, lookup_bigram)))

    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalised, lit(WORD_PATTERN), 0)
    lookup_word = _build_hash_lookup(
        {word: word_id for word, word_id in ngram_ids.items() if " " not in word}
    )
    return let(transform(words, lookup_word), add_bigrams)


def _build_hash_lookup(word_ids: dict[str, int]) -> Callable[[Column], Column]:
    """Build a hash lookup over an array of small maps, because Spark scans maps linearly."""
    buckets: list[dict[str, int]] = [{} for _ in range(_LOOKUP_BUCKETS)]
    for word, word_id in word_ids.items():
        buckets[zlib.crc32(word.encode()) % _LOOKUP_BUCKETS][word] = word_id
    table = nested_literal(
        [bucket or None for bucket in buckets], "array<map<string, int>>"
    )
    return lambda word: table[crc32(word) % _LOOKUP_BUCKETS][word]


def _predict_class(features: Column, model: LicenceModel) -> Column:
    """Return a struct of the most probable ``class`` and its ``probability``."""
    weights = nested_literal(model.weights.tolist(), "array<array<double>>")
    logits = F.aggregate(
        features,
        nested_literal(model.bias.tolist(), "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )

    def select_top_class(values: Column, max_logit: Column) -> Column:
        exp_sum = F.aggregate(
            values, lit(0.0), lambda acc, value: acc + exp(value - max_logit)
        )
        class_id = (array_position(values, max_logit) - 1).cast("int")
        return struct(class_id.alias("class"), (1 / exp_sum).alias("probability"))

    return let(
        logits,
        lambda values: let(
            array_max(values), lambda max_logit: select_top_class(values, max_logit)
        ),
    )


def _compute_similarity(
    features: Column, class_id: Column, model: LicenceModel
) -> Column:
    bigram_ids = {
        ngram: index for index, ngram in enumerate(model.ngrams) if " " in ngram
    }
    templates = [
        [
            [bigram_ids[n] for n in ngrams(text) if n in bigram_ids]
            for text in model.notices.get(family, ())
        ]
        for family in model.classes
    ]
    similarities = transform(
        nested_literal(templates, "array<array<array<int>>>")[class_id],
        lambda bigrams: try_divide(
            size(array_intersect(bigrams, features)), size(bigrams)
        ),
    )
    return array_max(similarities)
