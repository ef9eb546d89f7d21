"""Masking of PII and of terms that could indirectly disclose it.

An entity ``c``, such as an email address, has information content ``IC = -log p(c)``. A term ``t``
discloses ``PMI = log(p(c | t) / p(c))`` of that, and all of it if it never occurs without ``c``
(Sánchez and Batet, "C-sanitized", 2016). Both are estimated from corpus-wide document frequencies.
A term that discloses too large a share is masked everywhere, including in documents that do not
mention the entity. It is replaced by its nearest safe generalisation, or removed if there is none.

Only terms that co-occur with a recurring entity can disclose anything, so only those are counted
across the corpus. A term is paired with an entity only if it is rare enough to disclose it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline_outer, pandas_udf

from loantrail.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts, join_findings
from loantrail.llm.personal_data import PiiMention, find_pii_mentions
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.skew import broadcast_if_small, left_join_lookup, semi_join

TERM_KIND = "term"

# A starter taxonomy mapping each broader term to its narrower terms.
_NARROWER_TERMS = {
    "illness": "asthma cancer dementia depression diabetes epilepsy hepatitis hiv leukemia",
    "condition": "illness disability pregnancy addiction",
    "clinician": "cardiologist dentist midwife nurse oncologist psychiatrist surgeon",
    "professional": "clinician accountant architect engineer judge lawyer pilot teacher",
    "relative": "aunt brother daughter father husband mother sister son uncle wife",
    "institution": "church clinic hospital mosque prison school synagogue university",
}
BROADER_TERMS = {
    term: broader
    for broader, terms in _NARROWER_TERMS.items()
    for term in terms.split()
}

_WORD_PATTERN = re.compile(r"\w+")
_POSTINGS_SCHEMA = "term string, docs array<struct<doc_key: long, version: long>>"
_SANITISED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class DisclosureRules:
    """Settings that determine which terms are masked and how they are generalised.

    A term is masked if its PMI with an entity is at least ``threshold`` times the entity's IC.
    Co-occurrence is counted per document, regardless of distance. A word seen only once would
    appear to fully disclose its document's entities, so a pair must occur in at least
    ``min_contexts`` distinct contexts; documents with the same term set count as one context.
    ``broader`` maps lowercase terms to more general ones.
    """

    threshold: float = 0.9
    min_contexts: int = 3
    broader: Mapping[str, str] = field(default_factory=lambda: BROADER_TERMS)

    def generalisations(self, term: str) -> list[str]:
        """Return the term's ancestors in the taxonomy, most specific first."""
        chain = [term]
        while (parent := self.broader.get(chain[-1], term)) not in chain:
            chain.append(parent)
        return chain[1:]

    def implied(self, words: Iterable[str]) -> list[str]:
        """Return the distinct lowercased words together with all their generalisations."""
        terms = set(map(str.lower, words))
        return list(
            terms.union(*map(self.generalisations, self.broader.keys() & terms))
        )


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the masked ``spans`` for each input row.

    Spans have ``kind``, ``start`` and exclusive ``end`` in code points of the input, and are sorted
    by start. Mentions of different kinds may overlap; ``term`` spans never overlap another span.
    A mention is replaced by its kind, such as ``[EMAIL]``. A term is replaced by a safe
    generalisation, such as ``[illness]``, or by ``[REMOVED]`` if there is none.

    Null text is treated as empty. Each row counts as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """

    @pandas_udf(_SANITISED_SCHEMA)
    def mask_texts(texts: pd.Series, risky_terms: pd.Series) -> pd.DataFrame:
        rows = (
            _mask_text(text, set(terms), rules)
            for text, terms in zip(texts, risky_terms)
        )
        return pd.DataFrame(rows, columns=["text", "spans"])

    findings = broadcast_if_small(
        _find_risky_terms(select_keyed_texts(docs), rules),
        "length(concat_ws(' ', risky))",
    )
    joined = join_findings(docs.select("doc_id", "text"), findings)
    result = mask_texts(
        expr("coalesce(row.text, '')"), expr("coalesce(risky, array())")
    )
    return joined.select("row.doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def _find_risky_terms(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Return the terms that disclose an entity, for each document that contains any.

    A term's ``limit`` is the highest document frequency cutoff (``reach``) among the entities it
    co-occurs with. A term that exceeds its limit within a single batch is safe, so its posting
    list can be discarded.
    """
    n_docs = texts.count()
    with ScratchDirectory(texts.sparkSession) as scratch:
        contexts = scratch.table(_extract_entity_contexts(texts, rules))
        recurring_entities = scratch.table(
            _find_recurring_entities(contexts, n_docs, rules)
        )
        context_limits = aggregate(recurring_entities, ["wording"], limit="max(reach)")
        distinct_contexts = (
            contexts.drop("entities")
            .join(context_limits, "wording")
            .dropDuplicates(["wording"])
        )
        context_terms = scratch.table(distinct_contexts).selectExpr(
            "wording", "limit", "explode(terms) AS term"
        )
        hashed_terms = add_columns(context_terms, term_key="xxhash64(term)")
        term_limits = aggregate(
            hashed_terms, ["term_key"], limit="max(limit)", n="count(*)"
        )
        term_limits = scratch.table(
            term_limits.where(f"n >= {rules.min_contexts}").drop("n")
        )

        postings = add_columns(_build_postings(texts, rules), term_key="xxhash64(term)")
        postings = scratch.table(
            postings.join(broadcast_if_small(term_limits), "term_key").selectExpr(
                "term",
                "limit",
                "size(docs) AS n",
                "if(size(docs) <= limit, docs, NULL) AS docs",
            )
        )
        doc_freqs = aggregate(postings, ["term", "limit"], with_term="sum(n)")
        rare_terms = left_join_lookup(
            context_terms, doc_freqs.drop("limit"), ["term"]
        ).where("with_term <= limit")
        risky_postings = semi_join(
            postings,
            _filter_disclosing_terms(rare_terms, recurring_entities, n_docs, rules),
        )
        return materialise(
            aggregate(
                risky_postings.selectExpr("term", "inline(docs)"),
                DOC_KEY_COLUMNS,
                risky="collect_set(term)",
            )
        )


def _max_risky_doc_frequency(
    cooccurrence_col: str, n_docs: int, rules: DisclosureRules
) -> str:
    """Build SQL for the highest document frequency at which a term meets the PMI threshold.

    Duplicate contexts add no evidence, so they neither raise nor lower the term's risk.
    """
    max_docs_per_context = f"pow({n_docs} / with_entity, 1 - {rules.threshold}D)"
    return f"{cooccurrence_col} - wordings + wordings * {max_docs_per_context}"


def _build_postings(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Build an inverted index with one row per batch and ``term``, listing document keys in ``docs``."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_term = defaultdict(list)
            for row_index, text in enumerate(batch["text"].to_pylist()):
                for term in rules.implied(
                    _WORD_PATTERN.findall(
                        _blank_out_mentions(find_pii_mentions(text), text)
                    )
                ):
                    rows_by_term[term].append(row_index)
            row_indices = pa.array(rows_by_term.values(), pa.list_(pa.int32()))
            doc_keys = (
                batch.select(DOC_KEY_COLUMNS).to_struct_array().take(row_indices.values)
            )
            docs = pa.ListArray.from_arrays(row_indices.offsets, doc_keys)
            yield pa.record_batch(
                {"term": pa.array(rows_by_term.keys(), pa.string()), "docs": docs}
            )

    return texts.mapInArrow(index_batches, _POSTINGS_SCHEMA)


def _extract_entity_contexts(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Return ``entities``, ``terms`` and a hash of the terms (``wording``) per document with PII."""

    @pandas_udf("array<struct<entities: array<string>, terms: array<string>>>")
    def extract_contexts(text_batch: pd.Series) -> pd.Series:
        return text_batch.map(lambda text: list(_extract_text_context(text, rules)))

    contexts = texts.select(inline_outer(extract_contexts("text"))).where(
        "entities IS NOT NULL"
    )
    return add_columns(contexts, wording="xxhash64(terms)")


def _find_recurring_entities(
    contexts: DataFrame, n_docs: int, rules: DisclosureRules
) -> DataFrame:
    """Return one row per ``entity`` and context (``wording``) for entities with enough contexts.

    ``reach`` is the document frequency cutoff for a term that occurs in all of the entity's
    documents, which is an upper bound on the cutoff for any other term.
    """
    entity_contexts = contexts.selectExpr("wording", "explode(entities) AS entity")
    entity_contexts = aggregate(
        entity_contexts, ["entity", "wording"], copies="count(*)"
    )
    entity_counts = aggregate(
        entity_contexts, ["entity"], with_entity="sum(copies)", wordings="count(*)"
    )
    recurring = left_join_lookup(entity_contexts, entity_counts, ["entity"]).where(
        f"wordings >= {rules.min_contexts} AND with_entity < {n_docs}"
    )
    return add_columns(
        recurring, reach=_max_risky_doc_frequency("with_entity", n_docs, rules)
    ).drop("wordings")


def _filter_disclosing_terms(
    context_terms: DataFrame,
    recurring_entities: DataFrame,
    n_docs: int,
    rules: DisclosureRules,
) -> DataFrame:
    """Return the terms in ``context_terms`` that meet the PMI threshold for at least one entity."""
    pairs = aggregate(
        context_terms.join(recurring_entities, "wording").where("with_term <= reach"),
        ["entity", "term", "with_entity", "with_term"],
        together="sum(copies)",
        wordings="count(*)",
    )
    frequent_pairs = pairs.where(f"wordings >= {rules.min_contexts}")
    return frequent_pairs.where(
        f"with_term <= {_max_risky_doc_frequency('together', n_docs, rules)}"
    ).select("term")


def _blank_out_mentions(mentions: list[PiiMention], text: str) -> str:
    """Replace PII mentions with spaces so that their words are not counted as terms."""
    parts, cursor = [], 0
    for mention in mentions:
        parts += [
            text[cursor : mention.start],
            " " * (mention.end - max(cursor, mention.start)),
        ]
        cursor = max(cursor, mention.end)
    return "".join([*parts, text[cursor:]])


def _extract_text_context(text: str, rules: DisclosureRules) -> Iterator[dict]:
    if mentions := find_pii_mentions(text):
        yield {
            "entities": sorted(
                {f"{mention.kind}:{mention.value}" for mention in mentions}
            ),
            "terms": sorted(
                rules.implied(
                    _WORD_PATTERN.findall(_blank_out_mentions(mentions, text))
                )
            ),
        }


def _mask_text(
    text: str, risky_terms: set[str], rules: DisclosureRules
) -> tuple[str, list[dict]]:
    mentions = find_pii_mentions(text)
    edits = [mention._replace(value=mention.kind.upper()) for mention in mentions]
    for match in (
        _WORD_PATTERN.finditer(_blank_out_mentions(mentions, text))
        if risky_terms
        else ()
    ):
        if (term := match[0].lower()) in risky_terms:
            safe_terms = (
                broader
                for broader in rules.generalisations(term)
                if broader not in risky_terms
            )
            edits.append(
                PiiMention(*match.span(), TERM_KIND, next(safe_terms, "REMOVED"))
            )
    edits.sort(key=lambda edit: edit.start)

    parts, cursor = [], 0
    for edit in edits:
        if edit.end > cursor:
            parts += [text[cursor : edit.start], f"[{edit.value}]"]
            cursor = edit.end
    spans = [
        {"kind": edit.kind, "start": edit.start, "end": edit.end} for edit in edits
    ]
    return "".join([*parts, text[cursor:]]), spans
