"""Exact and near-duplicate line removal across a corpus.

Two lines are within edit distance ``k`` only if deleting at most ``k`` characters from each yields
the same text. Each line therefore emits the hashes of all such variants, its deletion
neighbourhood. Lines that share a variant become candidate pairs, whose edit distance is then
verified (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Three optimisations
reduce the data volume without losing any matches:

- Exact duplicates are removed first, so a very frequent line is processed only once.
- ``k`` edits leave at least one of ``k + 1`` segments intact. A line that shares no segment with
  another cannot have a near duplicate, so it emits no variants.
- Substitutions are encoded as wildcards rather than deletions. The deletion counts then determine
  whether two lines sharing a variant are within the bound, so each line is compared only with the
  earliest qualifying line, which avoids an all-pairs comparison within each group.

Edit distance is measured in characters or in words. Both use the same algorithm, with word hashes
replacing code points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from loantrail.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    join_findings,
)
from loantrail.llm.expressions import let, with_pushdown_barrier
from loantrail.llm.groups import find_duplicate_key_records
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.operators.frames import aggregate
from loantrail.operators.skew import broadcast_if_small, left_join_lookup

_LINE_POSITION_EXPR = "struct(doc_key, version, line_no)"
_SEGMENT_DTYPE = np.dtype([("key", "i8"), *DOC_KEY_FIELDS, ("line_no", "i4")])
_VARIANT_DTYPE = np.dtype(
    [
        ("key", "i8"),
        *DOC_KEY_FIELDS,
        ("line_no", "i4"),
        ("deleted", "i1"),
        ("spare", "i1"),
    ]
)
_HASH_BASE = 0x9E3779B97F4A7C15
_WILDCARD_CODE = 0x110001
_HAS_IRREGULAR_WHITESPACE = " OR ".join(
    f"contains(line, '{sep}')" for sep in ("  ", *"\t\v\f\r")
)


@dataclass(frozen=True)
class _CharacterEditBound:
    """Character-level edit distance limit, with SQL and Python helpers to split and slice lines."""

    edits: int

    name = "by_character"
    units_sql = "line"
    min_units = 1

    def size_sql(self, units: str) -> str:
        return f"length({units})"

    def slice_sql(
        self, units: str, size: str, start: str | None, end: str | None
    ) -> str:
        """Build SQL to slice a line. ASCII lines are sliced by byte offset to avoid a scan."""
        slice_args = f"{start or 0} + 1, ({end or size}) - ({start or 0})"
        by_bytes = f"substring(binary({units}), {slice_args})"
        by_chars = f"substring({units}, {slice_args})"
        return f"if({size} = octet_length({units}), {by_bytes}, binary({by_chars}))"

    def units(self, line: str) -> Sequence:
        return line

    def codes(self, line: str) -> np.ndarray:
        return np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1


@dataclass(frozen=True)
class _WordEditBound:
    """Word-level edit distance limit.

    In SQL, words are kept in one single-spaced string, which is much cheaper than an array.
    """

    edits: int

    name = "by_word"
    units_sql = rf"trim(if({_HAS_IRREGULAR_WHITESPACE}, regexp_replace(line, r'\s+', ' '), line))"

    @property
    def min_units(self) -> int:
        """Minimum word count. Most words must be unchanged, or all one-word lines would match."""
        return 2 * self.edits + 1

    def size_sql(self, units: str) -> str:
        return f"(octet_length({units}) - octet_length(replace({units}, ' ')) + 1)"

    def slice_sql(
        self, units: str, size: str, start: str | None, end: str | None
    ) -> str:
        prefix = f"substring_index({units}, ' ', {end})" if end else units
        return (
            f"substring_index({prefix}, ' ', ({start}) - ({end or size}))"
            if start
            else prefix
        )

    def units(self, line: str) -> Sequence:
        return line.encode().split()

    def codes(self, line: str) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.units(line)), np.uint64)


_EditBound = _CharacterEditBound | _WordEditBound


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 16, max_word_edits: int = 0
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all columns of ``docs``.

    A row is dropped if deduplication removes all of its non-blank lines.
    """
    deduped = _apply_line_dedup(docs, max_edits, min_chars, max_word_edits)
    filtered = deduped.where(r"n_removed = 0 OR text RLIKE r'\S'")
    return filtered.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 16, max_word_edits: int = 0
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` per input row.

    A line is removed if an earlier line, ordered by id and then position, is identical or within
    ``max_edits`` character insertions, deletions or substitutions. ``n_near`` counts the near
    duplicates among the removed lines. Lines shorter than ``min_chars`` only match exactly, and
    blank lines are always kept. A line has about ``(2 * length) ** max_edits`` variants, so limits
    above one are only practical for short lines.

    Near-duplicate prose tends to differ by whole words. If ``max_word_edits`` is positive, a line
    is also a near duplicate when it is within that many word edits of an earlier line and both
    have more than twice that many words. Words are separated by any run of ASCII whitespace.

    Null text has no lines and stays null. Null ids sort last. Rows that share an id are ordered by
    a hash of their text, and identical rows are not deduplicated against each other. Other columns
    are ignored.
    """
    deduped = _apply_line_dedup(docs, max_edits, min_chars, max_word_edits)
    return deduped.select("row.doc_id", "text", "n_lines", "n_removed", "n_near")


def _apply_line_dedup(
    docs: DataFrame, max_edits: int, min_chars: int, max_word_edits: int
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least zero and less than min_chars")
    if max_word_edits < 0:
        raise ValueError("max_word_edits must be at least zero")
    bounds = [
        _CharacterEditBound(max_edits),
        *([_WordEditBound(max_word_edits)] if max_word_edits else []),
    ]

    def rebuild_text(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    text = col("row.text")
    deduped_text = when(
        col("removed").isNotNull(), let(split(text, "\n"), rebuild_text)
    )
    duplicates = _find_duplicate_lines(select_keyed_texts(docs), bounds, min_chars)
    return join_findings(docs, broadcast_if_small(duplicates, "size(removed)")).select(
        "row",
        deduped_text.otherwise(text).alias("text"),
        expr(r"bigint(if(row.text != '', size(split(row.text, '\n')), 0)) AS n_lines"),
        expr("bigint(coalesce(array_size(removed), 0)) AS n_removed"),
        expr("coalesce(n_near, 0) AS n_near"),
    )


def _find_duplicate_lines(
    texts: DataFrame, bounds: list[_EditBound], min_chars: int
) -> DataFrame:
    """Return the line numbers to remove for each document that has duplicate lines."""
    # Without the barrier, generated code would rehash the full text for every line.
    hashed = texts.withColumn("version", with_pushdown_barrier(col("version")))
    lines = hashed.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    with ScratchDirectory(texts.sparkSession) as scratch:
        occurrences = scratch.table(
            lines.where(r"line RLIKE r'\S'")
            .selectExpr("*", *(f"{b.units_sql} AS units_{b.name}" for b in bounds))
            .selectExpr(
                "*",
                *(b.size_sql(f"units_{b.name}") + f" size_{b.name}" for b in bounds),
            )
            .selectExpr("*", f"size_{_CharacterEditBound.name} AS chars")
            .selectExpr(
                f"{_LINE_POSITION_EXPR} AS place",
                "xxhash64(line) AS hash_1",
                "xxhash64(chars, line) AS hash_2",
                *(
                    f"if(chars >= {min_chars}, {_hash_segments(b)}, NULL) AS {b.name}"
                    for b in bounds
                ),
            )
        )
        hash_cols = ["hash_1", "hash_2"]
        segment_aggs = {bound.name: f"first({bound.name})" for bound in bounds}
        distinct_lines = scratch.table(
            aggregate(
                occurrences, hash_cols, first="min(place)", n="count(*)", **segment_aggs
            )
        )
        repeated = distinct_lines.where("n > 1").select(*hash_cols, "first")
        exact_dups = left_join_lookup(
            occurrences.drop(*segment_aggs), repeated, hash_cols
        ).where("place > first")

        duplicates = exact_dups.selectExpr("place.*", "false AS near")
        for bound in bounds:
            candidate_line_nos = scratch.table(
                _find_lines_with_shared_segments(distinct_lines, bound)
            )
            candidates = scratch.table(_fetch_line_text(candidate_line_nos, texts))
            near_dups = _verify_candidate_pairs(
                _find_candidate_pairs(candidates, bound), candidates, bound
            )
            duplicates = duplicates.unionByName(
                near_dups.selectExpr("place.*", "true AS near")
            )
        n_near = "bigint(size(collect_set(if(near, line_no, NULL))))"
        return materialise(
            aggregate(
                duplicates,
                DOC_KEY_COLUMNS,
                removed="collect_set(line_no)",
                n_near=n_near,
            )
        )


def _hash_segments(bound: _EditBound) -> str:
    """Build SQL to hash a line's segments, aligned to any near duplicate of equal or shorter length.

    The range of shifts follows Li et al., "Pass-Join" (2011).
    """
    units = f"units_{bound.name}"
    size = f"size_{bound.name}"
    hashes, n_segments = [], bound.edits + 1
    for length_diff in range(n_segments):
        length = f"bigint({size} - {length_diff})"
        for index in range(n_segments):
            start, end = (
                f"int({length} * {i} DIV {n_segments})" for i in (index, index + 1)
            )
            n_after = bound.edits - index
            for shift in range(
                max(-index, length_diff - n_after),
                min(index, length_diff + n_after) + 1,
            ):
                # The first segment needs no start offset, and the last needs no end offset.
                slice_start = f"{start} + {shift}" if index else None
                slice_end = f"{end} + {shift}" if n_after else None
                segment = bound.slice_sql(units, size, slice_start, slice_end)
                hashes.append(f"xxhash64({length}, {index}, {segment})")
    return f"if({size} >= {bound.min_units}, array({', '.join(hashes)}), NULL)"


def _find_lines_with_shared_segments(
    distinct_lines: DataFrame, bound: _EditBound
) -> DataFrame:
    """Return the line numbers of each document's near-duplicate candidates."""

    def iter_segment_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        row_indices = batch["hashes"].value_parent_indices().to_numpy()
        records = np.empty(len(row_indices), _SEGMENT_DTYPE)
        records["key"] = batch["hashes"].flatten().to_numpy()
        for name in (*DOC_KEY_COLUMNS, "line_no"):
            records[name] = batch[name].to_numpy()[row_indices]
        yield records

    lines = distinct_lines.selectExpr("first.*", f"{bound.name} AS hashes").where(
        "hashes IS NOT NULL"
    )
    expected_records = lines.selectExpr("sum(size(hashes))").first()[0] or 0
    shared_segments = find_duplicate_key_records(
        lines, iter_segment_records, _SEGMENT_DTYPE, expected_records
    )
    return aggregate(shared_segments, DOC_KEY_COLUMNS, line_nos="collect_set(line_no)")


def _fetch_line_text(candidate_line_nos: DataFrame, texts: DataFrame) -> DataFrame:
    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    matched_docs = texts.join(
        broadcast_if_small(candidate_line_nos, "size(line_nos)"), DOC_KEY_COLUMNS
    )
    lines = matched_docs.select(
        *DOC_KEY_COLUMNS, inline(let(split("text", "\n"), select_lines))
    )
    return lines.selectExpr(f"{_LINE_POSITION_EXPR} AS place", "line").distinct()


def _find_candidate_pairs(lines: DataFrame, bound: _EditBound) -> DataFrame:
    """Pair each line's position (``place``) with those of ``earlier`` lines that share a variant."""

    def iter_variant_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for position, line in zip(
            batch["place"].to_pylist(), batch["line"].to_pylist()
        ):
            for hashes, n_deleted, edits_left in _generate_variant_hashes(
                bound.codes(line), bound.edits
            ):
                records = np.empty(len(hashes), _VARIANT_DTYPE)
                records[:] = (0, *position.values(), n_deleted, edits_left)
                records["key"] = (hashes ^ hashes >> 32).view(np.int64)
                yield records

    size = bound.size_sql(bound.units_sql)
    expected_records = (
        lines.selectExpr(f"sum(pow(2 * {size}, {bound.edits}))").first()[0] or 0
    )
    variants = find_duplicate_key_records(
        lines, iter_variant_records, _VARIANT_DTYPE, expected_records
    )
    earliest_by_deletions = ", ".join(
        f"min(if(deleted <= {max_deletions}, {_LINE_POSITION_EXPR}, NULL)) OVER (PARTITION BY key)"
        for max_deletions in range(bound.edits + 1)
    )
    pairs = variants.selectExpr(
        f"{_LINE_POSITION_EXPR} AS place",
        f"array({earliest_by_deletions})[spare] AS earlier",
    )
    return pairs.where("earlier < place").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, lines: DataFrame, bound: _EditBound
) -> DataFrame:
    # The built-in levenshtein takes quadratic time in the line length, even with a threshold.
    @pandas_udf("boolean")
    def is_near_duplicate(left: pd.Series, right: pd.Series) -> pd.Series:
        unit_pairs = zip(map(bound.units, left), map(bound.units, right))
        return pd.Series(
            [_is_within_edit_distance(*pair, bound.edits) for pair in unit_pairs],
            dtype=bool,
        )

    pairs = candidates.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return (
        pairs.where(is_near_duplicate("line", "earlier_line"))
        .select("place")
        .distinct()
    )


def _is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check that the edit distance is at most ``max_edits``, branching only at the first mismatch."""
    prefix_len = len(commonprefix([left, right]))
    if max(len(left), len(right)) - prefix_len <= max_edits:
        return True
    suffix_pairs = (
        (left[prefix_len + a :], right[prefix_len + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        _is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _generate_variant_hashes(
    codes: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield a line's variant hashes with their deletion count and remaining edit budget."""
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    yield (codes * powers).sum(keepdims=True), 0, max_edits

    stack = [(codes, 0, 0, max_edits - 1)] if max_edits else []
    while stack:
        codes, start, n_deleted, edits_left = stack.pop()
        terms = codes * powers[: len(codes)]
        cumulative = np.cumsum(terms)
        prefixes = (cumulative - terms)[start:]
        suffixes = (cumulative[-1] - cumulative)[start:]
        yield np.unique(
            prefixes + suffixes * np.uint64(pow(_HASH_BASE, -1, 2**64))
        ), n_deleted + 1, edits_left
        yield prefixes + _WILDCARD_CODE * powers[
            start : len(codes)
        ] + suffixes, n_deleted, edits_left
        for i in range(start, len(codes)) if edits_left else ():
            substituted = codes.copy()
            substituted[i] = _WILDCARD_CODE
            stack.append((np.delete(codes, i), i, n_deleted + 1, edits_left - 1))
            stack.append((substituted, i + 1, n_deleted, edits_left - 1))
