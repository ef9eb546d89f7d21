"""Quality filters that reject text with an outlier compression ratio for prose of its length.

Repetitive text compresses very well with zstandard, while encoded or random text barely compresses.
Prose falls in a band between the two, whose bounds decrease with text length. Fixed-size chunks are
also checked against the band, because a normal overall ratio can mask a low-quality section.

Each row is evaluated independently within its input partition, so there is no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, get_type_hints

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from loantrail.llm.workers import release_memory

# (length in bytes, min ratio, max ratio) for prose at zstandard level 3.
PROSE_COMPRESSION_BANDS = (
    (64, 0.35, 1.00),
    (128, 0.32, 0.95),
    (256, 0.29, 0.83),
    (512, 0.24, 0.75),
    (1024, 0.20, 0.66),
    (2048, 0.185, 0.58),
    (4096, 0.17, 0.55),
    (65536, 0.12, 0.52),
)

_SYMBOLS = b"#*$%&|<>"
_ASCII = bytes(range(128))
_FRAME_BYTES = 9


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` is interpolated between its lengths and clamped outside them.

    Prose in scripts with large character sets compresses less, so the upper bound increases by
    ``non_ascii_allowance`` times the fraction of non-ASCII bytes.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    non_ascii_allowance: float = 0.12


class _QualityAssessment(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    ratio: float | None
    n_chunks: int
    n_odd_chunks: int
    reason: str | None


_ARROW_TYPES = {
    int: "int64",
    bool: "bool",
    float | None: "double",
    str | None: "string",
}
_ASSESSMENT_TYPE = pa.struct(
    {name: _ARROW_TYPES[t] for name, t in get_type_hints(_QualityAssessment).items()}
)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``kept`` and any rejection ``reason`` for each row.

    Words are split on ASCII whitespace. ``base_failed`` flags text with too few words, or too many
    words in repeated n-grams. Other text is kept if its compression ``ratio`` is within the band
    for its length and the fraction of outlier chunks is within the limit.

    Null or empty text has zero words and a null ratio, and is rejected. Null and duplicate ids pass
    through, and other columns are ignored.
    """
    return docs.select("doc_id", _build_assessment_column(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    return docs.where(_build_assessment_column(rules)["kept"])


def _build_assessment_column(rules: QualityRules) -> Column:
    @arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess(texts: pa.Array) -> pa.Array:
        release_memory()
        assessor = _QualityAssessor(rules)
        return pa.array(
            [assessor.assess(text.as_py()) for text in texts], _ASSESSMENT_TYPE
        )

    return assess(coalesce("text", lit("")))


class _QualityAssessor:
    def __init__(self, rules: QualityRules):
        self._rules = rules
        self._compressor = zstandard.ZstdCompressor(
            rules.level, write_content_size=False
        )
        lengths, self._lows, self._highs = np.array(rules.bands).T
        self._log_lengths = np.log(lengths)
        self._chunk_band = self._band(rules.chunk_bytes)

    def assess(self, text: str) -> _QualityAssessment:
        rules, data = self._rules, text.encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        n_repeat_words = _count_words_in_repeated_ngrams(words, rules.repeat_window)
        too_short = len(words) < rules.min_words
        too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * len(words)

        ratio = self._ratio(data) if data else math.nan
        low, high = self._band(max(1, len(data)))
        n_chunks, n_outlier_chunks = self._count_chunks(data)
        too_many_outliers = n_outlier_chunks > rules.max_odd_chunk_share * n_chunks
        # If some chunks are within the band, attribute a high ratio to the outlier chunks.
        has_mixed_quality = too_many_outliers and n_outlier_chunks < n_chunks
        violations = {
            "few_words": too_short,
            "repeated_words": too_repetitive,
            "repetitive": ratio < low,
            "incompressible": ratio > high + self._allowance(data)
            and not has_mixed_quality,
            "odd_chunks": too_many_outliers,
        }
        reason = next((name for name, failed in violations.items() if failed), None)
        return _QualityAssessment(
            n_words=len(words),
            word_chars=len(text) - (len(data) - sum(map(len, words))),
            n_symbols=len(data) - len(data.translate(None, _SYMBOLS)),
            n_dup_lines=len(lines) - len(set(lines)),
            n_repeat_words=n_repeat_words,
            base_failed=too_short or too_repetitive,
            kept=reason is None,
            ratio=ratio if data else None,
            n_chunks=n_chunks,
            n_odd_chunks=n_outlier_chunks,
            reason=reason,
        )

    def _count_chunks(self, data: bytes) -> tuple[int, int]:
        """Return (total, outlier) chunk counts. The last chunk may overlap to stay full-size."""
        size, (low, high) = self._rules.chunk_bytes, self._chunk_band
        if len(data) < size:
            return 0, 0
        starts = [*range(0, len(data) - size, size), len(data) - size]
        chunks = (data[start : start + size] for start in starts)
        n_in_band = sum(
            low <= self._ratio(chunk) <= high + self._allowance(chunk)
            for chunk in chunks
        )
        return len(starts), len(starts) - n_in_band

    def _allowance(self, data: bytes) -> float:
        if data.isascii():
            return 0.0
        return (
            self._rules.non_ascii_allowance
            * len(data.translate(None, _ASCII))
            / len(data)
        )

    def _ratio(self, data: bytes) -> float:
        return (len(self._compressor.compress(data)) - _FRAME_BYTES) / len(data)

    def _band(self, length: int) -> tuple[float, float]:
        log_length = math.log(length)
        knots = self._log_lengths
        return float(np.interp(log_length, knots, self._lows)), float(
            np.interp(log_length, knots, self._highs)
        )


def _count_words_in_repeated_ngrams(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_covered = end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, end)
            end = start + ngram_size
    return n_covered
