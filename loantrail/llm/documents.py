"""Document keys, and helpers for joining operator findings back to the input rows.

A document table has an integer ``doc_id``, a ``text`` and any other columns. These conventions
apply throughout the package unless an operator documents otherwise:

- a null text is treated as empty;
- a null id is treated as one more id that sorts after all others, and stays null in the results;
- rows that share an id are versions of one document, distinguished by their text, and identical
  rows get identical results;
- other columns are ignored, regardless of their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["doc_key", "version"]
DOC_KEY_FIELDS = [("doc_key", "i8"), ("version", "i8")]

_DOC_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {MAX_DOC_ID}) AS doc_key",
    "xxhash64(doc_id, coalesce(text, '')) AS version",
)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``version`` (a hash of the id and text) and ``text``, all non-null."""
    return docs.selectExpr(*_DOC_KEY_EXPRS, "coalesce(text, '') AS text")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings on ``DOC_KEY_COLUMNS``, nesting documents in ``row`` to avoid name clashes."""
    return docs.selectExpr(*_DOC_KEY_EXPRS, "struct(*) AS row").join(
        findings, DOC_KEY_COLUMNS, how
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    positions = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    positions += np.arange(len(positions))
    return positions
