"""Sequence packing for tokenised documents, using the minimum bin slack heuristic.

Each document is split into as many full sequences as possible, and its remainder is added to a
pool. Every other sequence starts with the longest remainder in the pool; a subset-sum search then
picks the lengths that best fill the remaining space (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

A pool of several thousand remainders holds many pieces of every length, so a larger one would not
improve packing efficiency. Each task therefore packs its own partition, and tokens are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from loantrail.llm.tokens import Encoder
from loantrail.llm.workers import release_memory

TOKEN_ID_BYTES = 4

_SEQUENCES_PER_BATCH = 1024
_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
    }
)


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    max_slack: int = 4,
    pool_size: int = 16_384,
) -> DataFrame:
    """Tokenise documents and pack them into training sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.
    ``token_ids`` holds little-endian unsigned 32-bit ids, padded to ``capacity`` unless the token
    count is a power of two. Each entry in ``pieces`` maps ``length`` tokens from position ``start``
    of document ``doc_id`` to ``offset`` in the sequence; ``doc_tokens`` is the document's total
    token count. Every token of every document belongs to exactly one piece.

    If the best fit leaves more than ``max_slack`` positions unused, another remainder is split to
    fill them; ``max_slack=capacity`` disables this. Sequence ids are unique but not consecutive.
    Rows are sorted within each partition, so task retries produce the same sequences.

    Each row is treated as a separate document, even if its id is null or duplicated. Null or empty
    text is encoded as just ``end_id``. Other columns are ignored.
    """
    if capacity < 1 or pool_size < 1 or max_slack < 0:
        raise ValueError(
            "capacity and pool_size must be positive, and max_slack not negative"
        )
    # Broadcast so each worker loads the tokenizer once; every extra instance would leak its word cache.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_documents(batches, tokenizer.value, end_id)
        sequences = pack_documents(documents, capacity, max_slack, pool_size)
        for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence(pieces, capacity, pad_id) for pieces in sequence_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
        release_memory()

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    sequences = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def pack_documents(
    documents: Iterable[DocumentPiece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[DocumentPiece]]:
    """Yield the pieces of each packed sequence, buffering at most ``pool_size`` remainders."""
    pool = _PiecePool(capacity)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            # Copy the slice, since a view would keep the whole document in memory.
            pool.add(remainder._replace(ids=remainder.ids.copy()))
        if pool.size >= pool_size:
            yield from pool.drain(max_slack)
    yield from pool.drain(max_slack)


def solve_subset_sum(counts: Sequence[int], capacity: int) -> dict[int, int]:
    """Return the piece count per length that maximises the total length within ``capacity``.

    ``counts[length]`` is the number of pieces available. Reachable sums are tracked in a bitset,
    where bit ``n`` is set if the sum ``n`` is reachable. Long pieces are tried first, which saves
    short ones for later gaps.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length in filter(
        counts.__getitem__, range(min(capacity, len(counts) - 1), 0, -1)
    ):
        steps.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    remaining_sum = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> remaining_sum & 1:
            remaining_sum -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _PiecePool:
    """Buffer of pieces shorter than a full sequence, bucketed by length."""

    def __init__(self, capacity: int):
        self.size = 0
        self._capacity = capacity
        self._pieces: list[list[DocumentPiece]] = [[] for _ in range(capacity)]
        self._counts = [0] * capacity

    def add(self, piece: DocumentPiece) -> None:
        self._pieces[len(piece.ids)].append(piece)
        self._counts[len(piece.ids)] += 1
        self.size += 1

    def drain(self, max_slack: int) -> Iterator[list[DocumentPiece]]:
        for length in reversed(range(self._capacity)):
            while self._counts[length]:
                yield self._fill_around(self._take(length), max_slack)

    def _fill_around(
        self, first_piece: DocumentPiece, max_slack: int
    ) -> list[DocumentPiece]:
        pieces = [first_piece]
        slack = self._capacity - len(first_piece.ids)
        for length, count in solve_subset_sum(self._counts, slack).items():
            pieces += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self.size:
            min_length = next(
                filter(self._counts.__getitem__, range(slack, self._capacity))
            )
            filler, remainder = self._take(min_length).cut(slack)
            pieces.append(filler)
            self.add(remainder)
        return pieces

    def _take(self, length: int) -> DocumentPiece:
        self._counts[length] -= 1
        self.size -= 1
        return self._pieces[length].pop()


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[DocumentPiece]:
    encoder = Encoder(tokenizer)
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield DocumentPiece(
                doc_id, len(token_ids) + 1, 0, np.concatenate([token_ids, end_token])
            )


def _build_sequence(pieces: list[DocumentPiece], capacity: int, pad_id: int) -> dict:
    placements, n_tokens = [], 0
    for piece in pieces:
        placements.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    n_pads = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    token_ids = (
        b"".join(piece.ids for piece in pieces)
        + pad_id.to_bytes(TOKEN_ID_BYTES, "little") * n_pads
    )
    return {"n_tokens": n_tokens, "token_ids": token_ids, "pieces": placements}
