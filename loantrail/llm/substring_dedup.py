"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows must reach the same shard
regardless of how documents are partitioned, so sharding is content-based. A window's *anchor*
(minimizer) is the smallest hash among its substrings of about half its length, and consecutive
windows with the same anchor are shuffled as one *fragment*. Fragments with a unique anchor cannot
match and are filtered out. Identical texts are searched once, under their smallest document id.

Each shard's fragments are concatenated and indexed by a suffix array. A run of suffixes with long
enough common prefixes is one duplicated window, which is kept in the run's lowest-id document.

Hot anchors are salted across many shards. The few windows retained in each shard are compared in a
second pass, keyed by their own bytes, so the result is exact and shards stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from loantrail.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    get_bytes_and_offsets,
    select_keyed_texts,
    concat_ranges,
    join_findings,
)
from loantrail.llm.groups import find_duplicate_key_records, rebatch_by_group
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.llm.suffix_array import (
    compute_permuted_lcp,
    suffix_array,
    read_uint64_windows,
)
from loantrail.operators.frames import aggregate
from loantrail.operators.sizing import estimate_num_partitions, widened
from loantrail.operators.skew import broadcast_if_small, left_join_lookup

_FRAGMENT_DTYPE = np.dtype(
    [("key", "i8"), ("version", "i8"), ("start", "i4"), ("windows", "i1")]
)
_MATCHES_SCHEMA = "doc_key long, version long, start int, end int, fragment binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_TASK = 1 << 26


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_fragments: int = 65_536,
    hot_anchor: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also
    occurs in the input text of a document with a smaller id. Repeats within one document are kept.
    ``spans`` are the maximal removed ranges, as ``start`` and exclusive ``end``. They may split a
    multibyte character, which is why ``kept`` is binary.

    ``shard_fragments`` bounds a task's memory, and anchors that occur more than ``hot_anchor``
    times are salted. Neither has an effect on the result.

    Null text is treated as empty. Null ids sort last, and rows that share an id are not
    deduplicated against each other. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = select_keyed_texts(docs).selectExpr(
        *DOC_KEY_COLUMNS, "binary(text) AS text"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        digests_df = scratch.table(
            texts_df.selectExpr(
                *DOC_KEY_COLUMNS,
                "octet_length(text) AS n_bytes",
                "sha2(text, 256) AS digest",
            )
        ).filter(f"n_bytes >= {min_bytes}")
        n_bytes = digests_df.selectExpr("sum(n_bytes)").first()[0] or 0
        duplicates_df = scratch.table(_find_exact_duplicate_spans(digests_df))
        originals_df = texts_df.join(
            broadcast_if_small(duplicates_df.select("version")), "version", "left_anti"
        )
        with ScratchDirectory(docs.sparkSession) as anchor_scratch:
            fragments = scratch.table(
                _find_candidate_fragments(
                    originals_df, n_bytes, min_bytes, hot_anchor, anchor_scratch
                )
            )
        first_pass_df = scratch.table(_matches(fragments, min_bytes, shard_fragments))
        unresolved_df = first_pass_df.filter("fragment IS NOT NULL").selectExpr(
            "hash(fragment) AS key",
            "false AS spread",
            *DOC_KEY_COLUMNS,
            "start",
            "fragment",
        )
        spans_df = first_pass_df.filter("fragment IS NULL").union(
            _matches(unresolved_df, min_bytes, shard_fragments)
        )
        n_tasks = _estimate_task_count(first_pass_df, n_bytes)
        doc_spans_df = materialise(
            _collect_by_document(
                spans_df.union(duplicates_df),
                n_tasks,
                DOC_KEY_COLUMNS,
                spans="struct(start, end)",
            )
        )

    joined_df = join_findings(
        docs.select("doc_id", "text"), widened(doc_spans_df, n_tasks, *DOC_KEY_COLUMNS)
    ).selectExpr(
        "row.doc_id",
        "binary(coalesce(row.text, '')) AS text",
        "coalesce(spans, array()) AS spans",
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    deduplicated_df = joined_df.select(
        "doc_id", n_bytes, _remove_spans(col("text"), col("spans")).alias("cut")
    )
    return deduplicated_df.select("doc_id", "n_bytes", "cut.*")


def _find_exact_duplicate_spans(digests_df: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of a document with a smaller id."""
    first_docs_df = aggregate(
        digests_df, ["digest"], first="min(doc_key)", n="count(*)"
    ).filter("n > 1")
    duplicates_df = left_join_lookup(digests_df, first_docs_df, ["digest"]).filter(
        "doc_key > first"
    )
    return duplicates_df.selectExpr(
        *DOC_KEY_COLUMNS, "0 AS start", "n_bytes AS end", "binary(NULL) AS fragment"
    )


def _estimate_task_count(pieces: DataFrame, n_bytes: int) -> int:
    """Estimate the tasks needed to join the stored ``pieces`` to their source texts."""
    return max(
        estimate_num_partitions(pieces), math.ceil(n_bytes / _TEXT_BYTES_PER_TASK)
    )


def _collect_by_document(
    df: DataFrame, n_tasks: int, key: list[str], **value_exprs: str
) -> DataFrame:
    """Repartition by document and collect the distinct values of each expression.

    A document's rows are scattered across partitions, so map-side aggregation would not help.
    """
    aggregations = {name: f"collect_set({expr})" for name, expr in value_exprs.items()}
    return aggregate(widened(df, n_tasks, *key), key, **aggregations)


def _find_candidate_fragments(
    texts_df: DataFrame,
    n_bytes: int,
    min_bytes: int,
    hot_anchor: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the fragments that may contain a duplicate window, with their shard ``key``."""
    expected_fragments = 2 * n_bytes / (_count_anchor_candidates(min_bytes) + 1)
    locations_df = scratch.table(
        find_duplicate_key_records(
            texts_df,
            lambda batch: _locate_fragments(batch, min_bytes),
            _FRAGMENT_DTYPE,
            expected_fragments,
        )
    )
    # Using sqrt(n) salts balances group sizes between the first and second passes.
    hot_counts_df = aggregate(locations_df, ["key"], n="count(*)").filter(
        f"n > {hot_anchor}"
    )
    salts_df = scratch.table(hot_counts_df.selectExpr("key", "ceil(sqrt(n)) AS salts"))

    n_tasks = _estimate_task_count(locations_df, n_bytes)
    doc_locations_df = _collect_by_document(
        locations_df, n_tasks, ["version"], places="struct(start, windows, key)"
    )
    fragments = texts_df.join(doc_locations_df, "version").selectExpr(
        *DOC_KEY_COLUMNS, "text", "inline(sort_array(places))"
    )
    fragments = fragments.selectExpr(
        *DOC_KEY_COLUMNS,
        "key",
        "start",
        f"substring(text, start + 1, windows + {min_bytes - 1}) AS fragment",
    ).filter(f"length(fragment) >= {min_bytes}")
    return fragments.join(broadcast_if_small(salts_df), "key", "left").selectExpr(
        "hash(key, pmod(xxhash64(doc_key, start), salts)) AS key",
        "salts IS NOT NULL AS spread",
        *DOC_KEY_COLUMNS,
        "start",
        "fragment",
    )


def _count_anchor_words(min_bytes: int) -> int:
    return max(1, min_bytes // 16)


def _count_anchor_candidates(min_bytes: int) -> int:
    return min_bytes - 8 * _count_anchor_words(min_bytes) + 1


def _locate_fragments(batch: pa.RecordBatch, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield the anchors and positions of a batch's fragments; each window is in exactly one."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    boundaries = np.unique(np.concatenate([offsets, offsets - min_bytes + 1]))
    max_windows = min(_count_anchor_candidates(min_bytes), np.iinfo(np.int8).max)
    for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_bytes - 1],
            min_bytes,
        )
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[
                slice(
                    *boundaries.searchsorted([chunk_start, chunk_start + len(anchors)])
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        n_fragments = (np.diff(run_starts, append=len(anchors)) - 1) // max_windows + 1
        starts = np.repeat(run_starts, n_fragments) + max_windows * concat_ranges(
            np.zeros_like(run_starts), n_fragments
        )

        doc_indices = offsets.searchsorted(chunk_start + starts, side="right") - 1
        locations = np.empty(len(starts), _FRAGMENT_DTYPE)
        locations["key"] = anchors[starts].view(np.int64)
        locations["start"] = chunk_start + starts - offsets[doc_indices]
        locations["windows"] = np.diff(starts, append=len(anchors))
        locations["version"] = batch["version"].to_numpy()[doc_indices]
        yield locations.compress(
            chunk_start + starts + min_bytes <= offsets[doc_indices + 1]
        )


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of the window starting at each position."""
    words = read_uint64_windows(data)
    words *= _HASH_MULTIPLIER
    words ^= words >> 32
    n_words = _count_anchor_words(min_bytes)
    n_candidates = _count_anchor_candidates(min_bytes)
    hashes = np.zeros(len(data) - 8 * n_words + 1, np.uint64)
    for word_index in range(n_words):
        hashes += words[8 * word_index :][: len(hashes)]
        hashes *= _HASH_MULTIPLIER
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _matches(fragments: DataFrame, min_bytes: int, shard_fragments: int) -> DataFrame:
    """Return spans to remove and, with ``fragment`` set, the windows that need a second pass."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, "key", shard_fragments):
            if candidates := _filter_cross_document_anchors(shard):
                yield from _search_shard(candidates, min_bytes)

    partitioned_df = widened(fragments, estimate_num_partitions(fragments), "key")
    return partitioned_df.sortWithinPartitions("key").mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )


def _filter_cross_document_anchors(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Drop unsalted anchors found in only one document, since repeats within it are kept."""
    keys = shard["key"].to_numpy()
    doc_keys = shard["doc_key"].to_numpy()
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_shared = np.minimum.reduceat(doc_keys, group_starts) < np.maximum.reduceat(
        doc_keys, group_starts
    )
    is_salted = shard["spread"].to_numpy(zero_copy_only=False)
    return shard.filter(
        np.repeat(is_shared, np.diff(group_starts, append=len(keys))) | is_salted
    )


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    doc_keys = shard["doc_key"].to_numpy()
    starts = shard["start"].to_numpy()
    fragments = shard["fragment"].dictionary_encode()
    fragment_indices = fragments.indices.to_numpy()
    data, offsets = get_bytes_and_offsets(fragments.dictionary)
    n_windows = np.diff(offsets) - min_bytes + 1

    # Index identical fragments only once, under their smallest document id.
    fragment_first_docs = np.full(len(n_windows), MAX_DOC_ID)
    np.minimum.at(fragment_first_docs, fragment_indices, doc_keys)
    position_doc_keys = np.full(len(data), MAX_DOC_ID)
    position_doc_keys[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        fragment_first_docs, n_windows
    )
    window_first_docs = _find_first_doc_per_window(data, position_doc_keys, min_bytes)

    row_indices = np.repeat(np.arange(len(shard)), n_windows[fragment_indices])
    window_starts = concat_ranges(
        offsets[fragment_indices], n_windows[fragment_indices]
    )
    is_duplicate = window_first_docs[window_starts] < doc_keys[row_indices]
    doc_shifts = starts - offsets[fragment_indices]

    def build_spans(
        first: np.ndarray, last: np.ndarray, fragment: pa.Array
    ) -> pa.RecordBatch:
        shift = doc_shifts[row_indices[first]]
        columns = {
            name: shard[name].take(row_indices[first]) for name in DOC_KEY_COLUMNS
        }
        columns["start"] = (window_starts[first] + shift).astype(np.int32)
        columns["end"] = (window_starts[last] + shift + min_bytes).astype(np.int32)
        return pa.record_batch({**columns, "fragment": fragment})

    # All windows in a fragment overlap, so its duplicate windows merge into a single span.
    duplicates = np.flatnonzero(is_duplicate)
    row_offsets = np.flatnonzero(
        np.diff(row_indices[duplicates], prepend=-1, append=-1)
    )
    first = duplicates[row_offsets[:-1]]
    last = duplicates[row_offsets[1:] - 1]
    yield build_spans(first, last, pa.nulls(len(first), pa.binary()))

    unresolved = np.flatnonzero(
        ~is_duplicate & shard["spread"].to_numpy(zero_copy_only=False)[row_indices]
    )
    window_bytes = data[window_starts[unresolved, None] + np.arange(min_bytes)]
    window_array = pa.Array.from_buffers(
        pa.binary(min_bytes), len(unresolved), [None, pa.py_buffer(window_bytes)]
    )
    yield build_spans(unresolved, unresolved, window_array.cast(pa.binary()))


def _find_first_doc_per_window(
    data: np.ndarray, position_doc_keys: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return, for each position, the smallest document id containing the window starting there."""
    suffixes = suffix_array(data)
    run_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffixes)[suffixes] < min_bytes
    )
    run_first_docs = np.minimum.reduceat(position_doc_keys[suffixes], run_starts)
    window_first_docs = np.empty_like(position_doc_keys)
    window_first_docs[suffixes] = np.repeat(
        run_first_docs, np.diff(run_starts, append=len(data))
    )
    return window_first_docs


def _remove_spans(text: Column, spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in a struct with the remaining bytes."""

    @arrow_udf("struct<spans: array<struct<start: long, end: long>>, kept: binary>")
    def merge_and_remove(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        doc_indices = span_lists.value_parent_indices().to_numpy()
        # Pad by one position between documents so that spans never merge across documents.
        starts, ends = (
            np.sort(
                span_lists.flatten().field(name).to_numpy()
                + offsets[doc_indices]
                + doc_indices
            )
            for name in ("start", "end")
        )
        is_new_span = starts > np.append(-1, ends)[:-1]
        doc_indices = doc_indices[is_new_span]
        starts = starts[is_new_span] - doc_indices
        ends = ends[np.roll(is_new_span, -1)] - doc_indices

        span_offsets = doc_indices.searchsorted(np.arange(len(offsets)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        retained_offsets = (
            offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        buffers = [
            None,
            pa.py_buffer(retained_offsets.astype(np.int32)),
            pa.py_buffer(retained_bytes),
        ]
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans),
                pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            ],
            ["spans", "kept"],
        )

    return merge_and_remove(text, spans)
