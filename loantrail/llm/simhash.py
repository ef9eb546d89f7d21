"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Split 64 bits into ``b`` blocks. Two fingerprints within Hamming distance ``k`` agree on at least
``b - k`` blocks, so grouping by every such combination of blocks puts each near-duplicate pair in
a common bucket (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).

Identical fingerprints are deduplicated first. Oversized buckets, which occur when there are many
near duplicates, are repeatedly split in the same way on the bits that vary within the bucket until
they are small enough. Buckets are never truncated, so no edge is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from loantrail.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    select_keyed_texts,
    join_findings,
)
from loantrail.llm.groups import rebatch_by_group
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.llm.workers import release_memory
from loantrail.operators.frames import aggregate, union
from loantrail.operators.linkage import connected_components
from loantrail.operators.skew import left_join_lookup, with_group_totals

SEED = 42

_FINGERPRINT_BITS = 64
_MATCHING_BLOCKS = 3
_SHINGLES_PER_BATCH = 1 << 16
_MEMBERS_PER_BATCH = 1 << 14


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest document id in the connected component, or null if all of its ids are null.
    ``bucket_limit`` bounds the work per bucket and has no effect on the result.

    Null, empty and blank texts have fingerprint zero and are compared like any other. Rows that
    share an id are connected only if their texts are near duplicates. Other columns are ignored.
    """
    return _find_connected_components(
        docs, shingle_words, max_distance, bucket_limit
    ).selectExpr(
        f"nullif(doc_key, {MAX_DOC_ID}) AS doc_id",
        "fingerprint",
        f"nullif(leader.doc_key, {MAX_DOC_ID}) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 256,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    A row with the smallest id is kept, even when ids are duplicated or null.
    """
    members_df = _find_connected_components(
        docs, shingle_words, max_distance, bucket_limit
    )
    leaders_df = join_findings(
        docs, members_df.select("leader.*").distinct(), "left_semi"
    )
    return leaders_df.dropDuplicates(DOC_KEY_COLUMNS).select("row.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(coalesce(text, lit("")).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[i : i + _SHINGLES_PER_BATCH] for i in range(start, start + width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _find_connected_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key as ``leader``."""
    if shingle_words < 1 or max_distance < 0 or bucket_limit < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and 1 <= 2 ** max_distance <= bucket_limit"
        )
    with ScratchDirectory(docs.sparkSession) as scratch:
        fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
        members_df = scratch.table(
            select_keyed_texts(docs).select(*DOC_KEY_COLUMNS, fingerprint_col)
        )
        buckets_df = _build_candidate_buckets(
            members_df.select("fingerprint").distinct(),
            max_distance,
            bucket_limit,
            scratch,
        )
        edges_df = scratch.table(_find_spanning_edges(buckets_df, max_distance))
        roots_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        with_root_df = left_join_lookup(
            members_df, roots_df, ["fingerprint"]
        ).selectExpr(
            *DOC_KEY_COLUMNS, "fingerprint", "coalesce(parent, fingerprint) AS root"
        )
        key_sql = ", ".join(DOC_KEY_COLUMNS)
        with_leader_df = with_group_totals(
            with_root_df, "root", key_sql, leader=("min", f"struct({key_sql})")
        )
        return materialise(with_leader_df.drop("root"))


def _build_block_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of blocks that near duplicates may share."""
    n_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, _MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_buckets(
    fingerprints_df: DataFrame, max_distance: int, limit: int, scratch: ScratchDirectory
) -> DataFrame:
    """Build buckets of two to ``limit`` fingerprints so that every near-duplicate pair shares one.

    Each pass splits oversized buckets on at least one more varying bit, so few passes are needed.
    """
    initial_masks = ", ".join(f"{mask}L" for mask in _build_block_masks(max_distance))
    varying_bits = (
        f"filter(sequence(0, {_FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    split_masks = f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter({varying_bits}, (bit, rank) -> rank % {max_distance + 1} = block),
        0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""

    pending_df = fingerprints_df.selectExpr(
        "fingerprint", "0L AS bucket", f"array({initial_masks}) AS masks"
    )
    completed_dfs = []
    while not completed_dfs or not pending_df.isEmpty():
        bucketed_df = pending_df.selectExpr(
            "fingerprint", "bucket", "explode(masks) AS mask"
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        bucket_stats_df = aggregate(
            bucketed_df,
            ["bucket"],
            size="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        bucket_masks_df = bucket_stats_df.filter("size > 1").selectExpr(
            "bucket", f"if(size > {limit}, {split_masks}, NULL) AS masks"
        )
        candidates_df = scratch.table(
            bucketed_df.join(scratch.table(bucket_masks_df), "bucket")
        )
        completed_dfs.append(candidates_df.filter("masks IS NULL").drop("masks"))
        pending_df = candidates_df.filter("masks IS NOT NULL")
    return union(completed_dfs)


def _find_spanning_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Verify Hamming distances within buckets, emitting only spanning forest edges per batch."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", _MEMBERS_PER_BATCH):
            fingerprints = batch["fingerprint"].to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                batch["bucket"].to_numpy(), fingerprints, max_distance
            ):
                roots = _union_components(
                    roots, node_indices[left], node_indices[right]
                )
            has_parent = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )

    partitioned_df = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(find_edges, "node long, parent long").distinct()


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of near duplicates in the same bucket, by increasing index offset."""
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        yield matches, matches + offset
        offset += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge pairs by union-find, compressing each path to its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
