"""Batched grouping for NumPy kernels, avoiding a Python call for each of many small groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from loantrail.llm.documents import get_bytes_and_offsets
from loantrail.llm.workers import release_memory
from loantrail.operators.sizing import widened

_RECORDS_PER_BATCH = 1 << 19
_RECORDS_PER_BUCKET = 1 << 17
_BUCKETS_PER_TASK = 32


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, ending each batch with the group that hits ``target_rows``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > target_rows:
            keys = pending[key].to_numpy()
            end = np.searchsorted(keys, keys[target_rows - 1], side="right")
            if end == len(pending):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending:
        yield pending


def find_duplicate_key_records(
    source: DataFrame,
    make_records: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    record_type: np.dtype,
    expected_records: float,
) -> DataFrame:
    """Return the records generated from ``source`` whose hashed ``key`` occurs more than once.

    Intended for keys that far outnumber the input rows and are mostly unique. Records are shuffled
    as packed binary buckets of fixed expected size, and only duplicates are unpacked into rows.

    Hot keys do not cause skew: each batch sends one record per key to that key's bucket. The rest
    are already known to be duplicates, and are spread across all buckets.
    """
    n_buckets = max(1, math.ceil(expected_records / _RECORDS_PER_BUCKET))

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(
            chunk for batch in batches for chunk in make_records(batch)
        ):
            yield _pack_into_buckets(records, n_buckets)
        release_memory()

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records = get_bytes_and_offsets(bucket["records"].combine_chunks())[0].view(
            record_type
        )
        is_known_duplicate = get_bytes_and_offsets(bucket["known"].combine_chunks())[
            0
        ].view(bool)
        duplicates = records[
            is_known_duplicate | _find_duplicate_keys(records["key"])[0]
        ]
        return pa.table(
            {name: np.ascontiguousarray(duplicates[name]) for name in record_type.names}
        )

    fields = [
        (name, pa.from_numpy_dtype(record_type[name])) for name in record_type.names
    ]
    packed = source.mapInArrow(
        pack_records, "bucket long, records binary, known binary"
    )
    packed = widened(packed, math.ceil(n_buckets / _BUCKETS_PER_TASK), "bucket")
    return packed.groupBy("bucket").applyInArrow(
        select_duplicates, from_arrow_schema(pa.schema(fields))
    )


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk)
        if size >= _RECORDS_PER_BATCH:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicate keys, and the indices of all but one occurrence of each."""
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[:-1][equals_next]] = is_duplicate[order[1:][equals_next]] = True
    return is_duplicate, order[1:][equals_next]


def _pack_into_buckets(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    is_duplicate, extra_indices = _find_duplicate_keys(records["key"])
    buckets = records["key"] % n_buckets
    buckets[extra_indices] = (buckets[extra_indices] + extra_indices) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    buckets = buckets[order]
    bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(values.take(order).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]],
            "records": pack_column(records),
            "known": pack_column(is_duplicate),
        }
    )
