"""Means, dispersion and co-moments for all column pairs, using pairwise-complete rows.

A built-in aggregate per pair would mean thousands of aggregates per row. Instead, each task uses
matrix multiplication to emit one partial summary per pair, and Spark merges the summaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from loantrail.operators.frames import aggregate, add_columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns with a smaller range are treated as constant, to allow for floating-point noise.
MIN_RANGE = 1e-8

_SUMMARY_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, min_b double, max_a double, max_b double"
)


class _Moments:
    """Running moments; entry [a, b] describes column a over rows where a and b are both non-null."""

    def __init__(self, width: int):
        self.n, self.mean, self.squares, self.products = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        """Update the moments with new rows, grouped into blocks by missing-value pattern."""
        null_masks = np.packbits(np.isnan(values), axis=1)
        order = np.lexsort(null_masks.T)
        block_starts = (
            np.flatnonzero(
                (null_masks[order[1:]] != null_masks[order[:-1]]).any(axis=1)
            )
            + 1
        )
        for block in np.split(values[order], block_starts):
            self._add_block(block)

    def _add_block(self, block: np.ndarray) -> None:
        """Merge a block's centred sums (Chan, Golub and LeVeque, 1979).

        Centring keeps the update numerically stable for very large values.
        """
        present = ~np.isnan(block[0])
        pair_mask = np.outer(present, present)
        block = np.where(present, block, 0.0)
        mean = block.mean(axis=0)
        centred = block - mean
        products = centred.T @ centred

        block_counts = len(block) * pair_mask
        weight = block_counts / np.maximum(self.n + block_counts, 1)
        delta = mean[:, None] - self.mean
        self.squares += (
            np.diag(products)[:, None] * pair_mask + delta**2 * self.n * weight
        )
        self.products += products + delta * delta.T * self.n * weight
        self.mean += delta * weight
        self.n += block_counts
        np.minimum(self.low, block.min(axis=0)[:, None], out=self.low, where=pair_mask)
        np.maximum(
            self.high, block.max(axis=0)[:, None], out=self.high, where=pair_mask
        )

    def summary(self) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(self.n))
        return pa.record_batch(
            {
                "a": a.astype("int32"),
                "b": b.astype("int32"),
                "n": self.n[a, b].astype("int64"),
                "mean_a": self.mean[a, b],
                "mean_b": self.mean[b, a],
                "squares_a": self.squares[a, b],
                "squares_b": self.squares[b, a],
                "products": self.products[a, b],
                "min_a": self.low[a, b],
                "min_b": self.low[b, a],
                "max_a": self.high[a, b],
                "max_b": self.high[b, a],
            }
        )


def _summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in filter(len, batches):
        moments = moments or _Moments(batch.num_columns)
        moments.add(
            np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        )
    if moments:
        yield moments.summary()


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each index pair ``a <= b`` in ``columns`` with at least one complete row.

    Each output row holds the pair's count ``n``, means, ranges, sums of squared deviations
    (``squares_a``, ``squares_b``) and sum of cross-products of deviations (``products``).
    """
    doubles_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    pair_window = "OVER (PARTITION BY a, b)"
    partial_moments_df = add_columns(
        doubles_df.mapInArrow(_summarise_batches, _SUMMARY_SCHEMA),
        shift_a=f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window}",
        shift_b=f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window}",
    )
    return aggregate(
        partial_moments_df,
        ["a", "b"],
        n="sum(n)",
        mean_a="sum(n * mean_a) / sum(n)",
        mean_b="sum(n * mean_b) / sum(n)",
        range_a="max(max_a) - min(min_a)",
        range_b="max(max_b) - min(min_b)",
        squares_a="sum(squares_a + n * shift_a * shift_a)",
        squares_b="sum(squares_b + n * shift_b * shift_b)",
        products="sum(products + n * shift_a * shift_b)",
    )
