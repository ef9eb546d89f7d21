"""Scale shuffle partition counts with input size to keep per-task memory bounded.

For aggregations and windows, adaptive query execution (AQE) can only coalesce partitions. With a
fixed partition count, their hash tables and sorts grow with the input until they spill.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loantrail.operators.frames import aggregate, add_columns

ROWS_PER_TASK = 500_000

# To keep all cores busy, partitions may shrink to this fraction of ROWS_PER_TASK.
_MIN_LOAD_FRACTION = 1 / 16
# Shuffle keys are hash-partitioned, so each task needs several to balance the load.
_PARTS_PER_TASK = 8


def estimate_num_partitions(
    df: DataFrame, n_rows: int | None = None, copies: int = 1
) -> int:
    """Estimate the number of partitions needed. Triggers a count unless ``n_rows`` is given.

    ``copies`` is the number of copies of its rows a task holds across hash tables and sorts.
    """
    base_partitions = (df.count() if n_rows is None else n_rows) / ROWS_PER_TASK
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions; with one, Spark would run all downstream steps in one task too.
    return math.ceil(
        max(
            2,
            base_partitions * copies,
            min(cores, base_partitions / _MIN_LOAD_FRACTION),
        )
    )


def max_rows_per_shuffle_key(copies: int = 1) -> float:
    """Return the maximum number of rows that can share a shuffle key without causing skew."""
    return ROWS_PER_TASK / copies / _PARTS_PER_TASK


def spread(
    df: DataFrame, *key: str, n_rows: int | None = None, copies: int = 1
) -> DataFrame:
    """Repartition by ``key``, estimating the partition count from the number of rows."""
    return df.repartition(estimate_num_partitions(df, n_rows, copies), *key)


def widened(df: DataFrame, min_partitions: int, *key: str) -> DataFrame:
    """Repartition by ``key`` using the session's partition count, or ``min_partitions`` if larger."""
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(min_partitions, *key)
    return df.repartition(*key)


def repartition_by_group(df: DataFrame, key: Sequence[str], salt_by: str) -> DataFrame:
    """Repartition a few large groups by ``key`` and a salt column ``part`` hashed from ``salt_by``.

    Grouping by the key, ``part`` and any other columns then needs no further shuffle.
    """
    n_rows, max_group_size = 0, 1
    if not df.isStreaming:
        group_sizes_df = aggregate(df, key, n="count(*)")
        n_rows, max_group_size = group_sizes_df.selectExpr(
            "coalesce(sum(n), 0)", "coalesce(max(n), 1)"
        ).first()
    n_salts = math.ceil(max_group_size * _PARTS_PER_TASK / ROWS_PER_TASK)
    salted_df = add_columns(df, part=f"pmod(xxhash64({salt_by}), {n_salts})")
    return spread(salted_df, *key, "part", n_rows=n_rows)
