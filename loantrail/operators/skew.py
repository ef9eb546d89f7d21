"""Join and salting helpers for data with heavily skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from loantrail.operators.frames import aggregate, add_columns

NUM_SALTS = 1024
MAX_BROADCAST_ITEMS = 1_000_000
HOT_KEYS = 1000


def broadcast_if_small(
    df: DataFrame, items_per_row: str = "1", limit: int = MAX_BROADCAST_ITEMS
) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` items; otherwise let joins shuffle.

    Items are assumed to be small. Counting them triggers a job, so ``df`` should be materialised.
    """
    n_items = df.selectExpr(f"coalesce(sum({items_per_row}), 0)").first()[0]
    return broadcast(df) if n_items <= limit else df


def salt_hot_keys(
    df: DataFrame, key: str, salt_by: str, rows_per_salt: float
) -> tuple[DataFrame, int]:
    """Add a ``salt`` that splits only hot values of an integer key, and also return the row count.

    A fixed-size sketch detects hot keys in the same pass as the count. Its estimates affect only
    partitioning. If there are too many hot keys to list, all keys are salted.
    """
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key}, {HOT_KEYS})"
    ).first()
    hot_key_counts = {
        value: count for value, count in top_keys if count > rows_per_salt
    }
    n_salts = min(
        NUM_SALTS,
        math.ceil(max(hot_key_counts.values(), default=rows_per_salt) / rows_per_salt),
    )
    salt = F.expr(f"pmod(xxhash64({salt_by}), {n_salts})")
    if 0 < len(hot_key_counts) < HOT_KEYS:
        salt = when(
            col(key).isNull() | col(key).isin(list(hot_key_counts)), salt
        ).otherwise(0)
    return df.withColumn("salt", salt), n_rows


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``, the complement of ``semi_join``."""
    return _null_safe_join(df, keys, keys.columns, "left_anti")


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key; unmatched rows get nulls."""
    return _null_safe_join(df, lookup_df, key, "left")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, which forces the join to use its own shuffles.

    Adaptive query execution (AQE) then broadcasts ``right_df`` if it is small at runtime, and
    otherwise splits skewed partitions. It would not split them if an adjacent aggregation shared
    the partitioning.
    """
    key_aliases = {name: f"other_{name}" for name in key}
    condition = F.expr(
        " AND ".join(f"{left} <=> {right}" for left, right in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Each total is a ``(function, expression)`` pair using ``min``, ``max`` or ``sum``. Groups are
    salted by ``salt_by``; only salts present in the data are used, so small groups are not replicated.
    """
    salted_df = add_columns(df, salt=f"pmod(xxhash64({salt_by}), {NUM_SALTS})")
    subtotals_df = aggregate(
        salted_df,
        [key, "salt"],
        **{name: f"{func}({expr})" for name, (func, expr) in totals.items()},
    )
    group_window = f"OVER (PARTITION BY {key})"
    group_totals_df = subtotals_df.selectExpr(
        key,
        "salt",
        *(
            f"{func}({name}) {group_window} AS {name}"
            for name, (func, _) in totals.items()
        ),
    )
    return salted_df.join(group_totals_df, [key, "salt"]).drop("salt")
