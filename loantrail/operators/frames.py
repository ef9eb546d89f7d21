"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def add_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add the named SQL expressions as columns."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))


def explode_distinct_sql(numbers: Iterable[int]) -> str:
    """Build a SQL expression that explodes each row into one row per distinct number."""
    return f"explode(array({', '.join(map(str, sorted(set(numbers))))}))"


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def melt(df: DataFrame, keys: Sequence[str], value_exprs: Iterable[str]) -> DataFrame:
    """Unpivot to long format, returning the keys, ``feature_no`` and a double ``value``.

    Features are identified by index, which is cheaper to hash and shuffle than a name.
    """
    casts_sql = ", ".join(f"double({expr})" for expr in value_exprs)
    # Project first so that the explode gets a narrow row and stays in whole-stage codegen.
    # The array is never empty; posexplode_outer only stops Catalyst from evaluating it a second
    # time for an emptiness check.
    array_df = df.selectExpr(*keys, f"array({casts_sql}) AS listed")
    return array_df.selectExpr(*keys, "posexplode_outer(listed) AS (feature_no, value)")


def feature_name_sql(
    feature_names: Iterable[str], index_expr: str = "feature_no"
) -> str:
    """Build a SQL expression that looks up a feature's name by its index in ``feature_names``."""
    return f"array({', '.join(map(repr, feature_names))})[{index_expr}]"
