"""Enrich customers with segment and region from the customer master table."""

from __future__ import annotations

from pyspark.sql import DataFrame

UNKNOWN = "UNKNOWN"


def _normalise_code(code_col: str) -> str:
    return f"coalesce(nullif(upper(trim({code_col})), ''), '{UNKNOWN}')"


def with_segment_and_region(
    customers_df: DataFrame, borrowers_df: DataFrame
) -> DataFrame:
    """Add normalised ``segment`` and ``region_code`` to rows already aggregated per customer.

    The master table grows with the portfolio, so broadcasting is left to Spark's size threshold.
    """
    return customers_df.join(borrowers_df, "customer_id", "left").selectExpr(
        *customers_df.columns,
        f"{_normalise_code('segment_code')} AS segment",
        f"{_normalise_code('region_code')} AS region_code",
    )
