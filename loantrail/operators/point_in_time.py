"""Point-in-time (as-of) join of events to the latest preceding monthly snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loantrail.functions.months import month_end_after, monthly_window
from loantrail.operators.frames import add_columns


def join_as_of(
    events_df: DataFrame, date_col: str, monthly_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each event to its customer's latest month-end row strictly before ``date_col``.

    The range condition is evaluated only on distinct customer-months, at most one per customer
    and calendar month. The events, which may be skewed by customer, are then joined to the result
    with a plain equi-join whose skewed partitions adaptive query execution (AQE) can split.
    """
    events_df = add_columns(events_df, known_until=month_end_after(date_col, -1))
    lookup_keys_df = events_df.select("customer_id", "known_until").distinct()
    lookup_df = (
        add_columns(
            monthly_df, next_month=f"lead(snapshot_date) OVER ({monthly_window()})"
        )
        .join(lookup_keys_df, "customer_id")
        .filter(
            "snapshot_date <= known_until AND (next_month IS NULL OR next_month > known_until)"
        )
    )
    return events_df.join(lookup_df, ["customer_id", "known_until"], how).drop(
        "known_until", "next_month"
    )
