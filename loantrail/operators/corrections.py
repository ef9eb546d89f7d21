"""Apply late-arriving upserts (``U``) and deletes (``D``) to individual contract-months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loantrail.functions.months import snapshot_date_in
from loantrail.operators.contracts import (
    CUSTOMER_MONTH_KEY,
    filter_active_rows,
    collect_snapshot_dates,
)
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.skew import semi_join, anti_join
from loantrail.sources.schemas import LOAN_COLUMNS

CORRECTION_KEY = ("snapshot_date", "instr_nbr")
IS_VALID_CHANGE_TYPE = "coalesce(change_type IN ('U', 'D'), false)"

LATEST_CORRECTION_COLUMNS = {
    **LOAN_COLUMNS,
    "correction_id": "bigint",
    "change_type": "string",
}


def winning_corrections(corrections: DataFrame, /, **aggregates: str) -> DataFrame:
    """Return the latest correction per contract-month, breaking ties by highest ``correction_id``.

    ``aggregates`` are computed over all of the contract-month's corrections with a valid change type.
    """
    payload_cols = ", ".join(
        name for name in LATEST_CORRECTION_COLUMNS if name not in CORRECTION_KEY
    )
    latest_df = aggregate(
        corrections.filter(IS_VALID_CHANGE_TYPE),
        CORRECTION_KEY,
        winner=f"max_by(struct({payload_cols}), struct(issued_at, correction_id))",
        **aggregates,
    )
    flattened_df = latest_df.selectExpr(*CORRECTION_KEY, "winner.*", *aggregates)
    return flattened_df.selectExpr(*LATEST_CORRECTION_COLUMNS, *aggregates)


def get_restated_rows(corrections: DataFrame) -> DataFrame:
    """Return the snapshot rows upserted by the corrections."""
    return corrections.filter("change_type = 'U'").selectExpr(
        *LOAN_COLUMNS, "correction_id"
    )


def apply_corrections(
    snapshots_df: DataFrame, latest_corrections_df: DataFrame
) -> DataFrame:
    """Upsert or delete each corrected contract-month in the snapshots.

    Upserted rows carry their ``correction_id``; it is null for unchanged rows.
    """
    unchanged_df = anti_join(
        snapshots_df.selectExpr(*LOAN_COLUMNS),
        latest_corrections_df.selectExpr(*CORRECTION_KEY),
    )
    return add_columns(unchanged_df, correction_id="bigint(NULL)").unionByName(
        get_restated_rows(latest_corrections_df)
    )


def get_restated_months(corrections: DataFrame) -> DataFrame:
    """Return the customer-month key of each active row upserted by the corrections."""
    return filter_active_rows(get_restated_rows(corrections)).selectExpr(
        *CUSTOMER_MONTH_KEY
    )


def get_affected_months(
    snapshots_df: DataFrame, latest_corrections_df: DataFrame
) -> DataFrame:
    """Return the customer-months that lose or gain an active row.

    A contract transfer affects both customers. Only snapshot months with corrections are scanned.
    """
    active_df = filter_active_rows(
        snapshots_df.filter(
            snapshot_date_in(collect_snapshot_dates(latest_corrections_df))
        )
    )
    removed_df = semi_join(active_df, latest_corrections_df.selectExpr(*CORRECTION_KEY))
    return (
        removed_df.selectExpr(*CUSTOMER_MONTH_KEY)
        .union(get_restated_months(latest_corrections_df))
        .distinct()
    )
