"""Exact decile binning of features in long format (``feature_no``, ``value``)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loantrail.catalogue import FEATURES
from loantrail.functions.arithmetic import flag
from loantrail.operators.frames import aggregate, add_columns, melt
from loantrail.operators.ranking import with_running_totals

N_BANDS = 10
NULL_BAND = -1
DECIMALS = 6


def comparable(name: str) -> str:
    """Return SQL for a feature, rounding doubles so floating-point noise does not affect equality."""
    return (
        f"round({name}, {DECIMALS})" if FEATURES[name].data_type == "double" else name
    )


def melt_comparable_values(
    df: DataFrame, keys: Sequence[str], feature_names: Iterable[str]
) -> DataFrame:
    return melt(df, keys, map(comparable, feature_names))


def compute_decile_cuts(counts_df: DataFrame, weight_col: str) -> DataFrame:
    """Return one row per feature with its distinct decile cut points in the ascending array ``cuts``.

    ``counts_df`` has one row per feature and value, with its frequency in ``weight_col``.
    """
    non_null_df = counts_df.filter("value IS NOT NULL").select(
        "feature_no", "value", weight_col
    )
    ranked_df = with_running_totals(
        non_null_df, ["feature_no"], ["value"], [weight_col]
    )

    def build_decile_expr(cumulative_count: str) -> str:
        return f"least({N_BANDS - 1}, {N_BANDS} * ({cumulative_count}) div {weight_col}_total)"

    below_col = f"{weight_col}_below"
    cuts_df = ranked_df.filter(
        f"{build_decile_expr(f'{below_col} + {weight_col}')} > {build_decile_expr(below_col)}"
    )
    return aggregate(cuts_df, ["feature_no"], cuts="sort_array(collect_list(value))")


def with_band(values_df: DataFrame, cuts_df: DataFrame) -> DataFrame:
    """Add ``band``, the number of the feature's cut points below the value.

    ``cuts_df`` is broadcast because it has at most one row of nine numbers per catalogue feature.
    """
    cuts_below = " + ".join(
        flag(f"get(cuts, {idx}) < value") for idx in range(N_BANDS - 1)
    )
    joined_df = values_df.join(broadcast(cuts_df), "feature_no", "left")
    return add_columns(
        joined_df, band=f"if(value IS NULL, {NULL_BAND}, {cuts_below})"
    ).drop("cuts")
