"""Distributed order statistics for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.sizing import estimate_num_partitions
from loantrail.operators.skew import broadcast_if_small
from loantrail.sources.scratch import checkpoint


def _preceding_sum_sql(
    weight_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)} {frame}"
    return f"coalesce(sum({weight_col}) OVER ({window}), 0)"


def compute_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_expr: str, /, **fractions: float
) -> DataFrame:
    """Compute the non-null count ``n`` and the named exact percentiles for each group.

    Percentiles are linearly interpolated between adjacent values.
    """
    values_df = df.selectExpr(*group_cols, f"double({value_expr}) AS value").filter(
        "value IS NOT NULL"
    )
    counts_df = aggregate(values_df, [*group_cols, "value"], hits="count(*)")

    def value_at_sql(position: str) -> str:
        return f"max(value) FILTER (WHERE hits_below <= {position})"

    def percentile_sql(fraction: float) -> str:
        position = f"{fraction!r}D * (hits_total - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return aggregate(
        with_running_totals(counts_df, group_cols, ["value"], ["hits"]),
        group_cols,
        n="sum(hits)",
        **{name: percentile_sql(fraction) for name, fraction in fractions.items()},
    )


def with_running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    split_ties_by: str | None = None,
) -> DataFrame:
    """Add the exclusive running sum ``<weight>_below`` and the group total ``<weight>_total``.

    ``counts_df`` must be unique on ``group_cols`` and ``order_cols``, so aggregate ties first,
    which also removes skew. Rows are range-partitioned evenly and each range is summed separately,
    so the window over the whole group processes only one subtotal per range.

    With ``split_ties_by``, rows may tie on a single order column without being aggregated. Tied
    rows get the same sums, and ``split_ties_by`` distributes large ties across multiple ranges.
    """
    if split_ties_by:
        (value_col,) = order_cols
        return _running_totals_with_ties(
            counts_df, group_cols, value_col, weight_cols, split_ties_by
        )
    range_key = [*group_cols, "range_no"]
    # Range bounds are sampled, so checkpoint to give both downstream branches the same ranges.
    ranged_df = checkpoint(
        add_columns(
            counts_df.repartitionByRange(*group_cols, *order_cols),
            range_no="spark_partition_id()",
        )
    )
    subtotals_df = aggregate(
        ranged_df, range_key, **{weight: f"sum({weight})" for weight in weight_cols}
    )
    offsets_df = subtotals_df.selectExpr(
        *range_key,
        *(
            f"{_preceding_sum_sql(w, group_cols, ['range_no'])} AS {w}_offset"
            for w in weight_cols
        ),
        *(
            f"sum({w}) OVER (PARTITION BY {', '.join(group_cols)}) AS {w}_total"
            for w in weight_cols
        ),
    )
    return ranged_df.join(offsets_df, range_key).selectExpr(
        *counts_df.columns,
        *(
            f"{w}_offset + {_preceding_sum_sql(w, range_key, order_cols)} AS {w}_below"
            for w in weight_cols
        ),
        *(f"{w}_total" for w in weight_cols),
    )


def _running_totals_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    split_by: str,
) -> DataFrame:
    """Compute exclusive running sums when tied values may span multiple ranges.

    Each sum is the cumulative weight through the end of the row's range, minus the part of it
    from values greater than or equal to the row's value.
    """
    range_key = [*group_cols, "range_no"]
    n_partitions = estimate_num_partitions(df)
    ranged_df = df.repartitionByRange(n_partitions, *group_cols, value_col, split_by)
    numbered_df = add_columns(
        ranged_df, range_no="spark_partition_id()"
    ).repartitionById(n_partitions, "range_no")
    desc_window = (
        f"OVER (PARTITION BY {', '.join(range_key)} ORDER BY {value_col} DESC)"
    )
    # Range bounds are sampled, so checkpoint to give both downstream branches the same ranges.
    cumulative_df = checkpoint(
        add_columns(
            numbered_df,
            **{f"{w}_at_least": f"sum({w}) {desc_window}" for w in weight_cols},
        )
    )
    offsets_df = checkpoint(
        _range_offsets_with_ties(cumulative_df, group_cols, value_col, weight_cols)
    )

    def sum_below_sql(w: str) -> str:
        preceding_ties = f"if({value_col} = lowest, {w}_carried, 0)"
        return (
            f"if({value_col} IS NULL, 0, {w}_to_end - {w}_at_least - {preceding_ties})"
        )

    return cumulative_df.join(broadcast_if_small(offsets_df), range_key).selectExpr(
        *df.columns,
        *(f"{sum_below_sql(w)} AS {w}_below" for w in weight_cols),
        *(f"{w}_total" for w in weight_cols),
    )


def _range_offsets_with_ties(
    cumulative_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Compute the offsets for each group and range.

    ``<weight>_carried`` is the weight of rows in earlier ranges that tie with this range's minimum.
    """
    range_key = [*group_cols, "range_no"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    subtotals_df = aggregate(
        cumulative_df,
        range_key,
        lowest=f"min({value_col})",
        highest=f"max({value_col})",
        **{w: f"sum({w})" for w in weight_cols},
        **{f"{w}_top": f"max_by({w}_at_least, {value_col})" for w in weight_cols},
    )
    tie_window = f"OVER ({partition_clause}, highest ORDER BY range_no)"
    ties_df = add_columns(
        subtotals_df, **{f"{w}_tied": f"sum({w}_top) {tie_window}" for w in weight_cols}
    )
    range_window = f"OVER ({partition_clause} ORDER BY range_no)"
    continues_tie = f"lowest = lag(highest) {range_window}"
    return ties_df.selectExpr(
        *range_key,
        "lowest",
        *(
            f"if({continues_tie}, lag({w}_tied) {range_window}, 0) AS {w}_carried"
            for w in weight_cols
        ),
        *(f"sum({w}) {range_window} AS {w}_to_end" for w in weight_cols),
        *(f"sum({w}) OVER ({partition_clause}) AS {w}_total" for w in weight_cols),
    )
