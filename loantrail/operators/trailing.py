"""Compute trailing-window measures from monthly rows.

Each query shuffles the monthly rows once, by customer, regardless of the number of horizons.
Selected reporting months use a grouped aggregation; the full history uses sliding windows. The
input must include one month before the spans start, to compute the first month's growth.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loantrail.catalogue import (
    HORIZONS,
    MONTHLY_METRIC_NAMES,
    HORIZON_METRIC_NAMES,
    get_horizon_column_names,
)
from loantrail.functions.arithmetic import PUBLISHED_RULES, Rules
from loantrail.functions.months import (
    date_literal,
    trailing_months_window,
    previous_month_value,
    month_number,
)
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY
from loantrail.operators.frames import aggregate, explode_distinct_sql, add_columns
from loantrail.operators.span_measures import SpanMeasureSql
from loantrail.periods import Span

CUSTOMER_SPAN_KEY = (*CUSTOMER_MONTH_KEY, "period_window")


def compute_trailing_measures(
    monthly_df: DataFrame,
    spans: Iterable[Span],
    measures: Sequence[str] = HORIZON_METRIC_NAMES,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Return one row of measures per span and customer active in the span's reporting month."""
    spans = sorted(set(spans))
    measure_sql = SpanMeasureSql(measures, (span.length for span in spans), rules)
    span_structs = ", ".join(
        f"struct({month_number(date_literal(root))}, {horizon})"
        for root, horizon in spans
    )
    inputs_df = _with_aggregate_inputs(monthly_df, measure_sql)
    return _aggregate_spans(
        inputs_df.selectExpr(
            "*", f"inline(array({span_structs})) AS (root_no, period_window)"
        ),
        measure_sql,
    )


def compute_latest_measures(
    monthly_df: DataFrame,
    horizons: Iterable[int] = HORIZONS,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Return one row per customer and horizon, as of the customer's latest active month."""
    measure_sql = SpanMeasureSql(HORIZON_METRIC_NAMES, horizons, rules)
    last_month_expr = "max(month_no) OVER (PARTITION BY customer_id)"
    inputs_df = add_columns(
        _with_aggregate_inputs(monthly_df, measure_sql), root_no=last_month_expr
    )
    return _aggregate_spans(
        add_columns(inputs_df, period_window=explode_distinct_sql(measure_sql.lengths)),
        measure_sql,
    )


def compute_rolling_measures(
    monthly_df: DataFrame,
    horizons: Iterable[int] = HORIZONS,
    measures: Sequence[str] = HORIZON_METRIC_NAMES,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Compute trailing measures as of every month, one row per customer-month and horizon."""
    measure_sql = SpanMeasureSql(measures, horizons, rules)
    stack_args = (
        f"{horizon}, "
        + ", ".join(f"{name}_{horizon}" for name in measure_sql.aggregates)
        for horizon in measure_sql.lengths
    )
    stacked_df = _with_sliding_aggregates(monthly_df, measure_sql).selectExpr(
        *CUSTOMER_MONTH_KEY,
        f"stack({len(measure_sql.lengths)}, {', '.join(stack_args)})"
        f" AS (period_window, {', '.join(measure_sql.aggregates)})",
    )
    return _select_stacked_results(stacked_df, measure_sql)


def build_rolling_vectors(
    monthly_df: DataFrame,
    horizons: Iterable[int] = HORIZONS,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Add each horizon's measures to every monthly row, using the published column names."""
    measure_sql = SpanMeasureSql(HORIZON_METRIC_NAMES, horizons, rules)
    return _with_sliding_aggregates(monthly_df, measure_sql).selectExpr(
        *monthly_df.columns, *_published_result_exprs(measure_sql)
    )


def build_vectors_at(
    monthly_df: DataFrame, root: date, rules: Rules = PUBLISHED_RULES
) -> DataFrame:
    """Return the reporting month's rows with every horizon's measures added as columns."""
    measure_sql = SpanMeasureSql(HORIZON_METRIC_NAMES, HORIZONS, rules)
    monthly_columns = ["snapshot_date", *MONTHLY_METRIC_NAMES]
    customers_df = aggregate(
        add_columns(
            _with_aggregate_inputs(monthly_df, measure_sql),
            root_no=month_number(date_literal(root)),
        ),
        ["customer_id"],
        **{
            name: f"max({name}) FILTER (WHERE month_no = root_no)"
            for name in monthly_columns
        },
        **{
            f"{name}_{horizon}": f"{agg_expr} FILTER (WHERE {_in_span_sql(horizon)})"
            for horizon in measure_sql.lengths
            for name, agg_expr in measure_sql.aggregates.items()
        },
    )
    active_df = customers_df.filter("snapshot_date IS NOT NULL")
    return active_df.selectExpr(
        "customer_id", *monthly_columns, *_published_result_exprs(measure_sql)
    )


def to_published_names(stacked_df: DataFrame, horizon: int) -> DataFrame:
    """Filter stacked measures to one horizon and rename the columns to match its table."""
    alias_exprs = (
        f"{old} AS {new}"
        for old, new in zip(HORIZON_METRIC_NAMES, get_horizon_column_names(horizon))
    )
    return stacked_df.filter(f"period_window = {horizon}").selectExpr(
        *CUSTOMER_SPAN_KEY, *alias_exprs
    )


def to_stacked_names(published_df: DataFrame, horizon: int) -> DataFrame:
    """Rename a horizon table's columns to the names shared by all horizons."""
    alias_exprs = (
        f"{old} AS {new}"
        for old, new in zip(get_horizon_column_names(horizon), HORIZON_METRIC_NAMES)
    )
    return published_df.selectExpr(*CUSTOMER_SPAN_KEY, *alias_exprs)


def _with_aggregate_inputs(
    monthly_df: DataFrame, measure_sql: SpanMeasureSql
) -> DataFrame:
    if "ltv_growth" in measure_sql.values:
        monthly_df = add_columns(
            monthly_df, ltv_before=previous_month_value("ltv_ratio")
        )
    return add_columns(
        monthly_df, month_no=month_number("snapshot_date"), **measure_sql.values
    )


def _in_span_sql(length: int | str) -> str:
    return f"month_no <= root_no AND month_no > root_no - {length}"


def _aggregate_spans(inputs_df: DataFrame, measure_sql: SpanMeasureSql) -> DataFrame:
    """Aggregate monthly rows by customer and span (``root_no`` and ``period_window``)."""
    aggregated_df = aggregate(
        inputs_df.filter(_in_span_sql("period_window")),
        ["customer_id", "root_no", "period_window"],
        snapshot_date="max(snapshot_date)",
        **measure_sql.aggregates,
    )
    return _select_stacked_results(
        aggregated_df.filter(f"{month_number('snapshot_date')} = root_no"), measure_sql
    )


def _with_sliding_aggregates(
    monthly_df: DataFrame, measure_sql: SpanMeasureSql
) -> DataFrame:
    window_exprs = {
        f"{name}_{horizon}": f"{agg_expr} OVER ({trailing_months_window(horizon)})"
        for horizon in measure_sql.lengths
        for name, agg_expr in measure_sql.aggregates.items()
    }
    return add_columns(_with_aggregate_inputs(monthly_df, measure_sql), **window_exprs)


def _select_stacked_results(
    aggregated_df: DataFrame, measure_sql: SpanMeasureSql
) -> DataFrame:
    result_exprs = (
        f"{measure_sql.result(name, 'period_window')} AS {name}"
        for name in measure_sql.names
    )
    return aggregated_df.selectExpr(*CUSTOMER_SPAN_KEY, *result_exprs)


def _published_result_exprs(measure_sql: SpanMeasureSql) -> list[str]:
    return [
        f"{measure_sql.result(name, horizon, suffix=f'_{horizon}')} AS {published_name}"
        for horizon in measure_sql.lengths
        for name, published_name in zip(
            HORIZON_METRIC_NAMES, get_horizon_column_names(horizon)
        )
    ]
