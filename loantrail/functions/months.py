"""Month arithmetic on date columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def snapshot_date_in(dates: Iterable[date]) -> str:
    """Build a snapshot date filter that supports partition pruning and Parquet pushdown."""
    literals = ", ".join(date_literal(day) for day in sorted(dates))
    return f"snapshot_date IN ({literals})" if literals else "false"


def snapshot_date_not_in(dates: Iterable[date]) -> str:
    """Negate ``snapshot_date_in``. Unlike a long NOT IN, this lets Parquet skip row groups."""
    return (
        " AND ".join(f"snapshot_date != {date_literal(day)}" for day in sorted(dates))
        or "true"
    )


def is_month_end(date_expr: str) -> str:
    return f"({date_expr} = last_day({date_expr}))"


def month_number(date_expr: str) -> str:
    """Return a sequential month index, so subtracting two gives the months between them."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def months_before(as_of_date: date) -> str:
    """Return the number of calendar months from a row's snapshot date to ``as_of_date``."""
    return (
        f"({month_number(date_literal(as_of_date))} - {month_number('snapshot_date')})"
    )


def month_end_after(date_expr: str, months: int | str) -> str:
    """Return the month-end ``months`` later; ``add_months`` alone maps 30 Nov to 30 Dec."""
    return f"last_day(add_months({date_expr}, {months}))"


def months_elapsed(start: str, end: str) -> str:
    """Return months elapsed: whole between month-ends, otherwise prorated on a 31-day month."""
    return f"months_between({end}, {start}, false)"


def monthly_window(key: str = "customer_id") -> str:
    """Build a per-key window ordered by snapshot date. One row per month bounds partition size."""
    return f"PARTITION BY {key} ORDER BY snapshot_date"


def trailing_months_window(n_months: int) -> str:
    """Build a per-customer window over the last ``n_months`` months, including the row's month."""
    # The lower bound falls within the first month, so its month-end is the earliest in the frame.
    return f"{monthly_window()} RANGE INTERVAL {n_months - 1} MONTH PRECEDING"


def previous_month_value(value: str, key: str = "customer_id") -> str:
    """Return the key's value in the previous calendar month, or null if that month is missing."""
    return _adjacent_month_value("lag", value, key)


def next_month_value(value: str, key: str = "customer_id") -> str:
    """Return the key's value in the next calendar month, or null if that month is missing."""
    return _adjacent_month_value("lead", value, key)


def _adjacent_month_value(window_fn: str, value: str, key: str) -> str:
    over_clause = f"OVER ({monthly_window(key)})"
    is_adjacent = (
        f"abs(datediff(snapshot_date, {window_fn}(snapshot_date) {over_clause})) <= 31"
    )
    return f"if({is_adjacent}, {window_fn}({value}) {over_clause}, NULL)"
