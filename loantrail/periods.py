"""Date helpers. Months are identified by their last day; ``root`` is a run's reporting month."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

DEFAULT_ROOT = date(2024, 2, 29)


class Span(NamedTuple):
    """A trailing window of ``length`` calendar months ending at ``root``."""

    root: date
    length: int


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` calendar months and return the month-end date."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def shift_months(days: Iterable[date], offsets: Iterable[int]) -> set[date]:
    """Return the month-end for each date and month offset, skipping out-of-range dates."""
    offsets = list(offsets)
    return {
        shift_month(day, offset)
        for day in days
        for offset in offsets
        if date.min.year <= day.year + (day.month - 1 + offset) // 12 <= date.max.year
    }


def months_ending(root: date, length: int) -> set[date]:
    return shift_months([root], range(1 - length, 1))


def validate_root(value: date | str | None) -> date:
    """Parse and validate a reporting month. It must be a month-end to match the snapshot dates."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    if isinstance(value, datetime):
        value = value.date()
    if value is None or value != shift_month(value, 0):
        raise ValueError(f"a reporting month must be given as a month-end, not {value}")
    return value
