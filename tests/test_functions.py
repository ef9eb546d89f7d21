from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loantrail.catalogue import FEATURES, HORIZONS, get_horizon_column_names
from loantrail.functions.arithmetic import (
    greatest_or_null,
    growth,
    nonzero,
    ratio_exceeds_percent,
)
from loantrail.functions.months import month_end_after, months_elapsed
from loantrail.functions.risk import overdue_bucket
from loantrail.periods import validate_root, months_ending, shift_month, shift_months


@pytest.mark.parametrize(
    "expression, expected",
    [
        (nonzero("0"), 1),
        (nonzero("-3"), -3),
        (nonzero("int(NULL)"), None),
        (greatest_or_null("3", "7"), 7),
        (greatest_or_null("3", "int(NULL)"), None),
        (growth("3", "2"), 0.5),
        (growth("3", "0"), 3.0),
        (growth("3", "-2"), -2.5),
        (growth("3", "int(NULL)"), None),
        (ratio_exceeds_percent("0.56", "0.70", 80), False),
        (ratio_exceeds_percent("0.57", "0.70", 80), True),
        (ratio_exceeds_percent("-0.57", "-0.70", 80), True),
        (ratio_exceeds_percent("0.57", "-0.70", 80), False),
        (
            ratio_exceeds_percent("9999999999999999.99", "9999999999999999.98", 100),
            True,
        ),
        (month_end_after("DATE'2023-02-28'", -3), date(2022, 11, 30)),
        (month_end_after("DATE'2023-11-30'", 1), date(2023, 12, 31)),
        (month_end_after("DATE'2023-02-28'", 12), date(2024, 2, 29)),
        (months_elapsed("DATE'2024-01-31'", "DATE'2024-02-29'"), 1.0),
        (
            months_elapsed("DATE'2024-01-30'", "DATE'2024-02-29'"),
            pytest.approx(1 - 1 / 31, abs=1e-14),
        ),
        (overdue_bucket("int(NULL)"), 0),
        (overdue_bucket("10"), 1),
        (overdue_bucket("11"), 2),
        (overdue_bucket("91"), 5),
    ],
)
def test_scalar_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(-600, 600))
def test_shift_month_returns_month_end_and_is_reversible(start_date, months):
    shifted = validate_root(shift_month(start_date, months))
    assert (
        shifted.year - start_date.year
    ) * 12 + shifted.month - start_date.month == months
    assert shift_month(shifted, -months) == shift_month(start_date, 0)


def test_three_month_window_ending_in_february_starts_in_december():
    expected = {date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)}
    assert months_ending(date(2024, 2, 29), 3) == expected


def test_shift_months_drops_out_of_range_dates():
    assert shift_months([date.max], [0, 1]) == {date.max}


@pytest.mark.parametrize(
    "value", ["2024-02-29", datetime(2024, 2, 29, 17), date(2024, 2, 29)]
)
def test_validate_root_accepts_string_datetime_and_date(value):
    assert validate_root(value) == date(2024, 2, 29)


@pytest.mark.parametrize("value", [None, date(2024, 2, 28), "2024-03-01"])
def test_validate_root_requires_month_end(value):
    with pytest.raises(ValueError, match="month-end"):
        validate_root(value)


def test_catalogue_defines_164_distinct_features():
    assert len(FEATURES) == 32 + 33 * len(HORIZONS) == 164
    with pytest.raises(ValueError):
        get_horizon_column_names(4)
