"""Test that approximate reports stay within their stated error bounds."""

from collections import defaultdict

import pytest

import loantrail
from loantrail.reports.monitoring import CAPPED_MEASURES, PERCENTILES
from tests.support import run_reference_query, collect_sorted_rows


@pytest.fixture(params=["odd_book", "large_book"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = run_reference_query(data_dir, "monthly_values").to_pandas().dropna()
    feature_groups = values[values.feature.isin(CAPPED_MEASURES)].groupby(
        ["snapshot_date", "feature"]
    )
    values_by_key = {
        key: group.to_numpy() for key, group in feature_groups.feature_value
    }
    quantiles_by_key = defaultdict(list)
    estimates = loantrail.approx_feature_quantiles(spark, data_dir)
    for *key, percentile, n, quantile in collect_sorted_rows(estimates):
        values = values_by_key[tuple(key)]
        tolerance = 1e-12 * abs(quantile)
        lower_rank = (values < quantile - tolerance).sum()
        upper_rank = (values <= quantile + tolerance).sum()
        assert n == len(values) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.002) * n + 1
        assert upper_rank >= (percentile / 100 - 0.002) * n - 1
        quantiles_by_key[tuple(key)].append(quantile)
    assert set(quantiles_by_key) == set(values_by_key)
    assert all(
        len(q) == len(PERCENTILES) and q == sorted(q) for q in quantiles_by_key.values()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_reference_query(data_dir, "exact_window_customers")
    )
    approx_rows = collect_sorted_rows(
        loantrail.approx_window_customers(spark, data_dir)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)
