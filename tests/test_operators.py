"""Test distributed operators against brute-force results, using many small partitions."""

import random
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from loantrail.operators import linkage, sizing
from loantrail.operators.banding import compute_decile_cuts
from loantrail.operators.moments import compute_pairwise_moments
from loantrail.operators.ranking import compute_percentiles, with_running_totals
from loantrail.operators.skew import with_group_totals
from loantrail.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(3)
    sizes = {"hot": 900, "single": 1, "small": 40}
    weights = {
        group: [rng.randint(1, 9) for _ in range(size)] for group, size in sizes.items()
    }
    expected = [
        (group, value, weight, running_total - weight, sum(group_weights))
        for group, group_weights in weights.items()
        for value, (weight, running_total) in enumerate(
            zip(group_weights, accumulate(group_weights)), start=-20
        )
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    counts_df = create_small_dataframe(
        spark, shuffled_rows, {"grp": "string", "value": "int", "n": "int"}
    )
    assert (
        collect_sorted_rows(with_running_totals(counts_df, ["grp"], ["value"], ["n"]))
        == expected
    )


def test_ties_split_across_partitions_get_same_running_totals(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    rng = random.Random(6)
    values = {
        "hot": [None] * 120
        + [0] * 300
        + [1] * 130
        + rng.choices(range(-30, 30), k=300),
        "level": [7] * 120,
        "single": [1],
        "unknown": [None] * 3,
    }
    rows = [
        (g, row_no, v, rng.randint(0, 9))
        for g in values
        for row_no, v in enumerate(values[g])
    ]

    def compute_expected_totals(group, value):
        group_rows = [(v, n) for g, _, v, n in rows if g == group]
        preceding_total = sum(
            n for v, n in group_rows if value is not None and (v is None or v < value)
        )
        return preceding_total, sum(n for _, n in group_rows)

    df = create_small_dataframe(
        spark, rows, {"grp": "string", "no": "int", "value": "int", "n": "int"}
    )
    result = with_running_totals(df, ["grp"], ["value"], ["n"], split_ties_by="no")
    assert collect_sorted_rows(result) == [
        (g, row_no, v, n, *compute_expected_totals(g, v)) for g, row_no, v, n in rows
    ]
    partition_sizes_df = (
        result.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(size for _, size in partition_sizes_df.collect())
        <= 2 * sizing.ROWS_PER_TASK
    )


def test_percentiles_are_exact_at_any_scale(spark):
    wide_range_values = [
        *(1e6 * np.random.default_rng(4).normal(size=998)).tolist(),
        -1e300,
        1e300,
    ]
    groups = [wide_range_values, [5.0], [1.0] * 7 + [3.0] * 3]
    pairs = [
        (group_id, v) for group_id, values in enumerate(groups) for v in [*values, None]
    ]
    df = create_small_dataframe(spark, pairs, {"grp": "int", "x": "double"})
    actual_rows = collect_sorted_rows(
        compute_percentiles(df, ["grp"], "x", least=0.0, half=0.5, high=0.75, most=1.0)
    )
    for (_, n, *percentiles), values in zip(actual_rows, groups, strict=True):
        assert n == len(values)
        assert percentiles == pytest.approx(
            np.quantile(values, [0, 0.5, 0.75, 1]), rel=1e-12
        )


def test_decile_cuts_are_distinct_values_at_decile_positions(spark):
    rng = random.Random(5)
    features = [sorted(rng.choices(range(n), k=n)) for n in (1, 2, 9, 10, 11, 20, 137)]
    features.append([0] * 95 + [1] * 5)
    rows = [
        (n, float(v), samples.count(v))
        for n, samples in enumerate(features)
        for v in set(samples)
    ]
    schema = {"feature_no": "int", "value": "double", "n": "int"}
    cuts_df = compute_decile_cuts(
        create_small_dataframe(spark, [*rows, (0, None, 7)], schema), "n"
    )
    assert dict(cuts_df.collect()) == {
        n: sorted({values[-(-k * len(values) // 10) - 1] for k in range(1, 10)})
        for n, values in enumerate(features)
    }


def test_group_totals_match_window_aggregates_on_skewed_key(spark):
    df = spark.range(5000).selectExpr("if(id < 4990, -1, id div 2) AS grp", "id")
    actual_df = with_group_totals(df, "grp", "id", size=("sum", "1"), low=("min", "id"))
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY grp) AS size",
        "min(id) OVER (PARTITION BY grp) AS low",
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_connected_components_converge_quickly_on_chain_star_and_cycle(
    spark, monkeypatch
):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    pairs = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star[1:]),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges_df = create_small_dataframe(
        spark, [(max(p), min(p)) for p in pairs], {"node": "int", "parent": "int"}
    )

    calls = []
    original_small_star = linkage._small_star
    monkeypatch.setattr(
        linkage, "_small_star", lambda df: calls.append(1) or original_small_star(df)
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(linkage.connected_components(edges_df)) == sorted(
        expected
    )
    assert len(calls) <= 10


def test_pairwise_moments_handle_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 5))
    values[:, 1] += values[:, 0] + 1e9
    values[:150, 2] *= 1e12
    values[:150, 3] = np.nan
    values[150:, 4] = np.nan
    values[rng.random(values.shape) < 0.2] = np.nan
    rows = [
        [None if np.isnan(value) else value for value in row] for row in values.tolist()
    ]
    df = create_small_dataframe(
        spark, rows, dict.fromkeys("vwxyz", "double")
    ).repartition(7)
    moments = {
        (pair.a, pair.b): pair
        for pair in compute_pairwise_moments(df, "vwxyz").collect()
    }

    assert set(moments) == set(combinations_with_replacement(range(5), 2)) - {(3, 4)}
    for (a, b), pair in moments.items():
        complete_cases = values[:, [a, b]][~np.isnan(values[:, [a, b]]).any(axis=1)]
        assert (pair.n, pair.range_a, pair.range_b) == (
            len(complete_cases),
            *np.ptp(complete_cases, axis=0),
        )
        correlation = pair.products / np.sqrt(pair.squares_a * pair.squares_b)
        assert correlation == pytest.approx(
            np.corrcoef(complete_cases.T)[0, 1], abs=1e-7
        )
