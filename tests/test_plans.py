"""Physical plan tests: scans, shuffle counts and skew handling."""

import re

import pyarrow.parquet as pq
import pytest

import loantrail
from loantrail.operators.corrections import apply_corrections, winning_corrections
from loantrail.operators.frames import aggregate
from loantrail.operators.skew import semi_join
from loantrail.plans.steps import FeatureSteps, spans_at
from loantrail.sources.scratch import checkpoint
from loantrail.sources.tables import read_snapshots, read_table
from tests.support import (
    ROOT,
    assert_tables_equal,
    make_correction,
    make_loan,
    month,
    settings,
)

# Mimic cluster-scale data: disable broadcast joins and lower the AQE thresholds to split hot keys.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("active_contracts", 0),
        ("monthly_tenor", 1),
        ("cohort_at_root", 1),
        ("monthly_utilisation", 2),
        ("prev_month_ratio", 2),
        ("growth_gap_corrected", 2),
        ("trailing_utilisation", 2),
        ("customer_feature_vector", 2),
        ("feature_profile", 3),
    ],
)
def test_feature_plans_use_one_scan_and_no_joins(
    spark, small_book, plan, name, shuffles
):
    plan_text = plan(getattr(loantrail, name)(spark, small_book))
    assert (count("Scan", plan_text), count("Exchange", plan_text)) == (1, shuffles)
    assert count("Sort", plan_text) <= 1
    assert "Join" not in plan_text and "Python" not in plan_text


def test_feature_family_prunes_unused_columns(spark, small_book, plan):
    read_schema = re.search(
        "ReadSchema: .*", plan(loantrail.trailing_credit_class(spark, small_book))
    )[0]
    assert (
        "instr_credit_code_cic" in read_schema
        and "_amt" not in read_schema
        and "instr_nbr" not in read_schema
    )


def test_monthly_step_pushes_down_date_filter(spark, small_book, plan):
    plan_text = plan(FeatureSteps.open(spark, small_book, None).derive_months([ROOT]))
    assert re.search(
        r"PushedFilters: .*In\(snapshot_date, \[2024-01-31,2024-02-29\]\)", plan_text
    )


def test_all_horizons_for_root_date_share_one_scan_and_shuffle(
    spark, small_book, store, plan
):
    steps = FeatureSteps.open(spark, small_book, store.path)
    steps.rebuild_monthly()
    horizons_df = steps.measure(spans_at(ROOT))
    plan_text = plan(horizons_df)
    assert (count("Scan", plan_text), count("Exchange", plan_text)) == (1, 1)
    assert len({path.split("/")[-2] for path in horizons_df.inputFiles()}) == 13


def test_top_n_applies_partial_limit_before_shuffle(spark, small_book, plan):
    assert "row_number(), 20, Partial" in plan(
        loantrail.top_exposures(spark, small_book)
    )


def test_large_top_n_avoids_row_number_window(spark, small_book, plan):
    top_df = loantrail.top_exposures(spark, small_book, top=2000)
    assert "row_number" not in plan(top_df)
    assert_tables_equal(
        top_df.filter("rank_no <= 20"), loantrail.top_exposures(spark, small_book)
    )


def test_semi_join_splits_hot_key_between_aggregations_on_join_key(spark, plan):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 30 = 0, id, 1) AS key", "id"
    )
    keys_df = spark.range(100).selectExpr("id % 50 AS key").distinct()
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = aggregate(semi_join(skewed_df, keys_df), ["key"], last="max(id)")
        assert sorted(result_df.collect()) == [(0, 0), (1, 29_999), (30, 30)]
    assert "skew=true" in plan(result_df)


def test_apply_corrections_splits_skewed_contract_month(spark, book, plan):
    data_dir = book(
        loan_snapshots=[make_loan(customer=n, balance=n) for n in range(3000)],
        loan_corrections=[make_correction(1, "U", make_loan())],
    )
    corrections_df = winning_corrections(
        read_table(spark, data_dir, "loan_corrections")
    )
    snapshots_df = checkpoint(read_snapshots(spark, data_dir).repartition(6))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        merged_df = apply_corrections(snapshots_df, corrections_df)
        assert len(merged_df.collect()) == 1
    assert "skew=true" in plan(merged_df)
