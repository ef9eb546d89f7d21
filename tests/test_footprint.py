"""Test job resource usage: the number of wide-row shuffles and their partition counts."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import loantrail
from loantrail.definitions import has_plain_sql
from loantrail.operators import sizing
from tests.support import (
    assert_tables_equal,
    make_correction,
    run_reference_query,
    make_loan,
    settings,
    write_tables,
)

CUSTOMERS, MONTHS, LOAD = 10, 4, 4


@pytest.fixture(scope="module")
def loans(tmp_path_factory):
    rows = [
        make_loan(
            -months_ago,
            customer,
            customer,
            balance=10 * customer - months_ago,
            average=months_ago + 1,
            limit=49,
        )
        for customer in range(CUSTOMERS)
        for months_ago in range(MONTHS)
    ]
    corrections = [make_correction(1, "U", make_loan(-1, 1, 1, average=9))]
    data_dir = tmp_path_factory.mktemp("loans")
    return write_tables(data_dir, loan_snapshots=rows, loan_corrections=corrections)


@pytest.fixture
def plans_of(spark, loans, monkeypatch, capsys):
    """Return a job runner that captures the physical plans of a job's writes and result.

    The job runs with small partitions and is checked against its reference query, if any.
    """

    def explain_and_write(
        writer, *args, original_parquet=DataFrameWriter.parquet, **options
    ):
        writer._df.explain()
        original_parquet(writer, *args, **options)

    def run_job(job_name: str, **kwargs) -> str:
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", LOAD)
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        result = getattr(loantrail, job_name)(spark, loans, **kwargs)
        result.explain()
        if has_plain_sql(job_name):
            assert_tables_equal(result, run_reference_query(loans, job_name))
        return capsys.readouterr().out

    return run_job


def get_shuffle_partition_counts(plans: str, *keys: str) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions on exactly these keys."""
    keys_pattern = "".join(rf"{name}#\w+, " for name in keys)
    return list(
        map(
            int, re.findall(rf"Exchange hashpartitioning\({keys_pattern}(\d+)\)", plans)
        )
    )


def assert_bounded_tasks(plans: str, months: int = MONTHS) -> None:
    for keys in (["customer_id", "snapshot_date", "salt"], ["customer_id"]):
        assert (
            LOAD * max(get_shuffle_partition_counts(plans, *keys)) >= CUSTOMERS * months
        )


def assert_repeated_rows_are_not_sorted(spark, loans: str, job_name: str) -> None:
    """Assert that the job matches its reference query and writes exploded rows without sorting.

    A sort added by the writer appears only in the executed plan, so read it from the status store.
    """
    assert_tables_equal(
        getattr(loantrail, job_name)(spark, loans), run_reference_query(loans, job_name)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    write_plan = next(
        plan for plan in plans if "WriteFiles" in plan and "Generate" in plan
    )
    assert "Sort" not in write_plan.partition("Generate")[0]


def test_monthly_stream_writes_without_extra_shuffle(plans_of):
    plans = plans_of("stream_monthly_features")
    assert "REBALANCE" not in plans and "coalesce(customer_id" not in plans
    assert_bounded_tasks(plans)


def test_monthly_utilisation_scales_partitions_with_row_count(plans_of):
    assert_bounded_tasks(plans_of("monthly_utilisation"))


def test_trailing_utilisation_scales_partitions_with_row_count(plans_of):
    assert_bounded_tasks(plans_of("trailing_utilisation"))


def test_flag_onsets_scales_partitions_with_row_count(plans_of):
    assert_bounded_tasks(plans_of("flag_onsets"))


def test_ratings_bound_partition_size_for_every_window(plans_of):
    assert (
        LOAD
        * min(get_shuffle_partition_counts(plans_of("rate_customers"), "customer_id"))
        >= CUSTOMERS * MONTHS
    )


def test_salted_shuffle_partitions_are_sized_for_four_hash_tables(plans_of):
    (num_partitions,) = get_shuffle_partition_counts(
        plans_of("trailing_utilisation"), "customer_id", "snapshot_date", "salt"
    )
    assert LOAD * num_partitions >= 4 * CUSTOMERS * MONTHS


def test_peer_ranks_regroup_by_customer_in_one_bounded_shuffle(plans_of):
    plans = plans_of("peer_percentile_ranks")
    (num_partitions,) = get_shuffle_partition_counts(
        plans, "customer_id", "snapshot_date"
    )
    assert (
        plans.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plans
    )
    assert LOAD * num_partitions >= 3 * CUSTOMERS * MONTHS
