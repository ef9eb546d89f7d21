"""Customer migration between overdue buckets and credit classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loantrail.functions.arithmetic import sum_money
from loantrail.functions.months import next_month_value, month_end_after, month_number
from loantrail.functions.risk import (
    DEFAULT_BUCKET,
    EXITED_BUCKET,
    is_rated,
    overdue_bucket,
)
from loantrail.operators.borrowers import with_segment_and_region
from loantrail.operators.contracts import customer_standing, latest_month
from loantrail.operators.frames import aggregate, add_columns
from loantrail.plans.families import active_contracts
from loantrail.sources.tables import read_table

OUTCOME_MONTHS = 12
PROJECTED_MONTHS = 36


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates and balances between overdue buckets, including exits.

    Buckets range from 0 (current) to 5 (over 90 days); ``to_bucket`` -1 means inactive the next
    month. ``balance`` is the opening balance, and ``share`` is the fraction of that month's
    ``from_bucket`` customers. The latest month is excluded because it has no transitions yet.
    """
    transition_counts = aggregate(
        _get_bucket_transitions(active_contracts(spark, data_dir)),
        ["snapshot_date", "from_bucket", "to_bucket"],
        customers="count(*)",
        balance=sum_money("balance"),
    )
    return _with_share(transition_counts, ["snapshot_date", "from_bucket"])


def credit_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-year bureau class migration matrix for each month.

    Covers only customers rated 1 to 5 in months with a full year of subsequent data. ``to_class``
    is 0 if unrated and -1 if no longer active; ``share`` is the fraction of that month's
    ``from_class`` customers.
    """
    active_rows = active_contracts(spark, data_dir)
    rating_sql = f"int(if({is_rated('bureau_class')}, bureau_class, 0))"
    ratings = add_columns(customer_standing(active_rows), from_class=rating_sql)
    outcome_window = _forward_window_sql(OUTCOME_MONTHS, OUTCOME_MONTHS)
    transitions = add_columns(
        ratings,
        to_class=f"coalesce(max(from_class) OVER ({outcome_window}), {EXITED_BUCKET})",
    )
    transition_counts = aggregate(
        _filter_fully_observed(transitions, active_rows, OUTCOME_MONTHS).filter(
            "from_class > 0"
        ),
        ["snapshot_date", "from_class", "to_class"],
        customers="count(*)",
    )
    return _with_share(transition_counts, ["snapshot_date", "from_class"])


def observed_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month default rate of performing customers by month and overdue bucket.

    A customer defaults if over 90 days past due in any of the next twelve months, even if later
    cured; an exit is not a default. Only months with a full year of subsequent data are reported.
    """
    active_rows = active_contracts(spark, data_dir)
    buckets = add_columns(customer_standing(active_rows), bucket=overdue_bucket("dpd"))
    outcomes = add_columns(
        buckets, worst=f"max(bucket) OVER ({_forward_window_sql(1, OUTCOME_MONTHS)})"
    )
    counts = aggregate(
        _filter_fully_observed(outcomes, active_rows, OUTCOME_MONTHS).filter(
            f"bucket < {DEFAULT_BUCKET}"
        ),
        ["snapshot_date", "bucket"],
        customers="count(*)",
        defaults=f"count_if(worst = {DEFAULT_BUCKET})",
    )
    return add_columns(counts, default_rate="defaults / customers")


def default_term_structure(
    spark: SparkSession, data_dir: str, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project cumulative default and exit probabilities by segment and bucket from roll rates.

    Transitions from all months are pooled into one Markov chain per segment. Default and exit are
    absorbing states, as is any bucket with no observed outgoing transitions.
    """
    transitions = with_segment_and_region(
        _get_bucket_transitions(active_contracts(spark, data_dir)),
        read_table(spark, data_dir, "borrowers"),
    )
    transition_counts = aggregate(
        transitions, ["segment", "from_bucket", "to_bucket"], customers="count(*)"
    )
    # Each segment's transition matrix has at most 6 x 7 entries, so it fits in one row.
    transition_matrices = aggregate(
        _with_share(transition_counts, ["segment", "from_bucket"]),
        ["segment"],
        cells="sort_array(collect_list(struct(from_bucket, to_bucket, share)))",
    )
    projected = add_columns(
        transition_matrices,
        defaulted=_absorption_probabilities_sql(DEFAULT_BUCKET, months),
        exited=_absorption_probabilities_sql(EXITED_BUCKET, months),
    )
    return (
        projected.selectExpr(
            "segment", "posexplode(arrays_zip(defaulted, exited)) AS (ahead, p)"
        )
        .filter("ahead > 0")
        .selectExpr("*", f"explode(sequence(0, {DEFAULT_BUCKET - 1})) AS from_bucket")
        .selectExpr(
            "segment",
            "from_bucket",
            "ahead AS months_ahead",
            "least(p.defaulted[from_bucket], 1) AS default_probability",
            "least(p.exited[from_bucket], 1) AS exit_probability",
        )
    )


def _absorption_probabilities_sql(state: int, months: int) -> str:
    """Build SQL for the probability of reaching ``state`` from each performing bucket.

    The result holds one array per horizon, from 0 to ``months`` transitions.
    """
    performing_buckets_sql = f"sequence(0, {DEFAULT_BUCKET - 1})"
    previous_probability_sql = (
        "coalesce(get(element_at(chances, -1), cell.to_bucket), 0D)"
    )
    contribution_sql = (
        f"cell.share * if(cell.to_bucket = {state}, 1D, {previous_probability_sql})"
    )
    next_step_sql = f"""transform({performing_buckets_sql}, bucket -> aggregate(
        cells, 0D, (total, cell) -> total + if(cell.from_bucket = bucket, {contribution_sql}, 0D)))"""
    return f"""aggregate(
        sequence(1, {months}),
        array(transform({performing_buckets_sql}, bucket -> 0D)),
        (chances, month) -> array_append(chances, {next_step_sql}))"""


def _get_bucket_transitions(active_rows: DataFrame) -> DataFrame:
    """Return each customer-month's current and next bucket, excluding the latest month."""
    buckets = add_columns(
        customer_standing(active_rows), from_bucket=overdue_bucket("dpd")
    )
    transitions = add_columns(
        buckets,
        to_bucket=f"coalesce({next_month_value('from_bucket')}, {EXITED_BUCKET})",
    )
    return _filter_fully_observed(transitions, active_rows, 1)


def _forward_window_sql(start_offset: int, end_offset: int) -> str:
    base_window = f"PARTITION BY customer_id ORDER BY {month_number('snapshot_date')}"
    return f"{base_window} RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"


def _filter_fully_observed(
    df: DataFrame, active_rows: DataFrame, months: int
) -> DataFrame:
    """Keep rows dated at least ``months`` months before the latest month in ``active_rows``."""
    return df.filter(
        expr(month_end_after("snapshot_date", months)) <= latest_month(active_rows)
    )


def _with_share(
    transition_counts: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    total_customers_sql = (
        f"sum(customers) OVER (PARTITION BY {', '.join(partition_cols)})"
    )
    return add_columns(transition_counts, share=f"customers / {total_customers_sql}")
