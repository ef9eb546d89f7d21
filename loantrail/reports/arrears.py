"""Reports on delinquency onset, duration and time to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from loantrail.functions.months import (
    next_month_value,
    month_end_after,
    month_number,
    monthly_window,
)
from loantrail.functions.risk import ROW_IN_DEFAULT
from loantrail.operators.borrowers import with_segment_and_region
from loantrail.operators.contracts import (
    CUSTOMER_MONTH_KEY,
    customer_standing,
    latest_month,
)
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.monthly import OVERDUE_FLAGS
from loantrail.plans.families import active_contracts
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.tables import read_table

WARNING_FLAGS = (*OVERDUE_FLAGS, "d91_d94", "d95_d98", "d140_d143", "d144_d147")


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode of consecutive overdue months with its length, peak DPD and outcome.

    A missing month ends an episode. The outcome is ``cured`` if the customer is active and current
    the next month, ``open`` if it reaches the loan book's latest month, and ``left`` otherwise.
    """
    active_df = active_contracts(spark, data_dir)
    status_df = add_columns(
        customer_standing(active_df), next_dpd=next_month_value("dpd")
    )
    # Gaps and islands: month number minus row number is constant over consecutive overdue months.
    overdue_df = add_columns(
        status_df.filter("dpd > 0"),
        spell=f"{month_number('snapshot_date')} - row_number() OVER ({monthly_window()})",
    )
    episodes_df = aggregate(
        overdue_df,
        ["customer_id", "spell"],
        start_date="min(snapshot_date)",
        end_date="max(snapshot_date)",
        month_count="count(*)",
        peak_dpd="max(dpd)",
        cured="bool_or(next_dpd <= 0)",
    )
    outcome_expr = "CASE WHEN cured THEN 'cured' WHEN end_date = last_month THEN 'open' ELSE 'left' END"
    outcomes_df = add_columns(
        episodes_df.withColumn("last_month", latest_month(active_df)),
        outcome=outcome_expr,
    )
    return outcomes_df.drop("spell", "cured", "last_month")


def flag_onsets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each early-warning flag that is set in a month but was not in the previous month.

    Covers arrears, bad-debt and high-utilisation flags. A customer's first month and the first
    month after a gap are excluded. ``last_on_date`` distinguishes recurrences from first onsets.
    """
    monthly_df = FeatureSteps.open(spark, data_dir, store_dir).whole_history(
        WARNING_FLAGS
    )
    preceding_window = (
        f"OVER ({monthly_window()} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flag_history_df = add_columns(
        monthly_df,
        last_active=f"max(snapshot_date) {preceding_window}",
        **{
            f"last_{flag}": f"max(if({flag} = 1, snapshot_date, NULL)) {preceding_window}"
            for flag in WARNING_FLAGS
        },
    )
    stack_args = ", ".join(
        f"'{flag}', {flag} = 1, last_{flag}" for flag in WARNING_FLAGS
    )
    return (
        flag_history_df.filter(f"last_active = {month_end_after('snapshot_date', -1)}")
        .selectExpr(
            "*",
            f"stack({len(WARNING_FLAGS)}, {stack_args}) AS (flag, is_on, last_on_date)",
        )
        .filter("is_on AND NOT last_on_date <=> last_active")
        .select(*CUSTOMER_MONTH_KEY, "flag", "last_on_date")
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative contract default rate by vintage and months on book.

    A contract's vintage is its earliest disbursement month, regardless of customer. Closed
    contracts remain in ``ever_bad``, so vintages are comparable at equal ``months_on_book``.
    """
    contract_months_df = aggregate(
        active_contracts(spark, data_dir),
        ["instr_nbr", "snapshot_date"],
        paid_out="min(instr_disburse_date)",
        bad=f"bool_or({ROW_IN_DEFAULT})",
    )
    contract_window = "OVER (PARTITION BY instr_nbr)"
    flagged_df = add_columns(
        contract_months_df,
        vintage_date=f"last_day(min(paid_out) {contract_window})",
        first_seen=f"snapshot_date = min(snapshot_date) {contract_window}",
        first_bad=f"snapshot_date = min(if(bad, snapshot_date, NULL)) {contract_window}",
    ).filter("vintage_date IS NOT NULL")
    months_on_book_expr = (
        f"{month_number('snapshot_date')} - {month_number('vintage_date')}"
    )
    vintage_counts_df = aggregate(
        add_columns(flagged_df, months_on_book=months_on_book_expr),
        ["vintage_date", "months_on_book"],
        active_contracts="count(*)",
        newly_seen="count_if(first_seen)",
        newly_bad="count_if(first_bad)",
    )
    curves_df = vintage_counts_df.selectExpr(
        "vintage_date",
        "months_on_book",
        "sum(newly_seen) OVER (PARTITION BY vintage_date) AS vintage_contracts",
        "active_contracts",
        "sum(newly_bad) OVER (PARTITION BY vintage_date ORDER BY months_on_book) AS ever_bad",
    )
    return add_columns(
        curves_df.filter("months_on_book >= 0"),
        ever_bad_rate="ever_bad / vintage_contracts",
    )


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier default-free survival probability by segment and month.

    Duration runs from a customer's first active month to their first month over 90 days past due.
    Customers who never default are right-censored at their last active month. Gaps count towards
    the duration.
    """
    end_date_expr = f"coalesce(min(snapshot_date) FILTER (WHERE {ROW_IN_DEFAULT}), max(snapshot_date))"
    customers_df = aggregate(
        active_contracts(spark, data_dir),
        ["customer_id"],
        duration=f"{month_number(end_date_expr)} - {month_number('min(snapshot_date)')}",
        defaulted=f"bool_or({ROW_IN_DEFAULT})",
    )
    durations_df = aggregate(
        with_segment_and_region(customers_df, read_table(spark, data_dir, "borrowers")),
        ["segment", "duration"],
        ending="count(*)",
        defaulting="count_if(defaulted)",
    )
    # A month with no defaults or censoring shares the risk set of the next month that has either.
    risk_sets_df = add_columns(
        durations_df,
        at_risk="sum(ending) OVER (PARTITION BY segment ORDER BY duration DESC)",
        since="lead(duration, 1, -1) OVER (PARTITION BY segment ORDER BY duration DESC) + 1",
    )
    monthly_risk_df = add_columns(
        risk_sets_df, month_no="explode(sequence(since, duration))"
    ).selectExpr(
        "segment",
        "month_no",
        "at_risk",
        "if(month_no = duration, defaulting, 0) AS defaults",
    )
    cumulative_window = Window.partitionBy("segment").orderBy("month_no")
    return monthly_risk_df.withColumn(
        "survival", product(expr("1 - defaults / at_risk")).over(cumulative_window)
    )
