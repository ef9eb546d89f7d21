"""Snapshot gaps, duplicates, late-arriving rows and corrections, and their impact on features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import MONTHLY_METRICS, MONTHLY_METRIC_NAMES
from loantrail.functions.arithmetic import flag, cast_to_money, sum_money
from loantrail.functions.months import (
    snapshot_date_in,
    is_month_end,
    previous_month_value,
    month_end_after,
    month_number,
    monthly_window,
)
from loantrail.functions.risk import ROW_DPD, ROW_IN_DEFAULT
from loantrail.operators.contracts import (
    CONTRACT_MONTH_KEY,
    CUSTOMER_MONTH_KEY,
    IS_CONTRACT_ACTIVE,
    IS_VALID_ROW,
    filter_active_rows,
    collect_snapshot_dates,
)
from loantrail.operators.corrections import (
    apply_corrections,
    get_affected_months,
    winning_corrections,
)
from loantrail.operators.frames import aggregate, add_columns, feature_name_sql
from loantrail.operators.history import shifted_months
from loantrail.operators.monthly import compute_monthly_measures
from loantrail.operators.skew import semi_join
from loantrail.periods import shift_months
from loantrail.plans.families import active_contracts
from loantrail.sources.schemas import LOAN_COLUMNS
from loantrail.sources.scratch import checkpoint
from loantrail.sources.tables import read_snapshots, read_table

CUT_OFF_DAYS = 5
RELATIVE_TOLERANCE = 1e-6


def contract_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each contract's monthly snapshots, which lower its trailing averages.

    A contract counts as present if it has any month-end row, active or not. Returns one row per
    range of consecutive missing months between two snapshots.
    """
    contract_months = (
        read_snapshots(spark, data_dir)
        .filter(is_month_end("snapshot_date"))
        .select("instr_nbr", "snapshot_date")
        .distinct()
    )
    lagged = add_columns(
        contract_months,
        previous=f"lag(snapshot_date) OVER ({monthly_window('instr_nbr')})",
    )
    return lagged.selectExpr(
        "instr_nbr",
        f"{month_end_after('previous', 1)} AS gap_start",
        f"{month_end_after('snapshot_date', -1)} AS gap_end",
        f"{month_number('snapshot_date')} - {month_number('previous')} - 1 AS missing_months",
    ).filter("missing_months > 0")


def contract_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of credit limit and maturity from the monthly snapshots.

    Returns one row per customer, contract and version, numbered chronologically. A missing month
    also closes a version. ``is_extended`` flags a maturity later than the previous version's.
    """
    partition_key = "customer_id, instr_nbr"
    monthly_terms = aggregate(
        active_contracts(spark, data_dir),
        CONTRACT_MONTH_KEY,
        authorised="max(instr_auth_lcy_amt)",
        maturity="max(loan_maturity_date)",
    )
    terms_sql = "struct(authorised, maturity)"
    changes = add_columns(
        monthly_terms,
        starts=flag(
            f"NOT {terms_sql} <=> {previous_month_value(terms_sql, partition_key)}"
        ),
        extends=f"coalesce(maturity > lag(maturity) OVER ({monthly_window(partition_key)}), false)",
    )
    return aggregate(
        add_columns(
            changes,
            version_no=f"int(sum(starts) OVER ({monthly_window(partition_key)}))",
        ),
        ["customer_id", "instr_nbr", "version_no"],
        valid_from="min(snapshot_date)",
        valid_to="max(snapshot_date)",
        instr_auth_lcy_amt="max(authorised)",
        loan_maturity_date="max(maturity)",
        is_extended="bool_or(extends)",
    )


def late_row_impact(
    spark: SparkSession, data_dir: str, cut_off_days: int = CUT_OFF_DAYS
) -> DataFrame:
    """Report customer-months with late-arriving rows that a run at the cut-off would have missed.

    A row is late if it was staged more than ``cut_off_days`` after its snapshot date. Average
    balance and days past due are computed both over all rows and over on-time rows only.
    """
    active_rows = add_columns(
        filter_active_rows(read_table(spark, data_dir, "loan_snapshots")),
        on_time=f"datediff(date(loaded_at), snapshot_date) <= {cut_off_days}",
    )
    return aggregate(
        active_rows,
        CUSTOMER_MONTH_KEY,
        late_rows="count_if(NOT on_time)",
        on_time_rows="count_if(on_time)",
        d154="sum(instr_avg_oustanding_lcy_amt)",
        d154_on_time="sum(instr_avg_oustanding_lcy_amt) FILTER (WHERE on_time)",
        d32_d35=f"max({ROW_DPD})",
        d32_d35_on_time=f"max({ROW_DPD}) FILTER (WHERE on_time)",
    ).filter("late_rows > 0")


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer-months whose sums are inflated by duplicate staged rows.

    The features include duplicates, so each is reported alongside its deduplicated value.
    """
    row_counts = aggregate(
        active_contracts(spark, data_dir), list(LOAN_COLUMNS), copies="count(*)"
    )
    return aggregate(
        row_counts,
        CUSTOMER_MONTH_KEY,
        distinct_rows="count(*)",
        repeated_rows="sum(copies - 1)",
        d154=cast_to_money("sum(instr_avg_oustanding_lcy_amt * copies)"),
        d154_once="sum(instr_avg_oustanding_lcy_amt)",
        d123_d126=cast_to_money("sum(instr_payment_lcy_amt * copies)"),
        d123_d126_once="sum(instr_payment_lcy_amt)",
    ).filter("repeated_rows > 0")


def dropped_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly debt excluded from the features because its contract has formally ended.

    A contract past maturity is excluded even if it is unpaid. ``unseen_customers`` counts customers
    with such debt and no features that month; ``hidden_defaults`` counts those over 90 days
    past due on such debt, but not on any active contract.
    """
    valid_rows = read_snapshots(spark, data_dir).filter(IS_VALID_ROW)
    inactive_debt_filter = (
        f"FILTER (WHERE NOT ({IS_CONTRACT_ACTIVE}) AND instr_oustanding_lcy_amt > 0)"
    )
    customer_months = aggregate(
        valid_rows,
        CUSTOMER_MONTH_KEY,
        owed=f"sum(instr_oustanding_lcy_amt) {inactive_debt_filter}",
        seen=f"bool_or({IS_CONTRACT_ACTIVE})",
        dropped_default=f"bool_or({ROW_IN_DEFAULT}) {inactive_debt_filter}",
        seen_default=f"bool_or({ROW_IN_DEFAULT}) FILTER (WHERE {IS_CONTRACT_ACTIVE})",
    )
    return aggregate(
        customer_months,
        ["snapshot_date"],
        customers="count(owed)",
        balance=sum_money("owed"),
        unseen_customers="count_if(owed > 0 AND NOT seen)",
        hidden_defaults="count_if(dropped_default AND seen_default IS NOT TRUE)",
    )


def feature_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly features changed, and customer-months added or removed, by corrections.

    An added or removed customer-month yields one row with the feature name ``row``. Counts and
    amounts are compared exactly, ratios with a relative tolerance of 1e-6. Only affected
    customer-months and their adjacent months are computed, since no others can differ.
    """
    active_rows = active_contracts(spark, data_dir)
    corrections = checkpoint(
        winning_corrections(read_table(spark, data_dir, "loan_corrections"))
    )
    candidate_rows = active_rows.filter(
        snapshot_date_in(shift_months(collect_snapshot_dates(corrections), [-1, 0, 1]))
    )
    original_rows = checkpoint(
        semi_join(
            candidate_rows,
            shifted_months(get_affected_months(active_rows, corrections), -1, 1),
        )
    )
    corrected_rows = filter_active_rows(apply_corrections(original_rows, corrections))

    joined = _as_arrays(compute_monthly_measures(original_rows), "old").join(
        _as_arrays(compute_monthly_measures(corrected_rows), "new"),
        list(CUSTOMER_MONTH_KEY),
        "full",
    )
    change_kind_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    row_marker_index = len(MONTHLY_METRIC_NAMES)
    indices_sql = f"if(change_kind = 'changed', sequence(0, {row_marker_index - 1}), array({row_marker_index}))"
    feature_values = add_columns(
        add_columns(
            add_columns(joined, change_kind=change_kind_sql),
            feature_no=f"explode({indices_sql})",
        ),
        feature=feature_name_sql([*MONTHLY_METRIC_NAMES, "row"]),
        old_value="get(old, feature_no)",
        new_value="get(new, feature_no)",
    )
    tolerance_sql = f"{RELATIVE_TOLERANCE} * greatest(abs(old_value), abs(new_value))"
    is_changed = f"""
        feature_no = {row_marker_index}
        OR NOT get(old_exact, feature_no) <=> get(new_exact, feature_no)
        OR coalesce(abs(old_value - new_value) > {tolerance_sql}, NOT old_value <=> new_value)"""
    return feature_values.filter(is_changed).select(
        *CUSTOMER_MONTH_KEY, "feature", "change_kind", "old_value", "new_value"
    )


def _as_arrays(monthly_measures: DataFrame, alias: str) -> DataFrame:
    """Pack the measures into two aligned arrays: all as doubles, and exact counts and amounts."""
    doubles_sql = ", ".join(f"double({name})" for name in MONTHLY_METRIC_NAMES)
    exact_sql = ", ".join(
        "NULL" if m.data_type == "double" else m.name for m in MONTHLY_METRICS
    )
    return monthly_measures.selectExpr(
        *CUSTOMER_MONTH_KEY,
        f"array({doubles_sql}) AS {alias}",
        f"array({exact_sql}) AS {alias}_exact",
    )
