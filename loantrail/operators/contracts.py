"""Aggregate snapshot rows to contract-month and customer-month totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantrail.functions.arithmetic import (
    PUBLISHED_RULES,
    Rules,
    cast_to_money,
    sum_money,
    ratio,
)
from loantrail.functions.months import is_month_end, months_elapsed
from loantrail.functions.risk import ROW_DPD
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.sizing import max_rows_per_shuffle_key, spread
from loantrail.operators.skew import salt_hot_keys

CUSTOMER_MONTH_KEY = ("customer_id", "snapshot_date")
CONTRACT_MONTH_KEY = (*CUSTOMER_MONTH_KEY, "instr_nbr")

END_DATE_COLUMNS = ("loan_maturity_date", "instr_maturity_date", "instr_withdraw_date")
IS_CONTRACT_ACTIVE = " AND ".join(
    f"({col_name} IS NULL OR {col_name} >= trunc(snapshot_date, 'month'))"
    for col_name in END_DATE_COLUMNS
)
IS_VALID_ROW = f"customer_id IS NOT NULL AND {is_month_end('snapshot_date')}"

_CREDIT_LIMIT_EXPR = "coalesce(nullif(authorised, 0), disbursed, balance)"
_CONTRACT_SALT_BUCKETS = 1024
# The rollup runs two aggregations that barely reduce the row count, each with a partial and a
# final hash table.
_MAX_COPIES_DURING_ROLLUP = 4


def filter_active_rows(snapshots_df: DataFrame) -> DataFrame:
    """Keep month-end rows with a customer ID whose contract had not ended before that month."""
    return snapshots_df.filter(f"{IS_VALID_ROW} AND {IS_CONTRACT_ACTIVE}")


def latest_month(active: DataFrame) -> Column:
    """Return the latest active month as a scalar subquery that reads only keys and dates."""
    return active.selectExpr("max(snapshot_date)").scalar()


def collect_snapshot_dates(df: DataFrame) -> set[date]:
    """Collect the distinct snapshot dates. Dates have low cardinality, so they fit on the driver."""
    return {
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    }


def _build_total_specs(rules: Rules) -> dict[str, tuple[str, str]]:
    """Map each total to its aggregate function and input expression.

    All totals can be re-aggregated at a coarser grain.
    """
    collateral_expr = f"CAST(instr_disburse_original_amt AS decimal(22,6)) / {rules.divisor('ltv_ratio')}"
    return {
        "loan_age": ("max", months_elapsed("instr_disburse_date", "snapshot_date")),
        "remaining_term": (
            "max",
            months_elapsed("snapshot_date", "loan_maturity_date"),
        ),
        "full_term": (
            "max",
            months_elapsed("instr_disburse_date", "loan_maturity_date"),
        ),
        "balance": ("sum", "instr_oustanding_lcy_amt"),
        "largest_balance": ("max", "instr_oustanding_lcy_amt"),
        "average_balance": ("sum", "instr_avg_oustanding_lcy_amt"),
        "payment": ("sum", "instr_payment_lcy_amt"),
        "disbursed": ("sum", "instr_disbur_lcy_amt"),
        "authorised": ("max", "instr_auth_lcy_amt"),
        "collateral": ("sum", f"CAST({collateral_expr} AS decimal(38,15))"),
        "most_days": ("max", ROW_DPD),
        "fewest_days": ("min", ROW_DPD),
        "closing_days": ("max", "instr_dpd_no"),
        "peak_days": ("max", "instr_dpd_max_no"),
        "bureau_class": ("max", "instr_credit_code_cic"),
        "own_class": ("max", "instr_credit_code_bf_cic"),
    }


def _aggregate_totals_by(
    active: DataFrame, keys: Iterable[str], rules: Rules
) -> DataFrame:
    agg_exprs = {
        name: f"{func}({expr})"
        for name, (func, expr) in _build_total_specs(rules).items()
    }
    return aggregate(active, list(keys), **agg_exprs)


def _build_merge_exprs() -> dict[str, str]:
    return {
        name: f"{func}({name})"
        for name, (func, _) in _build_total_specs(PUBLISHED_RULES).items()
    }


def row_totals(
    active: DataFrame, rules: Rules = PUBLISHED_RULES, kept: Iterable[str] = ()
) -> DataFrame:
    """Project each row to the contract-month totals schema, passing through the ``kept`` columns."""
    select_exprs = (
        f"{expr} AS {name}" for name, (_, expr) in _build_total_specs(rules).items()
    )
    return active.selectExpr(*CONTRACT_MONTH_KEY, *kept, *select_exprs)


def aggregate_contract_totals(totals_df: DataFrame, *kept: str) -> DataFrame:
    """Aggregate totals to one row per contract-month. Aggregating in stages gives identical results.

    ``kept`` lists extra columns that are functionally dependent on the contract-month key.
    """
    return aggregate(totals_df, [*CONTRACT_MONTH_KEY, *kept], **_build_merge_exprs())


def roll_up_totals_with_limits(
    df: DataFrame,
    copies: int = 1,
    to_totals: Callable[..., DataFrame] | None = None,
    salt_all: bool = True,
) -> DataFrame:
    """Roll up totals to one row per customer-month, summing the contracts' credit limits.

    The first shuffle is salted by contract, so a very large customer is aggregated across many
    tasks. The second partitions by customer only, so downstream monthly windows can reuse it.
    The rows are counted first to give both shuffles enough partitions to keep hash tables small.
    ``copies`` is how many copies of its rows each task must be able to hold after the second.

    Snapshot rows are narrower than their totals, so ``to_totals`` is applied after the first
    shuffle. If ``salt_all`` is false, all customers except hot keys enter the second shuffle as
    one row per month.
    """
    if salt_all:
        n_rows = df.count()
        salted_df = df.withColumn(
            "salt", F.expr(f"pmod(xxhash64(instr_nbr), {_CONTRACT_SALT_BUCKETS})")
        )
    else:
        rows_per_salt = max_rows_per_shuffle_key(_MAX_COPIES_DURING_ROLLUP)
        salted_df, n_rows = salt_hot_keys(df, "customer_id", "instr_nbr", rows_per_salt)
    salted_key = [*CUSTOMER_MONTH_KEY, "salt"]
    by_salt_df = spread(
        salted_df, *salted_key, n_rows=n_rows, copies=_MAX_COPIES_DURING_ROLLUP
    )
    totals_df = to_totals(by_salt_df, kept=["salt"]) if to_totals else by_salt_df
    contracts_df = aggregate(
        totals_df, [*salted_key, "instr_nbr"], **_build_merge_exprs()
    )
    subtotals_df = aggregate(
        contracts_df,
        salted_key,
        **_build_merge_exprs(),
        credit_limit=f"sum({_CREDIT_LIMIT_EXPR})",
    )
    by_customer_df = spread(subtotals_df, "customer_id", n_rows=n_rows, copies=copies)
    return aggregate(
        by_customer_df,
        CUSTOMER_MONTH_KEY,
        **_build_merge_exprs(),
        credit_limit="sum(credit_limit)",
    )


def aggregate_customer_totals(
    active: DataFrame,
    with_limit: bool,
    rules: Rules = PUBLISHED_RULES,
    copies: int = 1,
    salt_all: bool = True,
) -> DataFrame:
    """Aggregate active rows to one row per customer-month; Catalyst prunes unused totals.

    Only the credit limit requires a contract-level aggregation, which costs a second shuffle.
    """
    if with_limit:
        return roll_up_totals_with_limits(
            active, copies, partial(row_totals, rules=rules), salt_all
        )
    return _aggregate_totals_by(active, CUSTOMER_MONTH_KEY, rules)


def compute_contract_limits(
    active: DataFrame, rules: Rules = PUBLISHED_RULES
) -> DataFrame:
    """Compute the balance, payment, credit limit and utilisation for each contract-month."""
    limit_source_expr = """
        CASE
            WHEN authorised != 0 THEN 'authorised'
            WHEN disbursed IS NOT NULL THEN 'disbursed'
            ELSE 'outstanding'
        END"""
    limits_df = _aggregate_totals_by(active, CONTRACT_MONTH_KEY, rules).selectExpr(
        *CONTRACT_MONTH_KEY,
        "balance AS outstanding",
        "payment",
        f"{cast_to_money(_CREDIT_LIMIT_EXPR)} AS credit_limit",
        f"{limit_source_expr} AS limit_source",
    )
    return add_columns(
        limits_df, utilisation=ratio("outstanding", rules.divisor("credit_limit"))
    )


def customer_standing(active: DataFrame) -> DataFrame:
    """Compute each customer-month's status for risk reports. Null DPD and balances default to 0."""
    return aggregate(
        active,
        CUSTOMER_MONTH_KEY,
        dpd=f"coalesce(max({ROW_DPD}), 0)",
        balance=sum_money("instr_oustanding_lcy_amt"),
        bureau_class="max(instr_credit_code_cic)",
        own_class="max(instr_credit_code_bf_cic)",
    )
