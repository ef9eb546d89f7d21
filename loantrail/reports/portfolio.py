"""Monthly portfolio size and composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantrail.functions.arithmetic import cast_to_money, sum_money, nonzero, ratio
from loantrail.functions.months import (
    next_month_value,
    previous_month_value,
    month_end_after,
    month_number,
)
from loantrail.functions.risk import SERIOUS_DPD_THRESHOLD, is_bad_debt
from loantrail.operators.borrowers import with_segment_and_region
from loantrail.operators.contracts import customer_standing
from loantrail.operators.frames import aggregate, add_columns
from loantrail.plans.families import active_contracts
from loantrail.sources.tables import read_table


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer counts, arrears and bad debt by month, segment and region.

    Overdue customers are over 30 days past due. ``bad_balance`` is the total balance of customers
    the bureau classifies as bad debt. Subtotals are labelled ``all`` and missing codes ``UNKNOWN``.
    """
    customer_months = with_segment_and_region(
        customer_standing(active_contracts(spark, data_dir)),
        read_table(spark, data_dir, "borrowers"),
    )
    group_cols = ["snapshot_date", "segment", "region_code"]
    grouped = aggregate(
        customer_months,
        group_cols,
        customers="count(*)",
        overdue_customers=f"count_if(dpd > {SERIOUS_DPD_THRESHOLD})",
        balance="sum(balance)",
        bad_balance=f"sum(balance) FILTER (WHERE {is_bad_debt('bureau_class')})",
    )
    # Derive subtotals from the finest-grain aggregates to avoid a 4x fan-out of customer rows.
    for dimension in ("segment", "region_code"):
        grouped = grouped.withColumn(
            dimension, F.expr(f"explode(array({dimension}, 'all'))")
        )
    totals = aggregate(
        grouped,
        group_cols,
        customers="sum(customers)",
        overdue_customers="sum(overdue_customers)",
        balance=sum_money("balance"),
        bad_balance=sum_money("bad_balance"),
    )
    return add_columns(totals, bad_ratio=ratio("bad_balance", nonzero("balance")))


def bureau_class_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly mismatches between bureau and lender classes, and bureau-only bad debt.

    Compares each customer's worst classes where both are known. A large gap suggests problems
    with other lenders that are not yet visible in this portfolio.
    """
    is_bad_by_bureau_only = (
        f"{is_bad_debt('bureau_class')} AND NOT {is_bad_debt('own_class')}"
    )
    return aggregate(
        customer_standing(active_contracts(spark, data_dir)),
        ["snapshot_date"],
        customers="count(*)",
        compared="count(bureau_class, own_class)",
        bureau_worse="count_if(bureau_class > own_class)",
        bureau_better="count_if(bureau_class < own_class)",
        bad_by_bureau_only=f"count_if({is_bad_by_bureau_only})",
        bad_by_bureau_balance=sum_money(f"if({is_bad_by_bureau_only}, balance, NULL)"),
    )


def balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's balance change into new, increased, decreased and exited contracts.

    Returns one row per calendar month after the first, where opening + entered + increased -
    decreased - exited = closing holds exactly. Transfers between customers are not movements.
    """
    contract_balances = aggregate(
        active_contracts(spark, data_dir),
        ["instr_nbr", "snapshot_date"],
        balance=sum_money("instr_oustanding_lcy_amt"),
    )
    changes = add_columns(
        contract_balances,
        rise=f"balance - {previous_month_value('balance', 'instr_nbr')}",
        stays=next_month_value("true", "instr_nbr"),
    )
    monthly_flows = aggregate(
        changes,
        ["snapshot_date"],
        flows="""struct(
            sum(balance) AS total,
            sum(balance) FILTER (WHERE rise IS NULL) AS entered,
            sum(rise) FILTER (WHERE rise > 0) AS increased,
            -sum(rise) FILTER (WHERE rise < 0) AS decreased,
            sum(balance) FILTER (WHERE stays IS NULL) AS leaving)""",
    )
    # With one entry per month, the flows fit in a map, whose lookups also handle empty months.
    flow_lookup = aggregate(
        monthly_flows,
        [],
        first_month="min(snapshot_date)",
        later_months=f"{month_number('max(snapshot_date)')} - {month_number('min(snapshot_date)')}",
        flows="map_from_entries(collect_list(struct(snapshot_date, flows)))",
    )
    calendar = add_columns(
        flow_lookup, step="explode(sequence(0, later_months))"
    ).filter("step > 0")
    current_month_sql, previous_month_sql = (
        month_end_after("first_month", offset) for offset in ("step", "step - 1")
    )
    column_exprs = {
        "opening": f"flows[{previous_month_sql}].total",
        "entered": f"flows[{current_month_sql}].entered",
        "increased": f"flows[{current_month_sql}].increased",
        "decreased": f"flows[{current_month_sql}].decreased",
        "exited": f"flows[{previous_month_sql}].leaving",
        "closing": f"flows[{current_month_sql}].total",
    }
    return calendar.selectExpr(
        f"{current_month_sql} AS snapshot_date",
        *(
            f"{cast_to_money(f'coalesce({expr}, 0)')} AS {name}"
            for name, expr in column_exprs.items()
        ),
    )
