"""Portfolio concentration by individual customer and by group of linked customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantrail.functions.arithmetic import cast_to_money, sum_money, ratio
from loantrail.functions.months import date_literal
from loantrail.operators.contracts import (
    CONTRACT_MONTH_KEY,
    CUSTOMER_MONTH_KEY,
    customer_standing,
)
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.linkage import connected_components, build_star_edges
from loantrail.operators.ranking import with_running_totals
from loantrail.operators.skew import with_group_totals
from loantrail.periods import DEFAULT_ROOT, validate_root
from loantrail.plans.families import active_contracts
from loantrail.sources.scratch import checkpoint

TOP_N_CUSTOMERS = 20

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_exposures(
    spark: SparkSession, data_dir: str, top: int = TOP_N_CUSTOMERS
) -> DataFrame:
    """Return each month's top customers by balance, with their share of the portfolio.

    Only positive balances are ranked, and ties go to the lower customer ID. A full month is never
    shuffled to a single task: a small ``top`` uses Spark's window group limit to prune rows within
    each task, and a larger one derives the ranks from running totals.
    """
    contract_balances = aggregate(
        active_contracts(spark, data_dir),
        CONTRACT_MONTH_KEY,
        balance="sum(instr_oustanding_lcy_amt)",
    )
    customer_balances = aggregate(
        contract_balances,
        CUSTOMER_MONTH_KEY,
        contracts="count(*)",
        balance=sum_money("balance"),
    )
    exposures = checkpoint(customer_balances.filter("balance > 0"))
    return _rank_top_by_balance(exposures, top).selectExpr(
        "snapshot_date",
        "rank_no",
        "customer_id",
        "contracts",
        "balance",
        f"{ratio('balance', 'book')} AS share",
        f"{ratio('so_far', 'book')} AS cumulative_share",
    )


def _rank_top_by_balance(exposures: DataFrame, top: int) -> DataFrame:
    """Return each month's top rows with ``rank_no``, running balance ``so_far`` and total ``book``."""
    if top > int(exposures.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_sort_key = add_columns(exposures, descending="-balance", n="1")
        order_cols = ["descending", "customer_id"]
        weight_cols = ["n", "balance"]
        return add_columns(
            with_running_totals(
                with_sort_key, ["snapshot_date"], order_cols, weight_cols
            ).filter(f"n_below < {top}"),
            rank_no="int(n_below + 1)",
            so_far="balance_below + balance",
            book="balance_total",
        )
    rank_window = "PARTITION BY snapshot_date ORDER BY balance DESC, customer_id"
    top_customers = add_columns(
        exposures, rank_no=f"row_number() OVER ({rank_window})"
    ).filter(f"rank_no <= {top}")
    monthly_totals = aggregate(exposures, ["snapshot_date"], book="sum(balance)")
    return add_columns(
        top_customers.join(monthly_totals, "snapshot_date"),
        so_far=f"sum(balance) OVER ({rank_window})",
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Herfindahl-Hirschman index, top 1% share and Gini coefficient.

    All three are exact and cover only customers with a positive balance.
    """
    exposures = customer_standing(active_contracts(spark, data_dir)).filter(
        "balance > 0"
    )
    balance_counts = aggregate(exposures, ["snapshot_date", "balance"], n="count(*)")
    ranked = with_running_totals(balance_counts, ["snapshot_date"], ["balance"], ["n"])
    top_percent_count_sql = "greatest(0, least(n, (n_total + 99) div 100 - n_above))"
    monthly_totals = aggregate(
        add_columns(ranked, n_above="n_total - n_below - n"),
        ["snapshot_date"],
        customers="sum(n)",
        book=cast_to_money("sum(balance * n)"),
        squares="sum(pow(balance, 2) * n)",
        top=f"sum(balance * {top_percent_count_sql})",
        # Sum of pairwise differences: each balance is added once per smaller balance and
        # subtracted once per larger one.
        differences="sum(balance * n * (n_below - n_above))",
    )
    return monthly_totals.selectExpr(
        "snapshot_date",
        "customers",
        "book AS balance",
        "squares / pow(book, 2) AS hhi",
        f"{ratio('top', 'book')} AS top_percent_share",
        f"{ratio('differences', 'book')} / customers AS gini",
    )


def linked_borrower_groups(
    spark: SparkSession, data_dir: str, root: date = DEFAULT_ROOT
) -> DataFrame:
    """Group customers linked by shared or transferred contracts and total each group's balance.

    Two customers are linked if they held the same contract in any months up to ``root``; groups are
    the connected components. Returns one row per customer active at any time up to that date.
    ``group_id`` is the group's lowest customer ID and ``group_balance`` its balance as of ``root``.
    """
    root_date_sql = date_literal(validate_root(root))
    customer_contracts = checkpoint(
        aggregate(
            active_contracts(spark, data_dir).filter(
                f"snapshot_date <= {root_date_sql}"
            ),
            ["instr_nbr", "customer_id"],
            balance=f"sum(instr_oustanding_lcy_amt) FILTER (WHERE snapshot_date = {root_date_sql})",
        )
    )
    components = connected_components(
        build_star_edges(customer_contracts, "customer_id", "instr_nbr")
    )
    members = (
        aggregate(customer_contracts, ["customer_id"], balance=sum_money("balance"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id", "coalesce(parent, customer_id) AS group_id", "balance"
        )
    )
    members_with_totals = with_group_totals(
        members,
        "group_id",
        "customer_id",
        group_size=("sum", "1"),
        joint=("sum", "balance"),
    )
    return members_with_totals.selectExpr(
        "customer_id",
        "group_id",
        "group_size",
        f"{cast_to_money('joint')} AS group_balance",
    )
