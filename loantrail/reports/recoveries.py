"""Recoveries on defaulted contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loantrail.functions.arithmetic import sum_money, ratio
from loantrail.functions.months import is_month_end
from loantrail.functions.risk import ROW_IN_DEFAULT
from loantrail.operators.contracts import latest_month
from loantrail.operators.frames import aggregate, add_columns
from loantrail.sources.tables import read_snapshots


def default_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure at default and subsequent recoveries for each defaulted contract.

    A contract defaults at its first month-end over 90 days past due. All its month-end rows count,
    regardless of holder and even after its formal end, since that is when debts are collected.
    ``recovered`` sums the payments of all later months; ``recovery_rate`` divides that by
    ``exposure``, if positive. ``is_open`` flags contracts still reported in the latest month.
    """
    snapshots = read_snapshots(spark, data_dir).filter(is_month_end("snapshot_date"))
    contract_months = aggregate(
        snapshots,
        ["instr_nbr", "snapshot_date"],
        balance=sum_money("instr_oustanding_lcy_amt"),
        payment=sum_money("instr_payment_lcy_amt"),
        bad=f"any({ROW_IN_DEFAULT})",
    )
    default_date_sql = "min(if(bad, snapshot_date, NULL)) OVER (PARTITION BY instr_nbr)"
    defaulted_contracts = aggregate(
        add_columns(contract_months, default_date=default_date_sql).filter(
            "snapshot_date >= default_date"
        ),
        ["instr_nbr", "default_date"],
        exposure="min_by(balance, snapshot_date)",
        last_date="max(snapshot_date)",
        last_balance="max_by(balance, snapshot_date)",
        recovered=sum_money("if(snapshot_date > default_date, payment, NULL)"),
    )
    return defaulted_contracts.withColumn(
        "is_open", col("last_date") == latest_month(snapshots)
    ).selectExpr(
        "instr_nbr",
        "default_date",
        "exposure",
        "last_date",
        "last_balance",
        "is_open",
        "recovered",
        f"if(exposure > 0, {ratio('recovered', 'exposure')}, NULL) AS recovery_rate",
    )
