"""Jobs that process operator run requests and resume interrupted runs.

Requests and log entries are aggregated in Spark to one row per reporting month before they are
collected, so driver memory is bounded by the number of months. All months then run as one job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from loantrail.catalogue import HORIZONS
from loantrail.functions.arithmetic import Rules
from loantrail.functions.months import snapshot_date_in, is_month_end
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.monthly import MONTH_ON_MONTH
from loantrail.periods import Span, shift_months
from loantrail.plans.steps import FeatureSteps, get_required_months
from loantrail.sources import files
from loantrail.sources.schemas import INPUT_TABLES
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.step_log import (
    BEGIN,
    END,
    FULL_RUN,
    MONTHLY_STEP,
    SINGLE_STEP,
    Step,
    StepLog,
    horizon_step,
)
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import read_table, create_small_dataframe, table_path

_REJECTION_REASON_SQL = f"""
    CASE
        WHEN root_date IS NULL THEN 'no_root'
        WHEN NOT {is_month_end("root_date")} THEN 'not_month_end'
    END"""


def refused_requests_table(store: FeatureStore) -> PartitionedTable:
    schema = {**INPUT_TABLES["run_requests"], "reason": "string"}
    return store.table("refused_requests", schema, "reason", gather=False)


def run_requested_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Process requests for the monthly step as if they ran sequentially in request order.

    Only each month's latest request is persisted. Its month-on-month ratios are null unless the
    previous month was stored by then. Requests without a month-end date are written to
    ``refused_requests`` with the rejection reason.
    """
    steps = FeatureSteps.for_writing(spark, data_dir, store_dir, rules)
    requests_df = add_columns(
        read_table(spark, data_dir, "run_requests"), reason=_REJECTION_REASON_SQL
    )
    refused_requests_table(steps.store).add_new(
        requests_df.filter("reason IS NOT NULL"), ["request_id"]
    )

    request_id_ranges = aggregate(
        requests_df.filter("reason IS NULL"),
        ["root_date"],
        first_id="min(request_id)",
        last_id="max(request_id)",
    ).collect()
    last_id_by_month = {row.root_date: row.last_id for row in request_id_ranges}
    months_with_baseline = shift_months(steps.store.monthly.slices(), [1]) | {
        month
        for row in request_id_ranges
        for month in shift_months([row.root_date], [1])
        if month in last_id_by_month and row.first_id < last_id_by_month[month]
    }

    ratio_columns = {
        name: expr(f"if({snapshot_date_in(months_with_baseline)}, {name}, NULL)")
        for name in MONTH_ON_MONTH
    }
    steps.store.monthly.replace(
        steps.derive_months(last_id_by_month).withColumns(ratio_columns),
        last_id_by_month,
    )

    request_schema = {"snapshot_date": "date", "request_id": "bigint"}
    latest_requests_df = broadcast(
        create_small_dataframe(spark, list(last_id_by_month.items()), request_schema)
    )
    return (
        steps.store.monthly.read(last_id_by_month)
        .join(latest_requests_df, "snapshot_date")
        .select(
            "customer_id",
            "snapshot_date",
            "request_id",
            "d154",
            "d123_d126",
            "d149",
            "d150",
        )
    )


def find_unfinished_steps(log_df: DataFrame) -> dict[tuple[str, date], int]:
    """Map each (step, root) with no end entry after its latest start to that start's ``log_id``.

    A full run counts as starting every step for its reporting month. A single-step run starts
    only that step.
    """

    def last_log_id_sql(condition: str) -> str:
        return f"max(log_id) FILTER (WHERE {condition})"

    def unfinished_start_id_sql(step: str) -> str:
        full_run_filter = f"job_name = '{FULL_RUN}' AND step_name = '{MONTHLY_STEP}'"
        single_step_filter = f"job_name = '{SINGLE_STEP}' AND step_name = '{step}'"
        start_id_expr = last_log_id_sql(
            f"step_mark = '{BEGIN}' AND ({full_run_filter} OR {single_step_filter})"
        )
        end_id_expr = last_log_id_sql(f"step_mark = '{END}' AND step_name = '{step}'")
        return f"if({end_id_expr} > {start_id_expr}, NULL, {start_id_expr})"

    step_names = [MONTHLY_STEP, *map(horizon_step, HORIZONS)]
    start_id_exprs = {name: unfinished_start_id_sql(name) for name in step_names}
    rows = aggregate(
        log_df.filter(is_month_end("root_date")), ["root_date"], **start_id_exprs
    ).collect()
    return {
        (name, row.root_date): row[name]
        for row in rows
        for name in step_names
        if row[name] is not None
    }


def _find_pending_scheduler_steps(
    scheduler_log_df: DataFrame, store_log_df: DataFrame
) -> dict[tuple[str, date], int]:
    """Return unfinished scheduler steps, excluding those recovered since their latest start."""
    resumed_df = store_log_df.filter(f"step_mark = '{END}' AND answers IS NOT NULL")
    latest_df = aggregate(
        resumed_df, ["step_name", "root_date"], answers="max(answers)"
    )
    recovered_log_ids = {
        (step, root): log_id for step, root, log_id in latest_df.collect()
    }
    unfinished_steps = find_unfinished_steps(
        scheduler_log_df.filter(f"job_name = '{FULL_RUN}'")
    )
    return {
        step_key: start_id
        for step_key, start_id in unfinished_steps.items()
        if step_key not in recovered_log_ids or recovered_log_ids[step_key] < start_id
    }


def resume_interrupted_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write and return only the horizon partitions that interrupted runs left unfinished.

    Interruptions are detected from the store's log and the scheduler's ``run_log`` input, if
    present. Completed steps are logged in the store with the scheduler ``log_id`` they resolve,
    so resuming again is a no-op until another run is interrupted.
    """
    steps = FeatureSteps.for_writing(spark, data_dir, store_dir, rules)
    store_log_df = StepLog(steps.store).read()
    pending_scheduler_steps = {}
    if files.exists(spark, table_path(data_dir, "run_log")):
        pending_scheduler_steps = _find_pending_scheduler_steps(
            read_table(spark, data_dir, "run_log"), store_log_df
        )
    unfinished_steps = find_unfinished_steps(store_log_df) | pending_scheduler_steps
    step_log = StepLog(
        steps.store, answers=max(pending_scheduler_steps.values(), default=None)
    )

    months = sorted(root for step, root in unfinished_steps if step == MONTHLY_STEP)
    horizon_by_step = {horizon_step(horizon): horizon for horizon in HORIZONS}
    spans = sorted(
        Span(root, horizon_by_step[step])
        for step, root in unfinished_steps
        if step in horizon_by_step
    )

    with step_log.running(Step(MONTHLY_STEP, root) for root in months):
        steps.replace_months(steps.unstored(get_required_months(spans)).union(months))
    if spans:
        with step_log.running(Step(horizon_step(span.length), *span) for span in spans):
            steps.publish(spans)
    return steps.published(spans)
