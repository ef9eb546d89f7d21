"""Streaming jobs that update features and alerts as snapshot rows arrive.

``buckets`` is the number of hash partitions in the ledgers and in tables not partitioned by date.
A batch rewrites only the affected buckets, so a large loan portfolio should use thousands.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import HORIZONS, HORIZON_METRIC_NAMES
from loantrail.functions.arithmetic import Rules
from loantrail.functions.months import snapshot_date_in
from loantrail.functions.risk import OVERDUE_THRESHOLDS, ROW_DPD
from loantrail.operators.contracts import (
    CUSTOMER_MONTH_KEY,
    filter_active_rows,
    aggregate_contract_totals,
    row_totals,
    roll_up_totals_with_limits,
)
from loantrail.operators.frames import aggregate, explode_distinct_sql, add_columns
from loantrail.operators.history import shifted_months, within_reach
from loantrail.operators.monthly import (
    upsert_monthly_measures,
    compute_single_month_measures,
    with_month_on_month,
)
from loantrail.operators.sizing import repartition_by_group
from loantrail.operators.skew import semi_join, anti_join
from loantrail.operators.trailing import compute_latest_measures
from loantrail.periods import months_ending, shift_months
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import HORIZON_KEY, FeatureStore, feature_columns
from loantrail.sources.tables import stream_table
from loantrail.streaming.ledger import (
    MicroBatch,
    Ledger,
    hash_bucket_sql,
    consume_available,
    make_refresh_handler,
)

_ALERT_COLUMNS = {
    "customer_id": "bigint",
    "threshold": "int",
    "first_date": "date",
    "last_date": "date",
    "months_over": "bigint",
    "bucket": "int",
}


def stream_monthly_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain the monthly table. Each row updates its own month and the next month's ratios.

    Customer-months written or restated by a batch job are preserved. The stream has not seen their
    source rows, so a micro-batch that would update one fails before writing anything.
    """
    store = FeatureStore(spark, store_dir)
    rules = store.adopt(rules)

    def update_monthly(batch: MicroBatch) -> None:
        if not batch.replayed:
            _validate_months_match_ledger(batch, store.monthly, rules)
        batch.record()
        _upsert_months(batch, store.monthly, rules)

    active_df = _read_active_stream(spark, data_dir, files_per_batch)
    bucket_sql = hash_bucket_sql(store, "customer_id", buckets)
    _consume_contract_totals(
        active_df, store, "monthly", rules, bucket_sql, update_monthly
    )
    return store.monthly.read()


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a serving table of horizon features as of each customer's latest active month.

    Every customer that has been active has four rows, using the 3-month column names. A late row
    for an earlier month updates the affected measures but never moves the customer's month back.
    """
    store = FeatureStore(spark, store_dir)
    rules, bucket_sql = store.adopt(rules), hash_bucket_sql(
        store, "customer_id", buckets
    )
    columns = {**HORIZON_KEY, **feature_columns(HORIZON_METRIC_NAMES), "bucket": "int"}
    serving_table = store.table("latest_features", columns, "bucket")

    def compute_latest_features(totals_df: DataFrame) -> DataFrame:
        monthly_df = with_month_on_month(
            _compute_measures_from_contracts(totals_df, rules), rules=rules
        )
        return add_columns(
            compute_latest_measures(monthly_df, rules=rules), bucket=bucket_sql
        )

    def update_serving_table(batch: MicroBatch) -> None:
        dates, affected_buckets = map(set, zip(*batch.slices))
        history_partitions = {
            (day, bucket)
            for day, bucket in batch.ledger.slices()
            if bucket in affected_buckets
        }
        batch.record()
        if batch.replayed:
            serving_table.replace(
                compute_latest_features(batch.after(history_partitions)),
                affected_buckets,
            )
            return
        # Every customer in this batch has a latest month on or after the batch's earliest month.
        lookback_start = min(months_ending(min(dates), max(HORIZONS) + 1))
        customer_keys = batch.keys("customer_id")
        recent_df = batch.after(
            {
                partition
                for partition in history_partitions
                if partition[0] >= lookback_start
            },
            customer_keys,
        )
        serving_table.upsert(
            compute_latest_features(recent_df), customer_keys, affected_buckets
        )

    active_df = _read_active_stream(spark, data_dir, files_per_batch)
    _consume_contract_totals(
        active_df, store, "latest", rules, bucket_sql, update_serving_table
    )
    return serving_table.read().drop("bucket")


def stream_delinquency_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain one alert per customer and threshold exceeded, with its first and last month.

    The thresholds are 0, 10, 30, 60 and 90 days past due. Months are based on snapshot date rather
    than arrival time, so a late row can move ``first_date`` back.
    """
    store = FeatureStore(spark, store_dir)
    bucket_sql = hash_bucket_sql(store, "customer_id", buckets)
    overdue_df = (
        _read_active_stream(spark, data_dir, files_per_batch)
        .selectExpr(*CUSTOMER_MONTH_KEY, f"{bucket_sql} AS bucket", f"{ROW_DPD} AS dpd")
        .filter(f"dpd > {min(OVERDUE_THRESHOLDS)}")
    )
    ledger = Ledger(
        store, "alerts/worst_days", overdue_df, ("bucket",), _aggregate_max_dpd
    )
    table = store.table("delinquency_alerts", _ALERT_COLUMNS, "bucket")
    consume_available(
        overdue_df, store, "alerts", make_refresh_handler(ledger, table, _build_alerts)
    )
    return table.read().drop("bucket")


def _read_active_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return filter_active_rows(
        stream_table(spark, data_dir, "loan_snapshots", files_per_batch)
    )


def _consume_contract_totals(
    active_df: DataFrame,
    store: FeatureStore,
    job_name: str,
    rules: Rules,
    bucket_sql: str,
    batch_handler: Callable[[MicroBatch], None],
) -> None:
    """Aggregate active rows by contract-month and pass each micro-batch to ``batch_handler``.

    The totals depend on the calculation rules, so each rule set has its own ledger.
    """
    partition_by = ("snapshot_date", "bucket")

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        repartitioned_df = repartition_by_group(
            add_columns(totals_df.drop("bucket"), bucket=bucket_sql),
            partition_by,
            "instr_nbr",
        )
        return aggregate_contract_totals(repartitioned_df, "bucket", "part").drop(
            "part"
        )

    def process_batch(totals_df: DataFrame, batch_id: int) -> None:
        if batch := ledger.receive(totals_df, batch_id):
            batch_handler(batch)

    stream_name = f"{job_name}_{rules.tag}"
    stream_df = row_totals(active_df, rules)
    ledger = Ledger(
        store,
        f"{stream_name}/contracts",
        stream_df,
        partition_by,
        merge_totals,
        gather=False,
    )
    consume_available(stream_df, store, stream_name, process_batch)


def _compute_measures_from_contracts(
    contracts_df: DataFrame, rules: Rules
) -> DataFrame:
    return compute_single_month_measures(
        roll_up_totals_with_limits(contracts_df), rules=rules
    )


def _validate_months_match_ledger(
    batch: MicroBatch, monthly_table: PartitionedTable, rules: Rules
) -> None:
    """Raise if the batch would update a stored row that differs from the ledger's prior state."""
    affected_keys = batch.keys(*CUSTOMER_MONTH_KEY)
    stored_df = semi_join(
        monthly_table.read({day for day, _ in batch.slices}), affected_keys
    )
    expected_df = _compute_measures_from_contracts(
        semi_join(batch.before(), affected_keys), rules
    )
    if mismatch := anti_join(stored_df, expected_df).first():
        raise RuntimeError(
            f"customer {mismatch.customer_id} is stored for {mismatch.snapshot_date} from rows that"
            " this stream has not seen; stage the new rows and rerun that month instead"
        )


def _upsert_months(
    batch: MicroBatch, monthly_table: PartitionedTable, rules: Rules
) -> None:
    """Upsert the batch's customer-months and update the ratios of the following months.

    An interrupted run may have lost entire partitions, so a replay upserts every customer-month
    that the ledger holds for them.
    """
    months = shift_months({day for day, _ in batch.slices}, [0, 1])
    if batch.replayed:
        all_buckets = {bucket for _, bucket in batch.ledger.slices()}
        contracts_df = checkpoint(batch.after(product(months, all_buckets)))
        affected_keys = contracts_df.select(*CUSTOMER_MONTH_KEY).distinct()
    else:
        affected_keys = batch.keys(*CUSTOMER_MONTH_KEY)
        contracts_df = batch.after(keys=affected_keys)
    stored_df = monthly_table.read(shift_months(months, [-1, 0]))
    adjacent_months_df = semi_join(stored_df, shifted_months(affected_keys, -1, 1))
    merged_df = upsert_monthly_measures(
        adjacent_months_df,
        _compute_measures_from_contracts(contracts_df, rules),
        affected_keys,
        rules,
    )
    updates_df = within_reach(
        merged_df.filter(snapshot_date_in(months)), affected_keys, 1
    )
    monthly_table.upsert(updates_df, shifted_months(affected_keys, 0, 1), months)


def _aggregate_max_dpd(rows: DataFrame) -> DataFrame:
    return aggregate(rows, [*CUSTOMER_MONTH_KEY, "bucket"], dpd="max(dpd)")


def _build_alerts(months: DataFrame) -> DataFrame:
    return aggregate(
        add_columns(months, threshold=explode_distinct_sql(OVERDUE_THRESHOLDS)).filter(
            "dpd > threshold"
        ),
        ["customer_id", "threshold", "bucket"],
        first_date="min(snapshot_date)",
        last_date="max(snapshot_date)",
        months_over="count(*)",
    )
