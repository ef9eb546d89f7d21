"""Streaming jobs for the supporting feeds: corrections, extract ingestion and load monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import MONEY
from loantrail.operators.corrections import (
    IS_VALID_CHANGE_TYPE,
    LATEST_CORRECTION_COLUMNS,
    winning_corrections,
)
from loantrail.operators.frames import aggregate, add_columns
from loantrail.session import run_concurrently
from loantrail.sources.extract import (
    IS_ACCEPTED,
    IS_REJECTED,
    IS_SKIPPED,
    REJECTED_COLUMNS,
    STAGED_COLUMNS,
    parse_lines,
)
from loantrail.sources.schemas import INPUT_TABLES, LOAN_COLUMNS, Columns
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import stream_table
from loantrail.streaming.ledger import (
    MicroBatch,
    Ledger,
    hash_bucket_sql,
    consume_available,
    make_refresh_handler,
)

# SQL expressions for each line's contribution to its file's receipt totals.
_RECEIPT_VALUES = {
    "line_count": "1",
    "skipped": f"int({IS_SKIPPED})",
    "accepted": f"int({IS_ACCEPTED})",
    "rejected": f"int({IS_REJECTED})",
    "control_total": "coalesce(instr_oustanding_lcy_amt, 0)",
}
_RECEIPT_COLUMNS = {
    "file_name": "string",
    **dict.fromkeys(_RECEIPT_VALUES, "bigint"),
    "control_total": MONEY,
    "bucket": "int",
}

_LOAD_DAY_KEY = ("snapshot_date", "load_date")
_LOAD_COLUMNS = {
    **dict.fromkeys(_LOAD_DAY_KEY, "date"),
    **dict.fromkeys(["rows_loaded", "new_rows", "repeated_rows"], "bigint"),
    "completeness": "double",
}


def _batch_table(
    store: FeatureStore, name: str, columns: Columns, *partition_by: str
) -> PartitionedTable:
    """Return a table partitioned by ``batch_id``, so batches never need to read or list it."""
    return store.table(
        name, {**columns, "batch_id": "bigint"}, "batch_id", *partition_by, gather=False
    )


def _write_batch(table: PartitionedTable, rows: DataFrame, batch_id: int) -> None:
    table.replace(add_columns(rows, batch_id=str(batch_id)))


def quarantined_messages_table(store: FeatureStore) -> PartitionedTable:
    return _batch_table(store, "quarantined_messages", INPUT_TABLES["loan_corrections"])


def intake_staged_table(store: FeatureStore) -> PartitionedTable:
    return _batch_table(store, "intake_staged", STAGED_COLUMNS, "snapshot_date")


def intake_quarantine_table(store: FeatureStore) -> PartitionedTable:
    return _batch_table(store, "intake_quarantine", REJECTED_COLUMNS)


def stream_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current correction for each contract-month, including withdrawals.

    Messages that are neither restatements nor withdrawals go to ``quarantined_messages_table``.
    """
    store = FeatureStore(spark, store_dir)
    stream_df = stream_table(spark, data_dir, "loan_corrections", files_per_batch)
    ledger = Ledger(
        store,
        "corrections/messages",
        stream_df,
        ("snapshot_date",),
        _deduplicate_messages,
    )
    table = store.table(
        "current_corrections", {**LATEST_CORRECTION_COLUMNS, "corrections": "bigint"}
    )
    update_corrections = make_refresh_handler(
        ledger, table, partial(winning_corrections, corrections="count(*)")
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        _write_batch(
            quarantined_messages_table(store),
            messages.filter(f"NOT {IS_VALID_CHANGE_TYPE}"),
            batch_id,
        )
        update_corrections(messages.filter(IS_VALID_CHANGE_TYPE), batch_id)

    consume_available(stream_df, store, "corrections", process_batch)
    return table.read()


def stream_extract_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Stage incoming extract lines and maintain a per-file receipt with a control total.

    Accepted rows go to ``intake_staged_table`` and rejected lines to ``intake_quarantine_table``.
    """
    store = FeatureStore(spark, store_dir)
    parsed_df = parse_lines(
        stream_table(spark, data_dir, "loan_extract_lines", files_per_batch)
    )
    stream_df = add_columns(
        parsed_df,
        bucket=hash_bucket_sql(store, "file_name", buckets),
        **_RECEIPT_VALUES,
    )
    ledger = Ledger(
        store, "intake/receipts", stream_df, ("bucket",), _aggregate_receipts
    )
    table = store.table("extract_receipts", _RECEIPT_COLUMNS, "bucket")
    update_receipts = make_refresh_handler(ledger, table, lambda df: df)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        lines = checkpoint(rows)
        write_accepted = partial(
            _write_batch,
            intake_staged_table(store),
            lines.filter(IS_ACCEPTED),
            batch_id,
        )
        write_rejected = partial(
            _write_batch,
            intake_quarantine_table(store),
            lines.filter(IS_REJECTED),
            batch_id,
        )
        run_concurrently(
            spark,
            [write_accepted, write_rejected, partial(update_receipts, lines, batch_id)],
        )

    consume_available(stream_df, store, "intake", process_batch)
    return table.read().drop("bucket")


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Track row counts, duplicates and completeness per snapshot date and load date.

    A row counts as new on the earliest date its loan column values were loaded; further copies are
    duplicates. ``completeness`` is the cumulative share of the snapshot's new rows by load date.
    Only a hash and the first load date are stored for each distinct row.
    """
    store = FeatureStore(spark, store_dir)
    loads = stream_table(spark, data_dir, "loan_snapshots", files_per_batch).selectExpr(
        "snapshot_date",
        "date(loaded_at) AS load_date",
        f"unhex(sha2(to_csv(struct({', '.join(LOAN_COLUMNS)})), 256)) AS digest",
    )
    stream_df = add_columns(loads, bucket=hash_bucket_sql(store, "digest", buckets))
    first_load_ledger = Ledger(
        store,
        "loads/first_days",
        stream_df,
        ("snapshot_date", "bucket"),
        _get_first_load_dates,
    )
    counts_ledger = Ledger(
        store,
        "loads/counts",
        _select_load_counts(stream_df),
        ("snapshot_date",),
        _sum_by_day,
    )
    table = store.table("load_monitor", _LOAD_COLUMNS)
    update_counts = make_refresh_handler(counts_ledger, table, _with_load_metrics)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if batch := first_load_ledger.receive(rows, batch_id):
            batch.record()
            update_counts(_compute_count_deltas(rows, batch), batch_id)

    consume_available(stream_df, store, "loads", process_batch)
    return table.read()


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.select(*LATEST_CORRECTION_COLUMNS, "issued_at").distinct()


def _aggregate_receipts(lines: DataFrame) -> DataFrame:
    return aggregate(
        lines, ["file_name", "bucket"], **{n: f"sum({n})" for n in _RECEIPT_VALUES}
    )


def _get_first_load_dates(loads: DataFrame) -> DataFrame:
    return aggregate(
        loads, ["snapshot_date", "bucket", "digest"], load_date="min(load_date)"
    )


def _select_load_counts(
    rows: DataFrame, rows_loaded: int = 0, new_rows: int = 0
) -> DataFrame:
    return rows.selectExpr(
        *_LOAD_DAY_KEY, f"{rows_loaded} AS rows_loaded", f"{new_rows} AS new_rows"
    )


def _compute_count_deltas(loads: DataFrame, first_load_batch: MicroBatch) -> DataFrame:
    """Compute a batch's changes to the daily load counts.

    A duplicate with an earlier load date than any seen before changes the row's first load date,
    so ``new_rows`` is decremented for the old date and incremented for the new one.
    """
    return (
        _select_load_counts(loads, rows_loaded=1)
        .union(_select_load_counts(first_load_batch.after(), new_rows=1))
        .union(_select_load_counts(first_load_batch.before(), new_rows=-1))
    )


def _sum_by_day(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts, _LOAD_DAY_KEY, rows_loaded="sum(rows_loaded)", new_rows="sum(new_rows)"
    )


def _with_load_metrics(days: DataFrame) -> DataFrame:
    running_total_sql = (
        "sum(new_rows) OVER (PARTITION BY snapshot_date ORDER BY load_date)"
    )
    return add_columns(
        days,
        repeated_rows="rows_loaded - new_rows",
        completeness=f"{running_total_sql} / sum(new_rows) OVER (PARTITION BY snapshot_date)",
    )
