"""Tests that streaming output is independent of batch boundaries, input order and restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import loantrail
from loantrail.operators.frames import aggregate
from loantrail.sources import files
from loantrail.sources.slices import PartitionedTable
from loantrail.streaming.ledger import Ledger
from tests.support import (
    arrow_table,
    list_parquet_files,
    make_loan,
    month,
    collect_sorted_rows,
)

INPUT_TABLE_BY_JOB = {
    "stream_monthly_features": "loan_snapshots",
    "stream_latest_features": "loan_snapshots",
    "stream_delinquency_alerts": "loan_snapshots",
    "stream_load_monitor": "loan_snapshots",
    "stream_apply_corrections": "loan_corrections",
    "stream_extract_intake": "loan_extract_lines",
}


def write_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list_parquet_files(table_dir))}.parquet",
    )


def simulate_failed_overwrite(
    table, df, partitions=(), original_replace=PartitionedTable.replace
):
    """Simulate a worst-case failure: after deleting old partitions but before writing new ones."""
    if not partitions:
        return original_replace(table, df)
    original_replace(table, table.read(()), partitions)
    raise OSError("stopped")


def test_ledger_replay_is_idempotent_and_older_batches_are_rejected(spark, store):
    batch_df = spark.range(1).selectExpr("0 AS bucket", "1 AS n")
    key_cols = ("bucket",)
    ledger = Ledger(
        store,
        "sums",
        batch_df,
        key_cols,
        lambda df: aggregate(df, key_cols, n="sum(n)"),
    )
    actual = []
    for batch_id in (0, 1, 1, 2):
        state_update = ledger.receive(batch_df, batch_id)
        state_update.record()
        actual.append((state_update.replayed, state_update.after().first().n))
    assert actual == [(False, 1), (False, 2), (True, 2), (False, 3)]
    with pytest.raises(RuntimeError, match="count twice"):
        ledger.receive(batch_df, 0)


def test_single_row_batch_io_does_not_grow_with_batch_count(
    spark, store, tmp_path, monkeypatch
):
    def run_batch(*rows):
        overdue_fields = {"instr_dpd_no": 5, "instr_dpd_max_no": 5}
        write_input_file(
            tmp_path, "loan_snapshots", [row | overdue_fields for row in rows]
        )
        listings_by_batch.append([])
        return loantrail.stream_delinquency_alerts(
            spark, str(tmp_path), store.path, buckets=8
        )

    def record_listing(session, directory, original_names_in=files.names_in):
        names = list(original_names_in(session, directory))
        listings_by_batch[-1] += names
        return iter(names)

    listings_by_batch = []
    monkeypatch.setattr(files, "names_in", record_listing)
    run_batch(*(make_loan(0, customer_id) for customer_id in range(100)))
    initial_files = list_parquet_files(f"{store.path}/delinquency_alerts")
    for offset in (1, 2, 3):
        alerts_df = run_batch(make_loan(offset, 7))
    assert (
        len(initial_files) == 8
        and len(initial_files - list_parquet_files(store.path)) == 1
    )
    assert len(listings_by_batch[-1]) == len(listings_by_batch[-2])
    assert len(list_parquet_files(f"{store.path}/streams")) == 8 + 1
    assert collect_sorted_rows(alerts_df.filter("months_over > 1")) == [
        (7, 0, month(0), month(3), 4)
    ]


def test_late_row_rewrites_only_its_month_and_next_month(spark, store, tmp_path):
    def run_stream():
        return loantrail.stream_monthly_features(spark, str(tmp_path), store.path)

    write_input_file(
        tmp_path,
        "loan_snapshots",
        [make_loan(n, average=10, balance=10, limit=50) for n in range(4)],
    )
    run_stream()
    unaffected_files = {
        f
        for n in (0, 3)
        for f in list_parquet_files(f"{store.monthly.path}/snapshot_date={month(n)}")
    }

    write_input_file(
        tmp_path, "loan_snapshots", [make_loan(1, average=10, balance=10, limit=50)]
    )
    assert collect_sorted_rows(run_stream(), "snapshot_date", "d127", "d149") == [
        (month(0), 0.2, None),
        (month(1), 0.4, 2.0),
        (month(2), 0.2, 0.5),
        (month(3), 0.2, 1.0),
    ]
    assert unaffected_files <= list_parquet_files(store.monthly.path)


def test_out_of_order_duplicate_updates_first_load_date(spark, store, tmp_path):
    row = make_loan(0)
    earlier_row = row | {"loaded_at": row["loaded_at"].replace(month=2)}
    for input_row in (row, earlier_row, row):
        write_input_file(tmp_path, "loan_snapshots", [input_row])
        result_df = loantrail.stream_load_monitor(spark, str(tmp_path), store.path)
    counts = collect_sorted_rows(
        result_df, "load_date", "rows_loaded", "new_rows", "completeness"
    )
    assert counts == [(date(2024, 2, 1), 1, 1, 1.0), (date(2024, 3, 1), 2, 0, 1.0)]
