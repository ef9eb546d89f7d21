"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from loantrail.definitions import render_plain_sql
from loantrail.periods import DEFAULT_ROOT, shift_month
from loantrail.sources.schemas import INPUT_TABLES

ROOT = DEFAULT_ROOT

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}

_COLUMN_ALIASES = {
    "paid_out": "instr_disburse_date",
    "matures": "loan_maturity_date",
    "drawdown_matures": "instr_maturity_date",
    "withdrawn": "instr_withdraw_date",
    "original": "instr_disburse_original_amt",
    "disbursed": "instr_disbur_lcy_amt",
    "limit": "instr_auth_lcy_amt",
    "balance": "instr_oustanding_lcy_amt",
    "average": "instr_avg_oustanding_lcy_amt",
    "payment": "instr_payment_lcy_amt",
    "dpd": "instr_dpd_no",
    "peak_dpd": "instr_dpd_max_no",
    "bureau_class": "instr_credit_code_cic",
    "own_class": "instr_credit_code_bf_cic",
    "ltv": "ltv_ratio",
}


def month(offset: int) -> date:
    """Return the month-end date `offset` months after the default root date."""
    return shift_month(ROOT, offset)


def make_loan(
    date_or_offset: int | date = 0,
    customer: int | None = 1,
    contract: int = 10,
    **values,
) -> dict:
    """Build a snapshot row for a date or a month offset from ROOT; omitted columns are null."""
    snapshot_date = (
        month(date_or_offset) if isinstance(date_or_offset, int) else date_or_offset
    )
    loaded_at = datetime.combine(snapshot_date + timedelta(days=1), time(2))
    keys = {
        "snapshot_date": snapshot_date,
        "customer_id": customer,
        "instr_nbr": contract,
    }
    return {**keys, "loaded_at": loaded_at} | {
        _COLUMN_ALIASES.get(n, n): v for n, v in values.items()
    }


def make_correction(
    correction_id: int, change_type: str | None, row: dict, issued_day: int = 1
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "issued_at": datetime(2024, 8, issued_day),
    }
    loan_columns = {name: value for name, value in row.items() if name != "loaded_at"}
    return {**metadata, "change_type": change_type, **loan_columns}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = INPUT_TABLES[table_name]
    assert all(set(row) <= set(schema) for row in rows), "unknown column"

    def build_column(name, data_type):
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def snapshots(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table("loan_snapshots", list(rows))).drop(
        "loaded_at"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file; omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the input tables in `data_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return query_duckdb(data_dir, render_plain_sql(query_name))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, using floating-point columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            )
            assert (
                is_equal
            ), f"{name}: {a!r} != {b!r} in the row that starts {expected_row[:4]}"


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
