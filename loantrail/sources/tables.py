"""I/O for the input tables at ``<data_dir>/<table>.parquet``, each a file or a directory."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantrail.sources import files
from loantrail.sources.schemas import (
    AMOUNT_TYPE,
    INPUT_TABLES,
    LOAN_COLUMNS,
    Columns,
    to_ddl,
)

# One sentinel per data type, chosen so that no real file contains it in every row.
_SENTINEL_VALUES = {
    "date": "1607-03-11",
    "bigint": "-7046029254386353131",
    AMOUNT_TYPE: "-7046029254386353.13",
    "decimal(9,4)": "-70460.2925",
}


class SchemaError(ValueError):
    """Raised when a table does not match the schema that the jobs expect."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Columns | None = None
) -> DataFrame:
    """Read a table with its declared schema, preserving column order even if it is partitioned."""
    columns = columns or INPUT_TABLES[table]
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(table_path(data_dir, table))
        .selectExpr(*columns)
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, source_table: str | None = None
) -> DataFrame:
    """Read the loan columns of the staged snapshots, the only columns the features depend on.

    If ``source_table`` is given, read that catalog table or view instead of ``data_dir``.
    """
    if source_table is None:
        return read_table(spark, data_dir, "loan_snapshots", LOAN_COLUMNS)
    casts = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in LOAN_COLUMNS.items()
    )
    return spark.table(source_table).selectExpr(*casts)


def validate_loan_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise ``SchemaError`` if a loan column is missing or has the wrong type in any file.

    A missing column would otherwise silently read as null. All files are checked on the executors:
    types by merging the Parquet footer schemas, and missing columns by reading with a sentinel
    default and finding files where every row has that value.
    """
    path = table_path(data_dir, "loan_snapshots")
    try:
        merged_df = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise SchemaError(
            "loan_snapshots: its files disagree on a column's type"
        ) from exc
    actual_types = {name.lower(): data_type for name, data_type in merged_df.dtypes}
    errors = [
        f"{name} should be {expected} but is {actual_types.get(name, 'missing')}"
        for name, expected in LOAN_COLUMNS.items()
        if actual_types.get(name) != expected
    ]
    if errors := errors or _find_missing_file_columns(spark, path):
        raise SchemaError("loan_snapshots: " + "; ".join(errors))


def _find_missing_file_columns(spark: SparkSession, path: str) -> list[str]:
    sentinels = {
        name: f"CAST('{_SENTINEL_VALUES[t]}' AS {t})"
        for name, t in LOAN_COLUMNS.items()
    }
    schema = StructType.fromDDL(to_ddl(LOAN_COLUMNS))
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr("*", "_metadata.file_path AS file")
    )
    missing_flags = (
        expr(f"every({name} <=> {value}) AS {name}")
        for name, value in sentinels.items()
    )
    sample_file_exprs = (
        f"min(file) FILTER (WHERE {name}) AS {name}" for name in LOAN_COLUMNS
    )
    sample_files = (
        df.groupBy("file")
        .agg(*missing_flags)
        .selectExpr(*sample_file_exprs)
        .first()
        .asDict()
    )
    return [
        f"{name} is missing from {file}" for name, file in sample_files.items() if file
    ]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    if not files.is_folder(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(data_dir, "{" + table + "}")
    return reader.parquet(path)


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files using a random application attempt ID.

    With the shared default ID, the commit would also pick up files left by a killed append.
    """
    attempt_id = random.randrange(1, 2**31)
    writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(path)


def rows_to_arrow(rows: Sequence[Sequence], columns: Columns) -> pa.Table:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, e.g. of log entries or model weights, without a Python worker."""
    return spark.createDataFrame(
        rows_to_arrow(rows, columns), StructType.fromDDL(to_ddl(columns))
    )
