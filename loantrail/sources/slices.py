"""Partitioned Parquet tables that support partition-level overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loantrail.operators.sizing import estimate_num_partitions, widened
from loantrail.sources import files
from loantrail.sources.schemas import Columns, to_ddl
from loantrail.sources.tables import append

# A partition is identified by its partition column value, or by a tuple for multiple columns.
PartitionValue = date | int | str | tuple

# Up to this many partitions, one file per task and partition is cheaper than an extra shuffle.
_FEW_PARTITIONS_THRESHOLD = 3

_PARTITION_VALUE_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}


def _as_tuple(name: PartitionValue) -> tuple:
    return name if isinstance(name, tuple) else (name,)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a fixed schema, partitioned by the ``slice_by`` columns.

    Overwrites use Spark's dynamic partition overwrite: tasks write to a staging directory and
    partitions are committed only after every task has succeeded. A run that fails or loses
    executors therefore leaves no partially written partition, and reruns are idempotent.

    With ``gather``, rows are rebalanced by partition before writing, which suits shuffle output.
    Disable it when rows come directly from input files that each span few partitions, or when
    they are already in a few well-sized tasks and are too large to shuffle again.
    """

    spark: SparkSession
    path: str
    columns: Columns
    slice_by: tuple[str, ...] = ("snapshot_date",)
    gather: bool = True

    def slices(
        self, candidates: Iterable[PartitionValue] | None = None
    ) -> set[PartitionValue]:
        """Return the existing partitions, pruning the listing to ``candidates`` if given."""
        requested = None if candidates is None else set(map(_as_tuple, candidates))
        existing: set[tuple] = {()}
        for depth, column in enumerate(self.slice_by, start=1):
            parse, prefix = _PARTITION_VALUE_PARSERS[self.columns[column]], f"{column}="
            existing = {
                (*parent, parse(name.removeprefix(prefix)))
                for parent in existing
                for name in files.names_in(self.spark, self._folder(parent))
                if name.startswith(prefix)
            }
            if requested is not None:
                existing &= {values[:depth] for values in requested}
        return {values if len(values) > 1 else values[0] for values in existing}

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table or the given partitions. A missing table or partition reads as empty."""
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                self._folder(partition) for partition in sorted(self.slices(partitions))
            ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.columns)

    def replace(self, df: DataFrame, partitions: Iterable[PartitionValue] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``."""
        partitions = set(partitions)
        writer = self._writer(
            df, few_slices=0 < len(partitions) <= _FEW_PARTITIONS_THRESHOLD
        )
        self._overwrite(writer, self.slices(partitions))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(self._writer(df), self.slices())

    def upsert(
        self, df: DataFrame, keys: DataFrame, partitions: Iterable[PartitionValue]
    ) -> None:
        """Replace the existing rows that match ``keys`` with ``df``, within ``partitions``.

        Keys with no row in ``df`` are deleted. All rows must belong to the given partitions.
        """
        partitions = set(partitions)
        retained_df = self.read(partitions)
        if self.slices(partitions):
            num_tasks = estimate_num_partitions(retained_df)
            join_keys = keys.columns
            retained_df = widened(retained_df, num_tasks, *join_keys).join(
                widened(keys, num_tasks, *join_keys), join_keys, "left_anti"
            )
        self.replace(retained_df.unionByName(df.selectExpr(*self.columns)), partitions)

    def add_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Append only rows whose key is not in the table, making repeated loads idempotent.

        If the key determines the partition, pass the rows' ``partitions`` to avoid a full scan.
        """
        if existing := self.slices(partitions):
            df = df.join(
                self.read(existing).selectExpr(*key_columns),
                list(key_columns),
                "left_anti",
            )
        append(self._writer(df), self.path)

    def any_file(self, name: PartitionValue) -> str | None:
        """Return one of the partition's files, or None. File names change on every overwrite."""
        path = self._folder(name)
        entries = files.names_in(self.spark, path)
        return next(
            (f"{path}/{entry}" for entry in entries if entry.endswith(".parquet")), None
        )

    def _overwrite(
        self, writer: DataFrameWriter, partitions: set[PartitionValue]
    ) -> None:
        old_files = {partition: self.any_file(partition) for partition in partitions}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        for partition, old_file in old_files.items():
            # File names are unique per write, so a remaining file means the partition got no rows.
            if old_file and files.exists(self.spark, old_file):
                empty_df = self._no_rows().drop(*self.slice_by)
                empty_df.write.mode("overwrite").parquet(self._folder(partition))

    def _writer(self, df: DataFrame, few_slices: bool = False) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *(f"CAST({n} AS {t}) AS {n}" for n, t in self.columns.items())
        )
        if self.gather and not few_slices:
            # Without this, every task writes a small file to every partition. Unlike repartition,
            # rebalance splits a large partition across tasks according to its size.
            typed_df = typed_df.hint("rebalance", *self.slice_by)
        # Amounts and ratios have high cardinality, so dictionary encoding would only add overhead.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name, data_type in self.columns.items()
            if data_type.startswith(("double", "decimal"))
        }
        return typed_df.write.partitionBy(*self.slice_by).options(
            compression="zstd", **encoding_options
        )

    def _folder(self, name: PartitionValue) -> str:
        return "/".join(
            [self.path, *(f"{c}={v}" for c, v in zip(self.slice_by, _as_tuple(name)))]
        )

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
