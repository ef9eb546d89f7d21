"""Intermediate tables on shared storage, used to truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loantrail.sources.scratch import new_scratch_path, written


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch table that outlives any ``ScratchDirectory``, and read it back."""
    return written(df, new_scratch_path(df.sparkSession))


class ScratchDirectory:
    """Context manager for a directory of temporary tables that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._tables = 0

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return written(df, f"{self._folder}/{self._tables}")
