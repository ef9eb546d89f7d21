"""Directory listing and small-file I/O via the Hadoop FileSystem API, for any Spark storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def names_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the entries in ``folder``, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            yield status.getPath().getName()


def read(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file by renaming a hidden temp file, so readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(content)
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"another job has written {folder}/{name}")
