"""File system utilities for any Hadoop-compatible storage that Spark is configured to access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_millis: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files_recursive(spark: SparkSession, root: str) -> Iterator[FileInfo]:
    """Yield every file under ``root``. Spark's own listing skips empty files and names starting with ``_`` or ``.``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, root)
    for status in file_system.listStatus(hadoop_path):
        path = status.getPath().toString()
        if status.isDirectory():
            yield from list_files_recursive(spark, path)
        else:
            yield FileInfo(path, status.getLen(), status.getModificationTime())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())
