"""Read the inbox of workbook files and select the latest version of each."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    struct,
    substring_index,
    timestamp_add,
    when,
)

from tallyhouse.functions.stamps import timestamp_literal
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.sources import layouts
from tallyhouse.sources.tables import (
    WORKBOOKS_TABLE,
    read_table,
    union_by_name,
    table_path,
)
from tallyhouse.storage import files
from tallyhouse.storage.scratch import materialize

FILE_KEY = ("folder", "file_name")
FILE_VERSION_ORDER = ("modified_at", "workbook_id")
FILE_VERSION_COLUMNS = ("workbook_id", *FILE_KEY, "modified_at")

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_millis": pa.int64()}
)
_HIDDEN_FILE_PATTERN = r"^[._]|\._COPYING_$"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def has_inbox_table(spark: SparkSession, location: str) -> bool:
    return files.exists(spark, table_path(location, WORKBOOKS_TABLE))


def read_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per file version from the ``workbooks`` table in ``location``, falling back to the files under it."""
    if has_inbox_table(spark, location):
        return read_table(spark, location, WORKBOOKS_TABLE)
    return read_directory_tree(spark, location)


def read_directory_tree(
    spark: SparkSession, root: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``root`` as inbox rows, assigning IDs in order of modification time and path.

    Versions already in ``existing_df`` are skipped, and IDs continue from its maximum.
    Only new versions are read, on the executors. A file whose name starts with a dot or an underscore
    can't be an expected workbook, so it is returned with empty content.
    """
    listing_table = pa.Table.from_pylist(
        [file._asdict() for file in files.list_files_recursive(spark, root)],
        _LISTING_SCHEMA,
    )
    listing_df = spark.createDataFrame(listing_table).select(
        "path",
        "size",
        lit(root).alias("root"),
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_add(
            "MILLISECOND", "modified_millis", timestamp_literal(datetime(1970, 1, 1))
        ).alias("modified_at"),
    )
    max_id = 0
    if existing_df is not None:
        listing_df = listing_df.join(
            existing_df, [*FILE_KEY, "modified_at"], "left_anti"
        )
        max_id = existing_df.agg(F.max("workbook_id")).first()[0] or 0

    def add_row_number(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.running_sum(df, ["modified_at", "path"], place=lit(1))

    numbered_df = materialize(
        apply_per_group(listing_df, ["root"], add_row_number).withColumn(
            "workbook_id", col("place") + max_id
        )
    )
    should_read = (col("size") > 0) & ~col("file_name").rlike(_HIDDEN_FILE_PATTERN)
    version_dfs = [numbered_df.where(~should_read).withColumn("content", lit(b""))]
    # Spark reads explicitly listed paths even if a parent directory has a hidden name.
    if path_rows := numbered_df.where(should_read).select("path").collect():
        escaped_paths = [
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", row.path) for row in path_rows
        ]
        version_dfs.append(
            spark.read.format("binaryFile")
            .load(escaped_paths)
            .join(numbered_df, "path")
        )
    return union_by_name(version_dfs).select(*FILE_VERSION_COLUMNS, "content")


def ingest_file_versions(spark: SparkSession, root: str, data_dir: str) -> None:
    """Append new or modified files under ``root`` to the inbox table in ``data_dir``.

    A streaming file source ignores files overwritten in place, whereas the table stores each version as a row.
    """
    existing_df = (
        read_table(spark, data_dir, WORKBOOKS_TABLE)
        if has_inbox_table(spark, data_dir)
        else None
    )
    new_versions_df = read_directory_tree(spark, root, existing_df)
    if existing_df is None or not new_versions_df.isEmpty():
        new_versions_df.write.mode("append").parquet(
            table_path(data_dir, WORKBOOKS_TABLE)
        )


def is_expected_file(
    sheet_layouts: tuple[layouts.SheetLayout, ...] = layouts.LAYOUTS,
) -> Column:
    """Return a predicate for files whose name exactly matches the source name of one of ``sheet_layouts``."""
    return col("file_name").isin(layouts.get_source_names(sheet_layouts))


def latest_workbook_id(condition: Column | bool = True) -> Column:
    """Return an aggregate expression for the ``workbook_id`` of the latest version matching ``condition``."""
    return F.max(when(lit(condition), struct(*FILE_VERSION_ORDER)))["workbook_id"]


def get_latest_workbook_ids(inbox_df: DataFrame) -> DataFrame:
    """Return the ``workbook_id`` of each expected file's latest version, without reading file content."""
    return (
        inbox_df.where(is_expected_file())
        .groupBy(*FILE_KEY)
        .agg(latest_workbook_id().alias("workbook_id"))
        .select("workbook_id")
    )


def get_latest_file_versions(inbox_df: DataFrame) -> DataFrame:
    """Return the latest version of each expected file, dropping unexpected files and superseded versions."""
    return inbox_df.join(get_latest_workbook_ids(inbox_df), "workbook_id", "left_semi")
