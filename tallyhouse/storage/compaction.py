"""Compaction of the small files that appends create in tables with a computed partition column."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, regexp_extract

from tallyhouse.storage import files
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.schema import Table
from tallyhouse.storage.warehouse import Warehouse, skip_shuffle_if_large

TARGET_FILE_BYTES = 128 << 20
COMPACTION_INTERVAL_BATCHES = 10

# At or above this size, per-file overhead is negligible relative to the row data.
_MIN_FULL_FILE_BYTES = 64 << 10


def get_partition_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the file count (``files``) and size (``bytes``) per partition (``part``) without opening any files."""
    spark = warehouse.spark
    path = warehouse.path(table)
    if not files.exists(spark, path):
        return spark.sql("SELECT 0 AS part, 0L AS files, 0L AS bytes WHERE false")
    partition = regexp_extract("path", r"=(-?\d+)/[^/]*$", 1).cast("int").alias("part")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.groupBy(partition).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite partitions averaging under half of ``target_bytes`` per file, allowing one extra file. Rows are unchanged."""
    warehouse.finish_rewrite(table)
    fragmented_partitions = (
        get_partition_file_stats(warehouse, table)
        .where(col("files") > 1 + 2 * col("bytes") / target_bytes)
        .collect()
    )

    def prepare_draft(df: DataFrame) -> DataFrame:
        has_high_overhead = any(
            target_bytes <= row.bytes < row.files * _MIN_FULL_FILE_BYTES
            for row in fragmented_partitions
        )
        return df if has_high_overhead else skip_shuffle_if_large(table, df)

    def repartition_by_output_file(draft_table: Table) -> DataFrame:
        # Small files are mostly overhead, so derive each partition's file count from the draft table's size.
        file_counts = {
            row.part: max(row.bytes // target_bytes, 1)
            for row in get_partition_file_stats(warehouse, draft_table).collect()
        }
        if not file_counts:
            return warehouse.read(draft_table)
        partition_index = (
            array_position(lit(list(file_counts)), expr(table.split.expression)) - 1
        )
        file_offset = lit([0, *accumulate(file_counts.values())])[partition_index]
        file_count = lit(list(file_counts.values()))[partition_index]
        file_no = (file_offset + col("_metadata.row_index") % file_count).cast("int")
        return (
            warehouse.read(draft_table)
            .withColumn("file_no", file_no)
            .repartitionById(sum(file_counts.values()), "file_no")
        )

    warehouse.rewrite(
        table,
        prepare_draft,
        [row.part for row in fragmented_partitions],
        repartition_by_output_file,
    )


def compact_periodically(warehouse: Warehouse, batch_id: int, *tables: Table) -> None:
    """Compact ``tables`` at a fixed batch interval. Call after each micro-batch so that small files don't accumulate."""
    if (batch_id + 1) % COMPACTION_INTERVAL_BATCHES == 0:
        run_concurrently(
            warehouse.spark, lambda table: compact(warehouse, table), tables
        )
