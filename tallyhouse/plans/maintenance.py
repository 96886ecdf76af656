"""Maintenance jobs for a frequently refreshed warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    month,
    nullif,
    year,
)

from tallyhouse.functions.money import total
from tallyhouse.sources.tables import union_by_name
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, open_warehouse


def compact_staging(
    spark: SparkSession,
    data_dir: Warehouse | str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Merge the small files in the staging layer of the warehouse at ``data_dir``, and report on each period.

    Periods that are compact already are not written. After a stop it is simply run again. Rows of odd
    periods are reported together, without year and month.
    """
    warehouse = open_warehouse(spark, data_dir)

    def compact_and_report(table: Table) -> DataFrame:
        warehouse.finish_rewrite(table)
        before = materialize(
            get_partition_file_stats(warehouse, table).select(
                "part", col("files").alias("files_before")
            )
        )
        compact(warehouse, table, target_bytes)
        after = get_partition_file_stats(warehouse, table).toDF(
            "part", "files_after", "bytes_after"
        )
        report = (
            _summarize_table(warehouse, table).join(before, "part").join(after, "part")
        )
        period = nullif("part", lit(schema.INVALID_PERIOD_PARTITION))
        key_columns = {
            "table_name": lit(table.name),
            "year": floor(period / 100).cast("int"),
            "month": period % 100,
        }
        return report.withColumns(key_columns).select(*key_columns, *report.columns[1:])

    return union_by_name(
        run_concurrently(spark, compact_and_report, schema.STAGED_FEED_TABLES)
    )


def _summarize_table(warehouse: Warehouse, table: Table) -> DataFrame:
    by_partition = warehouse.read(table).groupBy(
        expr(table.split.expression).alias("part")
    )
    arrival_months = count_distinct(year("arrived_at"), month("arrived_at"))
    return by_partition.agg(
        count("*").alias("row_count"),
        total().alias("amount"),
        arrival_months.alias("arrival_months"),
    )
