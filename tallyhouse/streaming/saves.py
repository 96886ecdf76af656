"""Incremental refresh of the whole warehouse from a stream of workbook file versions.

Each version is parsed once. Its rows replace the previous version's in staging, and only the months
covered by either version are restated. A table of current versions tracks which months each one covers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
    when,
)

from tallyhouse.functions.stamps import DEFAULT_LOAD_TIME
from tallyhouse.lines import CONVENTIONAL_FORMULAS, Formula, get_required_lines
from tallyhouse.operators.dimensions import MissingLineError, validate_required_lines
from tallyhouse.plans import layers
from tallyhouse.plans.books import Books
from tallyhouse.plans.restatement import (
    get_all_periods,
    apply_master_data,
    restate_periods,
)
from tallyhouse.sources import layouts, workbooks
from tallyhouse.sources.inbox import (
    FILE_KEY,
    ingest_file_versions,
    get_latest_workbook_ids,
    has_inbox_table,
)
from tallyhouse.sources.tables import WORKBOOKS_TABLE, union_by_name
from tallyhouse.storage import schema
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize, working_tables
from tallyhouse.storage.warehouse import PartitionValues, Warehouse, open_warehouse
from tallyhouse.streaming.runner import StreamJob, get_refresh_seconds

logger = logging.getLogger(__name__)

_FILE_VERSION_FIELDS = {
    "workbook_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "modified_at": schema.TIMESTAMP,
}

CURRENT_FILE_VERSIONS = KeyedTable(
    "inbox",
    "current_saves",
    {**_FILE_VERSION_FIELDS, "periods": "array<int>", "flawed": "boolean"},
    keys=FILE_KEY,
)

_STAGING_TABLE_BY_SOURCE = {
    **dict.fromkeys(
        layouts.get_source_names(layouts.LEDGER_FEEDS), schema.STAGED_POSTINGS
    ),
    layouts.BRAND_SPEND.source: schema.STAGED_SPEND,
    layouts.PRODUCTS.source: schema.STAGED_PRODUCTS,
    layouts.ACCOUNTS.source: schema.STAGED_ACCOUNTS,
}


def refresh_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
    load_time: datetime = DEFAULT_LOAD_TIME,
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
) -> DataFrame:
    """Update every layer as workbooks are added or modified, and return the mart.

    After each batch the warehouse matches a full build from all file versions seen so far. If ``data_dir``
    is a directory tree of workbooks, they are first ingested into an inbox table in the warehouse.
    """
    warehouse = open_warehouse(spark, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            merge_file_versions(warehouse, batch_df, batch_id, load_time, formulas)
        except MissingLineError as error:
            logger.warning(
                "Batch %d is staged, and waits for a complete chart. %s",
                batch_id,
                error,
            )

    def run_stream(inbox_dir: str, keep_running: bool) -> None:
        job = StreamJob(
            spark, "refresh_from_workbooks", inbox_dir, warehouse, keep_running
        )
        job.run(job.table(WORKBOOKS_TABLE), process_batch)

    def ingest_and_process() -> None:
        ingest_file_versions(spark, data_dir, f"{warehouse.location}/inbox")
        run_stream(f"{warehouse.location}/inbox", keep_running=False)

    if has_inbox_table(spark, data_dir):
        run_stream(data_dir, keep_running=follow)
    else:
        ingest_and_process()
        while follow:
            sleep(get_refresh_seconds(spark))
            with working_tables():
                ingest_and_process()

    validate_required_lines(
        Books(layers.read_staging(warehouse)).codes, get_required_lines(formulas)
    )
    warehouse.publish(schema.MART)
    return warehouse.read(schema.MART)


def merge_file_versions(
    warehouse: Warehouse,
    file_versions: DataFrame,
    batch_id: int,
    load_time: datetime = DEFAULT_LOAD_TIME,
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
) -> None:
    """Merge one batch of file versions. The first batch is a full load, and replaying the latest is idempotent.

    A changed feed restates the months of its old and new rows. A product or account sheet restates only
    the months that use a changed record, so saving it again unchanged restates nothing.
    """
    typed_rows, changed_versions = _ingest_latest_versions(
        warehouse, file_versions, batch_id
    )
    if batch_id == layers.FULL_LOAD_BATCH_ID:
        layers.stage_typed_rows(warehouse, typed_rows)
        apply_master_data(warehouse, get_all_periods(warehouse), load_time, formulas)
    else:
        partitions_by_table = _replace_staged_rows(
            warehouse, typed_rows, changed_versions
        )
        periods = {
            period
            for table in schema.STAGED_FEED_TABLES
            for period in partitions_by_table.get(table, ())
        }
        if (
            schema.STAGED_PRODUCTS in partitions_by_table
            or schema.STAGED_ACCOUNTS in partitions_by_table
        ):
            apply_master_data(warehouse, periods, load_time, formulas)
        else:
            restate_periods(warehouse, periods, formulas)
    warehouse.publish(schema.MART)


def _ingest_latest_versions(
    warehouse: Warehouse, file_versions: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Parse and record the incoming versions that are now the latest. Return their rows, and the new and superseded versions."""
    incoming = file_versions.select(*_FILE_VERSION_FIELDS)
    existing = CURRENT_FILE_VERSIONS.read(warehouse, as_of=batch_id - 1, only=incoming)
    latest = materialize(
        incoming.join(
            get_latest_workbook_ids(union_by_name([existing, incoming])),
            "workbook_id",
            "left_semi",
        )
    )
    typed_rows = materialize(
        workbooks.parse_typed_rows(
            file_versions.join(latest, "workbook_id", "left_semi")
        )
    )

    is_invalid = (col("role") == "unreadable") | (
        (col("role") == "data") & ~workbooks.is_accepted()
    )
    workbook_summaries = typed_rows.groupBy("workbook_id").agg(
        collect_set(
            when(workbooks.is_accepted(), expr(schema.PERIOD_PARTITIONING.expression))
        ).alias("periods"),
        bool_or(is_invalid).alias("flawed"),
    )
    current = latest.join(workbook_summaries, "workbook_id").withColumn(
        "is_current", lit(True)
    )
    changed_versions = materialize(
        union_by_name([current, existing.join(latest, list(FILE_KEY), "left_semi")])
    )
    CURRENT_FILE_VERSIONS.update(
        warehouse, batch_id, changed_versions.where("is_current")
    )
    return typed_rows, changed_versions


def _replace_staged_rows(
    warehouse: Warehouse, typed_rows: DataFrame, changed_versions: DataFrame
) -> dict[Table, PartitionValues]:
    """Replace the changed versions' rows in staging and quarantine. Return the partitions with old or new rows, by table."""
    quarantine_partition = when(
        col("flawed"), expr(schema.WORKBOOK_PARTITIONING.expression)
    )
    file_partitions = changed_versions.select(
        "file_name",
        quarantine_partition.alias("shelf"),
        explode_outer("periods").alias("period"),
    )
    partitions_by_table: dict[Table, PartitionValues] = {}
    for source, periods, quarantine_partitions in (
        file_partitions.groupBy("file_name")
        .agg(*map(collect_set, ("period", "shelf")))
        .collect()
    ):
        targets = {
            _STAGING_TABLE_BY_SOURCE[source]: periods,
            schema.REJECTED_CELLS: quarantine_partitions,
            schema.UNREADABLE_FILES: quarantine_partitions,
        }
        for table, partitions in targets.items():
            partitions_by_table[table] = (
                {*partitions_by_table.get(table, ()), *partitions}
                if table.split
                else None
            )

    new_rows = layers.build_staging_layer(
        workbooks.build_extracts(typed_rows)
    ) | layers.build_workbook_quarantine(typed_rows)

    def rewrite_table(table: Table) -> None:
        def replace_rows(existing: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    existing.join(
                        changed_versions.select("workbook_id"),
                        "workbook_id",
                        "left_anti",
                    ),
                    new_rows[table],
                ]
            )

        warehouse.rewrite(table, replace_rows, partitions_by_table[table])

    run_concurrently(warehouse.spark, rewrite_table, partitions_by_table)
    return partitions_by_table
