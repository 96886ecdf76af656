"""Storing each layer of the warehouse, and building them all in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.stamps import DEFAULT_LOAD_TIME
from tallyhouse.lines import CONVENTIONAL_FORMULAS, Formula
from tallyhouse.operators import dimensions
from tallyhouse.operators.profit import append_derived_entries
from tallyhouse.plans.books import Books
from tallyhouse.sources import workbooks
from tallyhouse.sources.inbox import get_latest_file_versions
from tallyhouse.sources.tables import Extracts
from tallyhouse.storage import schema
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize, working_tables
from tallyhouse.storage.warehouse import (
    PartitionValues,
    Warehouse,
    skip_shuffle_if_large,
)

# Batch ID used when staging a full load.
FULL_LOAD_BATCH_ID = 0

BUILD_PROGRESS = Table(
    "control", "build_progress", {"run_id": "string", "stored_layers": "int"}
)

# Maps target tables to their contents, to be written together.
TableData = dict[Table, DataFrame]


def build_staged_feeds(
    postings: DataFrame, spend: DataFrame, batch_id: int = FULL_LOAD_BATCH_ID
) -> TableData:
    """Build one batch of the two period-based staging tables, postings and spend."""
    feeds = {schema.STAGED_POSTINGS: postings, schema.STAGED_SPEND: spend}
    return {
        table: _with_lineage_columns(df).withColumn("batch_id", lit(batch_id))
        for table, df in feeds.items()
    }


def build_staging_layer(extracts: Extracts) -> TableData:
    """Build the staging tables from the four extracts as delivered."""
    sheets = {
        schema.STAGED_PRODUCTS: extracts.products,
        schema.STAGED_ACCOUNTS: extracts.accounts,
    }
    feeds = build_staged_feeds(extracts.postings, extracts.spend)
    return {
        table: skip_shuffle_if_large(table, df) for table, df in feeds.items()
    } | sheets


def build_workbook_quarantine(typed_rows: DataFrame) -> TableData:
    """Build the quarantine tables for rejected cells and unreadable files."""
    return {
        schema.REJECTED_CELLS: workbooks.get_rejected_cells(typed_rows),
        schema.UNREADABLE_FILES: workbooks.get_unreadable_files(typed_rows),
    }


def build_ods_products(sheet: DataFrame, load_time: datetime) -> TableData:
    """Split the product sheet into the dimension and its quarantine table."""
    return {
        schema.ODS_PRODUCTS: dimensions.with_validity_period(
            dimensions.build_product_dimension(sheet), load_time
        ),
        schema.REJECTED_PRODUCTS: dimensions.rejected_products(sheet),
    }


def build_ods_accounts(sheet: DataFrame) -> TableData:
    """Split the chart of accounts into the dimension and its quarantine table."""
    return {
        schema.ODS_ACCOUNTS: dimensions.with_first_of_line_flag(
            dimensions.build_account_dimension(sheet)
        ),
        schema.REJECTED_ACCOUNTS: dimensions.rejected_accounts(sheet),
    }


def build_ods_layer(extracts: Extracts, load_time: datetime) -> TableData:
    """Build the cleaned ledger, unallocated spend and master data tables."""
    books = Books(extracts)
    ledger = skip_shuffle_if_large(schema.ODS_LEDGER, books.ledger, extracts.postings)
    entry_tables = {
        schema.ODS_LEDGER: ledger,
        schema.UNALLOCATED_SPEND: _with_lineage_columns(books.unallocated),
    }
    return (
        entry_tables
        | build_ods_products(extracts.products, load_time)
        | build_ods_accounts(extracts.accounts)
    )


def build_star_dimensions(products: DataFrame, accounts: DataFrame) -> TableData:
    return {
        schema.DIM_PRODUCTS: products,
        schema.DIM_ACCOUNTS: accounts,
        schema.DIM_CALENDAR: dimensions.build_calendar_dimension(products.sparkSession),
    }


def build_star_layer(
    fact: DataFrame, products: DataFrame, accounts: DataFrame
) -> TableData:
    """Assemble the star schema from the fact table and its three dimensions."""
    return {schema.FACT: fact} | build_star_dimensions(products, accounts)


def stage_workbooks(warehouse: Warehouse, file_versions: DataFrame) -> None:
    """Overwrite staging with the latest workbook versions, parsing them once for all staging tables."""
    with working_tables():
        stage_typed_rows(
            warehouse,
            materialize(
                workbooks.parse_typed_rows(get_latest_file_versions(file_versions))
            ),
        )


def stage_typed_rows(warehouse: Warehouse, typed_rows: DataFrame) -> None:
    """Overwrite the staging and quarantine tables with already parsed workbook rows."""
    warehouse.replace(
        build_staging_layer(workbooks.build_extracts(typed_rows))
        | build_workbook_quarantine(typed_rows)
    )


def read_staging(warehouse: Warehouse, periods: PartitionValues = None) -> Extracts:
    """Read the staged extracts across all batches, optionally limiting postings and spend to ``periods``."""
    return Extracts(
        postings=warehouse.read(schema.STAGED_POSTINGS, periods),
        spend=warehouse.read(schema.STAGED_SPEND, periods),
        products=warehouse.read(schema.STAGED_PRODUCTS),
        accounts=warehouse.read(schema.STAGED_ACCOUNTS),
    )


def write_ods_layer(warehouse: Warehouse, load_time: datetime) -> None:
    """Rebuild the ODS layer from the stored staging layer."""
    warehouse.replace(build_ods_layer(read_staging(warehouse), load_time))


def write_star_layer(warehouse: Warehouse, formulas: Sequence[Formula]) -> None:
    """Rebuild the star schema from the stored ODS layer. The mart is unpublished until the star schema is complete."""
    accounts, products, ledger = map(warehouse.read, schema.ODS_TABLES)
    fact = append_derived_entries(
        ledger, accounts, formulas, dimensions.get_account_codes_by_line(accounts)
    )
    warehouse.withdraw(schema.MART)
    warehouse.replace(
        build_star_layer(
            skip_shuffle_if_large(schema.FACT, fact, ledger), products, accounts
        )
    )


def build(
    warehouse: Warehouse,
    inputs: Extracts | DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
    run_id: str | None = None,
) -> None:
    """Write the staging, ODS and star layers from typed extracts or a workbook inbox, then publish the mart.

    Each layer is built from the stored output of the previous one. To resume an interrupted build, call
    again with the same ``run_id``: completed layers are skipped and the incomplete one is overwritten.
    """
    steps: list[Callable[[], None]] = [
        lambda: _write_staging_layer(warehouse, inputs),
        lambda: write_ods_layer(warehouse, load_time),
        lambda: write_star_layer(warehouse, formulas),
    ]
    completed_layers = _get_completed_layer_count(warehouse, run_id) if run_id else 0
    if not completed_layers:
        # Invalidate any earlier run's progress, since its layers are about to be overwritten.
        _record_progress(warehouse, run_id, 0)
    for layer_no, step in enumerate(
        steps[completed_layers:], start=completed_layers + 1
    ):
        step()
        if run_id:
            _record_progress(warehouse, run_id, layer_no)
    warehouse.publish(schema.MART)


def _write_staging_layer(warehouse: Warehouse, inputs: Extracts | DataFrame) -> None:
    if isinstance(inputs, Extracts):
        warehouse.replace(build_staging_layer(inputs))
    else:
        stage_workbooks(warehouse, inputs)


def _get_completed_layer_count(warehouse: Warehouse, run_id: str) -> int:
    progress = warehouse.read(BUILD_PROGRESS).where(col("run_id") == run_id).first()
    return progress.stored_layers if progress else 0


def _record_progress(
    warehouse: Warehouse, run_id: str | None, completed_layers: int
) -> None:
    progress = warehouse.spark.sql(
        "SELECT ? AS run_id, ? AS stored_layers", [run_id, completed_layers]
    )
    warehouse.replace({BUILD_PROGRESS: progress})


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add missing lineage columns as nulls. Rows come from a workbook or a delivery, so only one set is populated."""
    lineage_fields = {**schema.SHEET_POSITION_FIELDS, **schema.DELIVERY_FIELDS}
    return df.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in lineage_fields.items()
            if name not in df.columns
        }
    )
