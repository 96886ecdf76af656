"""Jobs that maintain the product and account dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.stamps import DEFAULT_LOAD_TIME
from tallyhouse.operators.dimensions import format_validity_timestamps
from tallyhouse.operators.revisions import (
    upsert_revisions,
    build_product_history,
    get_rejected_revisions,
    init_revision_columns,
)
from tallyhouse.plans import layers
from tallyhouse.plans.books import read_products
from tallyhouse.sources import layouts
from tallyhouse.sources.tables import REVISIONS_TABLE, read_sheet, read_table
from tallyhouse.storage import schema
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, open_warehouse

REVISED_PRODUCTS = Table(
    "ods",
    "prod_revised",
    {
        **schema.PRODUCT_FIELDS,
        "changed_at": schema.TIMESTAMP,
        "revision_id": "bigint",
        "outcome": "string",
    },
    key="sku_code",
)
PRODUCT_HISTORY = Table(
    "dds",
    "dim_prods_history",
    {
        "sku_code": "int",
        "version_no": "int",
        **schema.PRODUCT_FIELDS,
        **schema.VALIDITY_FIELDS,
    },
)


def dim_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write one row per SKU, valid from ``load_time``, and quarantine rows with a missing or duplicate SKU."""
    warehouse = open_warehouse(spark, warehouse)
    warehouse.replace(
        layers.build_ods_products(
            read_sheet(spark, data_dir, layouts.PRODUCTS), load_time
        )
    )
    return format_validity_timestamps(warehouse.read(schema.ODS_PRODUCTS))


def dim_accounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Write one row per account, flag the first account of each statement line, and quarantine rejected rows."""
    warehouse = open_warehouse(spark, warehouse)
    warehouse.replace(
        layers.build_ods_accounts(read_sheet(spark, data_dir, layouts.ACCOUNTS))
    )
    return warehouse.read(schema.ODS_ACCOUNTS).drop("workbook_id")


def quarantine_revisions(
    warehouse: Warehouse,
    revisions: DataFrame,
    batch_id: int = layers.FULL_LOAD_BATCH_ID,
) -> None:
    """Quarantine the revisions in a batch that have no valid SKU."""
    rejected = get_rejected_revisions(revisions).withColumn("batch_id", lit(batch_id))
    warehouse.replace_partitions({schema.REJECTED_REVISIONS: rejected})


def merge_revisions(
    warehouse: Warehouse,
    revisions: DataFrame,
    batch_id: int = layers.FULL_LOAD_BATCH_ID,
) -> None:
    """Upsert revisions into the stored products. The merge is idempotent and accepts batches in any order."""
    quarantine_revisions(warehouse, revisions, batch_id)
    warehouse.replace(
        {
            REVISED_PRODUCTS: materialize(
                upsert_revisions(warehouse.read(REVISED_PRODUCTS), revisions)
            )
        }
    )


def upsert_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load the product sheet, upsert its revisions, and return each product with its merge outcome."""
    warehouse = open_warehouse(spark, warehouse)
    warehouse.replace(
        {REVISED_PRODUCTS: init_revision_columns(read_products(spark, data_dir))}
    )
    merge_revisions(warehouse, read_table(spark, data_dir, REVISIONS_TABLE))
    return warehouse.read(REVISED_PRODUCTS).drop("changed_at")


def product_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product history, with a new version for each change of brand or portfolio."""
    warehouse = open_warehouse(spark, warehouse)
    revisions = read_table(spark, data_dir, REVISIONS_TABLE)
    warehouse.replace(
        {
            PRODUCT_HISTORY: build_product_history(
                read_products(spark, data_dir), revisions
            )
        }
    )
    return format_validity_timestamps(warehouse.read(PRODUCT_HISTORY))
