"""Jobs that allocate brand-level advertising spend to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.money import total
from tallyhouse.operators import allocation
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import SKU_MONTH
from tallyhouse.operators.revisions import (
    upsert_revisions,
    find_changed_brands,
    init_revision_columns,
)
from tallyhouse.plans.books import read_products, read_sales, read_spend
from tallyhouse.sources.tables import REVISIONS_TABLE, read_table, union_by_name
from tallyhouse.storage import schema
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, open_warehouse

ALLOCATIONS = KeyedTable(
    "ods",
    "allocations",
    {**schema.ENTRY_FIELDS, "short_brand": "string"},
    keys=["short_brand"],
)


def read_allocation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sales, spend and products in the order the allocation operators expect."""
    return (
        read_sales(spark, data_dir),
        read_spend(spark, data_dir),
        read_products(spark, data_dir),
    )


def sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's share of its brand's monthly sales, used as the weight for allocating spend."""
    shares = allocation.compute_sales_shares(
        read_sales(spark, data_dir), read_products(spark, data_dir)
    )
    return shares.select(
        "sku_code", "short_brand", "year", "month", "amount", "brand_total", "share"
    )


def allocate_brand_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each spend posting across the brand's sales for that month, pro rata by sales amount."""
    return allocation.allocate_spend(*read_allocation_inputs(spark, data_dir)).drop(
        "short_brand"
    )


def unallocated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend postings that can't be allocated to a product and so are missing from the ledger, with the reason."""
    unallocated = allocation.unallocated(*read_allocation_inputs(spark, data_dir))
    return unallocated.select(
        "delivery_id", "gl_code_sap", "amount", "year", "month", "short_brand", "reason"
    )


def allocate_to_the_cent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate spend per SKU in amounts that sum exactly to the booked amount, so they can be posted back."""
    return allocation.apportion_spend(*read_allocation_inputs(spark, data_dir))


def carry_forward_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry spend from months without sales (e.g. before a launch) forward to the brand's next month with sales."""
    return allocation.carry_forward(*read_allocation_inputs(spark, data_dir))


def reallocate_after_product_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Restate stored allocations after products are added or change brand, and return the differences per SKU and month.

    Only brands that gained or lost a product are reallocated and rewritten.
    """
    warehouse = open_warehouse(spark, warehouse)
    sales, spend, products = read_allocation_inputs(spark, data_dir)
    ALLOCATIONS.update(warehouse, 0, allocation.allocate_spend(sales, spend, products))

    revised_products = materialize(
        upsert_revisions(
            init_revision_columns(products),
            read_table(spark, data_dir, REVISIONS_TABLE),
        )
    )
    changed_brands = materialize(find_changed_brands(products, revised_products))
    affected_products = lookup_join(
        revised_products, changed_brands, ["short_brand"], "left_semi"
    )
    ALLOCATIONS.update(
        warehouse,
        1,
        allocation.allocate_spend(sales, spend, affected_products),
        cleared=changed_brands,
    )

    before = ALLOCATIONS.read(
        warehouse, as_of=0, only=changed_brands
    ).withColumnRenamed("amount", "amount_before")
    after = ALLOCATIONS.read(warehouse, only=changed_brands).withColumnRenamed(
        "amount", "amount_after"
    )
    return (
        union_by_name([before, after])
        .groupBy(*SKU_MONTH)
        .agg(
            total("amount_before").alias("amount_before"),
            total("amount_after").alias("amount_after"),
        )
        .withColumn("difference", col("amount_after") - col("amount_before"))
        .where(col("difference") != 0)
    )
