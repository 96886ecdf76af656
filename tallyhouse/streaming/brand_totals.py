"""Running totals per brand and month.

Brands come from the product dimension, which may be too large to broadcast, and the data is skewed:
one SKU can make up a third of a batch. Each batch is therefore pre-aggregated by SKU, joined, and then
merged into the stored totals. A stateful aggregation would have to join every individual posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.ledger import (
    BRAND_MONTH,
    SKU_MONTH,
    is_sale_row,
    normalize_sku_codes,
)
from tallyhouse.operators.profit import with_posted_line
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_accounts, read_products
from tallyhouse.sources.layouts import BRAND_SPEND, LEDGER_FEEDS, SALES
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.schema import TIMESTAMP
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob

_BRAND_MONTH_FIELDS = {"short_brand": "string", "year": "int", "month": "int"}

FLASH_TOTALS = KeyedTable(
    "monitoring",
    "flash_totals",
    {
        **_BRAND_MONTH_FIELDS,
        "line": "string",
        "row_count": "bigint",
        "amount": TOTAL_TYPE,
        "last_arrived_at": TIMESTAMP,
    },
    keys=[*BRAND_MONTH, "line"],
)
# Brand-months that only have sales are also stored, with a null status, because their spend may arrive later.
SPEND_STATUS = KeyedTable(
    "monitoring",
    "spend_status",
    {
        **_BRAND_MONTH_FIELDS,
        **{"spend": TOTAL_TYPE, "sales_amount": TOTAL_TYPE},
        **{
            "first_spend_at": TIMESTAMP,
            "first_sales_at": TIMESTAMP,
            "status": "string",
        },
    },
    keys=BRAND_MONTH,
)


def stream_line_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain flash (preliminary) totals per brand, month and line ahead of the full refresh."""
    job = StreamJob(spark, "line_totals", data_dir, warehouse, follow)
    products = materialize(read_products(spark, data_dir))
    accounts = materialize(read_accounts(spark, data_dir))
    aggregations = [
        F.sum("row_count").alias("row_count"),
        total().alias("amount"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings = with_posted_line(normalize_sku_codes(batch_df), accounts)
        postings = postings.withColumns(
            {"row_count": lit(1), "last_arrived_at": col("arrived_at")}
        )
        enriched = join_products(
            postings.groupBy(*SKU_MONTH, "line").agg(*aggregations), products
        )
        FLASH_TOTALS.update(
            job.warehouse,
            batch_id,
            FLASH_TOTALS.combined(job.warehouse, batch_id, enriched, aggregations),
        )

    job.run(job.feeds(*LEDGER_FEEDS), process_batch)
    return FLASH_TOTALS.read(job.warehouse)


def stream_spend_wait(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Match the spend and sales streams by brand-month, and report which spend still needs sales for allocation."""
    job = StreamJob(spark, "spend_wait", data_dir, warehouse, follow)
    products = materialize(
        read_products(spark, data_dir).withColumnRenamed("short_brand", "product_brand")
    )
    aggregations = [
        *(total(name).alias(name) for name in ("spend", "sales_amount")),
        *(F.min(name).alias(name) for name in ("first_spend_at", "first_sales_at")),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            _with_spend_and_sales_columns(normalize_sku_codes(batch_df))
            .groupBy("sku_code", *BRAND_MONTH)
            .agg(*aggregations)
        )
        enriched = join_products(totals, products).withColumn(
            "short_brand", coalesce("short_brand", "product_brand")
        )
        merged = SPEND_STATUS.combined(
            job.warehouse,
            batch_id,
            enriched.where(all_not_null(*BRAND_MONTH)),
            aggregations,
        )
        SPEND_STATUS.update(
            job.warehouse, batch_id, merged.withColumn("status", _spend_status())
        )

    job.run(job.feeds(SALES, BRAND_SPEND), process_batch)
    return SPEND_STATUS.read(job.warehouse).where(isnotnull("status"))


def _with_spend_and_sales_columns(df: DataFrame) -> DataFrame:
    amount = col("amount")
    arrived_at = col("arrived_at")
    return df.withColumns(
        {
            "spend": when(~is_sale_row(), amount),
            "sales_amount": when(is_sale_row(), amount),
            "first_spend_at": when(~is_sale_row(), arrived_at),
            "first_sales_at": when(is_sale_row(), arrived_at),
        }
    )


def _spend_status() -> Column:
    return (
        when(isnull("first_spend_at"), None)
        .when(isnull("first_sales_at"), "waiting")
        .when(col("sales_amount") == 0, "zero_sales")
        .when(col("first_sales_at") > col("first_spend_at"), "waited")
        .otherwise("ready")
    )
