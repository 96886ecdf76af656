"""Readers for typed inputs, stored as one Parquet table per sheet type in a single data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.lines import SALES_PLACEHOLDER
from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import COLUMN_TYPES, SheetLayout

REVISIONS_TABLE = "product_revisions"
WORKBOOKS_TABLE = "workbooks"
QUANTITIES_TABLE = "sales_quantities"
BUDGET_TABLE = "brand_budget"


def _build_schema_ddl(prefix_ddl: str, layout: SheetLayout) -> str:
    return ", ".join(
        [prefix_ddl, *(f"{name} {COLUMN_TYPES[name]}" for name in layout.columns)]
    )


SCHEMAS = {
    **{
        feed.table: _build_schema_ddl(
            "delivery_id bigint, arrived_at timestamp_ntz", feed
        )
        for feed in layouts.FEEDS
    },
    layouts.PRODUCTS.table: _build_schema_ddl("row_no bigint", layouts.PRODUCTS),
    layouts.ACCOUNTS.table: _build_schema_ddl("row_no bigint", layouts.ACCOUNTS),
    REVISIONS_TABLE: _build_schema_ddl(
        "revision_id bigint, changed_at timestamp_ntz", layouts.PRODUCTS
    ),
    WORKBOOKS_TABLE: "workbook_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
    QUANTITIES_TABLE: "shipment_id bigint, sku_code string, year int, month int, quantity bigint",
    BUDGET_TABLE: "budget_id bigint, short_brand string, year int, month int, line string, amount decimal(18,2)",
}


@dataclass(frozen=True)
class Extracts:
    """The four raw inputs to the accounting pipeline, independent of source format.

    Product and account rows include ``workbook_id`` and ``row_no``, which define their sheet order.
    """

    postings: DataFrame
    spend: DataFrame
    products: DataFrame
    accounts: DataFrame

    def where(self, condition: Column) -> Extracts:
        """Filter postings and spend by ``condition``, leaving products and accounts unchanged."""
        return replace(
            self,
            postings=self.postings.where(condition),
            spend=self.spend.where(condition),
        )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_sheet(spark: SparkSession, data_dir: str, layout: SheetLayout) -> DataFrame:
    """Read the product or account table as a single sheet, adding lineage columns."""
    lineage_columns = {
        "workbook_id": lit(None).cast("bigint"),
        "source": lit(layout.source),
    }
    return read_table(spark, data_dir, layout.table).withColumns(lineage_columns)


def tag_feed(df: DataFrame, feed: SheetLayout) -> DataFrame:
    """Add the feed's ``source`` column and, for sales, the placeholder account code."""
    tags = {"source": lit(feed.source)}
    if feed == layouts.SALES:
        tags["gl_code_sap"] = lit(SALES_PLACEHOLDER)
    return df.withColumns(tags)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Mapping[SheetLayout, DataFrame]) -> DataFrame:
    """Union batch or streaming feeds, tagging each row with its source."""
    return union_by_name(tag_feed(df, feed) for feed, df in feeds.items())


def read_feeds(spark: SparkSession, data_dir: str, *feeds: SheetLayout) -> DataFrame:
    """Read, tag and union the given feeds without further transformation."""
    return union_feeds(
        {feed: read_table(spark, data_dir, feed.table) for feed in feeds}
    )


def read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Read all eight sheet tables into an :class:`Extracts`."""
    return Extracts(
        postings=read_feeds(spark, data_dir, *layouts.LEDGER_FEEDS),
        spend=read_feeds(spark, data_dir, layouts.BRAND_SPEND),
        products=read_sheet(spark, data_dir, layouts.PRODUCTS),
        accounts=read_sheet(spark, data_dir, layouts.ACCOUNTS),
    )
