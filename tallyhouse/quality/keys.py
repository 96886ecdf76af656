"""Checks for missing, duplicate, orphaned and inconsistently formatted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.functions.money import count_and_total
from tallyhouse.operators import dimensions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import read_books
from tallyhouse.sources.layouts import ACCOUNTS, FEEDS, LEDGER_FEEDS, PRODUCTS
from tallyhouse.sources.tables import read_feeds, read_sheet, union_by_name
from tallyhouse.storage.scratch import materialize


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and account rows rejected from their dimension for a missing or duplicate key."""
    checks = (
        (PRODUCTS, "sku_code", dimensions.rejected_products),
        (ACCOUNTS, "gl_code_sap", dimensions.rejected_accounts),
    )
    return union_by_name(
        get_rejected(read_sheet(spark, data_dir, layout)).select(
            lit(layout.table).alias("table_name"),
            "row_no",
            col(key).alias("raw_key"),
            "reason",
            "kept_row_no",
        )
        for layout, key, get_rejected in checks
    )


def sku_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product code to its SKU, with its posting count and whether the SKU is in the product sheet."""
    codes = union_by_name(
        [
            read_feeds(spark, data_dir, *LEDGER_FEEDS),
            read_sheet(spark, data_dir, PRODUCTS),
        ]
    )
    is_product_row = col("source") == PRODUCTS.source
    raw_codes = codes.groupBy(col("sku_code").alias("raw_sku_code")).agg(
        count_if(~is_product_row).alias("ledger_rows"),
        bool_or(is_product_row).alias("is_listed"),
    )
    raw_codes = materialize(
        raw_codes.withColumn("sku_code", extract_sku_number("raw_sku_code"))
    )
    skus = raw_codes.groupBy("sku_code").agg(
        bool_or("is_listed").alias("known"), count("*").alias("spellings")
    )
    return (
        lookup_join(raw_codes, skus, ["sku_code"])
        .fillna({"known": False})
        .select("raw_sku_code", "sku_code", "ledger_rows", "known", "spellings")
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product codes, accounts, brands and months with no matching dimension row, with their total amounts."""
    books = read_books(spark, data_dir)
    dimensions_by_key = {
        "sku_code": books.products,
        "gl_code_sap": books.accounts,
        "short_brand": books.products,
        "month": dimensions.build_calendar_dimension(spark),
    }
    # Aggregate all four key columns in one pass, so each value is looked up once however often it is posted.
    unpivoted = union_by_name(
        _unpivot_feed(
            read_feeds(spark, data_dir, feed), dimensions_by_key.keys() & feed.columns
        )
        for feed in FEEDS
    )
    value_totals = materialize(
        unpivoted.groupBy("source", "column_name", "value").agg(*count_and_total())
    )
    return union_by_name(
        _find_orphan_keys(value_totals, dimension.select(column))
        for column, dimension in dimensions_by_key.items()
    )


def _unpivot_feed(feed: DataFrame, columns: set[str]) -> DataFrame:
    string_columns = [col(name).cast("string").alias(name) for name in sorted(columns)]
    return feed.unpivot(["source", "amount"], string_columns, "column_name", "value")


def _find_orphan_keys(value_totals: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    (key_field,) = dimension_keys.schema
    typed_key = (
        extract_sku_number("value")
        if key_field.name == "sku_code"
        else col("value").try_cast(key_field.dataType)
    )
    posted_keys = value_totals.where(col("column_name") == key_field.name).withColumn(
        key_field.name, typed_key
    )
    return lookup_join(
        posted_keys, dimension_keys.distinct(), [key_field.name], "left_anti"
    ).drop(key_field.name)
