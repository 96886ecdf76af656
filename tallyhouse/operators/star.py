"""Joins from ledger rows to the dimensions. These are left joins unless noted, so unmatched rows get nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.dimensions import LINE_LEVEL, build_calendar_dimension
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.layouts import LEVEL_COLUMNS


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add all product attributes."""
    return lookup_join(df, products, ["sku_code"])


def join_brand(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``short_brand`` with an inner join, dropping rows with unknown products."""
    return lookup_join(
        df, products.select("sku_code", "short_brand"), ["sku_code"], "inner"
    )


def join_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the three account hierarchy levels."""
    return lookup_join(
        df, accounts.select("gl_code_sap", *LEVEL_COLUMNS), ["gl_code_sap"]
    )


def join_statement_line(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``line``, the statement line of the row's account."""
    return lookup_join(
        df,
        accounts.select("gl_code_sap", col(LINE_LEVEL).alias("line")),
        ["gl_code_sap"],
    )


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add ``half_year`` and ``quarter``."""
    return lookup_join(df, build_calendar_dimension(df.sparkSession), ["month"])


def join_dimensions(
    df: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the attributes of all three dimensions, in the column order of the mart."""
    return with_calendar_columns(join_accounts(join_products(df, products), accounts))
