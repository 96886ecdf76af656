"""The product, account and calendar dimensions.

Sheets are deduplicated by key: the first row is kept and later duplicates are rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, struct, when

from tallyhouse import lines
from tallyhouse.functions import periods
from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.functions.stamps import (
    OPEN_END_TIMESTAMP,
    VALID_FROM,
    VALID_TO,
    timestamp_literal,
    format_timestamp,
)
from tallyhouse.lines import StatementLine
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.layouts import LEVEL_COLUMNS

LINE_LEVEL = LEVEL_COLUMNS[0]
SHEET_ORDER_COLUMNS = ("workbook_id", "row_no")
PRODUCT_ATTRIBUTES = ("short_brand", "brand_portfolio_type")


class MissingLineError(LookupError):
    """Raised when the chart of accounts has no account for a required statement line."""


def select_product_states(df: DataFrame) -> DataFrame:
    """Return the product rows or revisions that have a SKU, using the dimension's column names."""
    renamed_df = df.withColumnRenamed("portfolio_type", "brand_portfolio_type")
    return renamed_df.withColumn("sku_code", extract_sku_number()).where(
        isnotnull("sku_code")
    )


def build_product_dimension(sheet: DataFrame) -> DataFrame:
    """Return one row per SKU with its brand and portfolio."""
    return _deduplicate_by_key(
        select_product_states(sheet), "sku_code", PRODUCT_ATTRIBUTES
    )


def with_validity_period(products: DataFrame, load_time: datetime) -> DataFrame:
    """Add an open-ended validity period starting at ``load_time``."""
    return products.withColumns(
        {
            VALID_FROM: timestamp_literal(load_time),
            VALID_TO: timestamp_literal(OPEN_END_TIMESTAMP),
        }
    )


def format_validity_timestamps(products: DataFrame) -> DataFrame:
    """Format the validity timestamps as strings for job output."""
    return products.withColumns(
        {name: format_timestamp(name) for name in (VALID_FROM, VALID_TO)}
    )


def drop_heading_rows(sheet: DataFrame) -> DataFrame:
    """Drop heading rows, which have no account code, from the chart of accounts."""
    return sheet.where(isnotnull("gl_code_sap"))


def build_account_dimension(sheet: DataFrame) -> DataFrame:
    """Return one row per account code with its three hierarchy levels and sheet position."""
    return _deduplicate_by_key(
        drop_heading_rows(sheet), "gl_code_sap", (*LEVEL_COLUMNS, *SHEET_ORDER_COLUMNS)
    )


def get_first_account_per_line(accounts: DataFrame) -> DataFrame:
    """Return the account that represents each line, which is the first in sheet order."""
    return _deduplicate_by_key(
        accounts.where(isnotnull(LINE_LEVEL)), LINE_LEVEL, ["gl_code_sap"]
    )


def with_first_of_line_flag(accounts: DataFrame) -> DataFrame:
    """Flag the accounts returned by :func:`get_first_account_per_line`."""
    first_accounts = get_first_account_per_line(accounts).select(
        "gl_code_sap", lit(True).alias("first_of_line")
    )
    return accounts.join(first_accounts, "gl_code_sap", "left").fillna(
        {"first_of_line": False}
    )


def get_account_codes_by_line(accounts: DataFrame) -> dict[StatementLine, str]:
    """Map each statement line to its first account's code. Collects at most eleven rows."""
    statement_accounts = accounts.where(
        col(LINE_LEVEL).isin(lines.get_labels(lines.STATEMENT_LINES))
    )
    codes_by_label = dict(get_first_account_per_line(statement_accounts).collect())
    return {
        line: codes_by_label[line.label]
        for line in lines.STATEMENT_LINES
        if line.label in codes_by_label
    }


def validate_required_lines(
    account_codes: Mapping[StatementLine, str], required_lines: Sequence[StatementLine]
) -> None:
    """Raise :class:`MissingLineError` listing any required lines that have no account code."""
    missing = [repr(line.label) for line in required_lines if line not in account_codes]
    if missing:
        raise MissingLineError(
            f"The chart of accounts has no account for {', '.join(missing)}"
        )


def build_calendar_dimension(spark: SparkSession) -> DataFrame:
    """Return months 1 to 12 with their half-year and quarter."""
    months = spark.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )
    return months.withColumns(
        {"half_year": periods.half_year(), "quarter": periods.quarter()}
    )


def rejected_products(sheet: DataFrame) -> DataFrame:
    """Return the sheet rows excluded by :func:`build_product_dimension`."""
    return _get_rejected_rows(
        sheet, extract_sku_number(), ("short_brand", "portfolio_type")
    )


def rejected_accounts(sheet: DataFrame) -> DataFrame:
    """Return the sheet rows excluded by :func:`build_account_dimension`, including headings."""
    return _get_rejected_rows(sheet, col("gl_code_sap"), LEVEL_COLUMNS)


def _deduplicate_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    first_row = min_by(struct(*columns), struct(*SHEET_ORDER_COLUMNS))
    return df.groupBy(key).agg(first_row.alias("first")).select(key, "first.*")


def _get_rejected_rows(
    sheet: DataFrame, key: Column, attributes: Sequence[str]
) -> DataFrame:
    """Return rejected rows with a ``reason`` (``null_key``, ``repeat`` or ``conflict``) and the kept row's position."""
    keyed_df = sheet.withColumns(
        {
            "key": key,
            "place": struct(*SHEET_ORDER_COLUMNS),
            "state": struct(*attributes),
        }
    )
    deduplicated_df = _deduplicate_by_key(keyed_df, "key", ("place", "state")).toDF(
        "key", "kept_place", "kept_state"
    )
    reason = (
        when(isnull("key"), "null_key")
        .when(col("state").eqNullSafe(col("kept_state")), "repeat")
        .otherwise("conflict")
    )
    return (
        lookup_join(keyed_df, deduplicated_df, ["key"])
        .where(~col("place").eqNullSafe(col("kept_place")))
        .select(
            *sheet.columns,
            reason.alias("reason"),
            *(
                col("kept_place")[name].alias(f"kept_{name}")
                for name in SHEET_ORDER_COLUMNS
            ),
        )
    )
