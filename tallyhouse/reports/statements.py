"""Profit-and-loss statements by brand and by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tallyhouse import lines
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.periods import quarter
from tallyhouse.lines import CONTRIBUTION, GROSS_PROFIT, NSV, StatementLine
from tallyhouse.operators.ledger import BRAND_MONTH
from tallyhouse.operators.profit import build_derived_rows
from tallyhouse.operators.series import filter_valid_periods, monthly_window
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_books


def nsv_by_brand_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales value per brand and quarter from the SKU-months that have sales, duties and discounts."""
    books = read_books(spark, data_dir)
    sku_months_df = (
        books.statements_down_to(NSV)
        .withColumn("quarter", quarter())
        .where(all_not_null("quarter", "nsv"))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("gross_sales", "duties", "discounts", "nsv")
    ]
    return (
        join_products(sku_months_df, books.products)
        .groupBy("short_brand", "year", "quarter")
        .agg(*sum_exprs, count("*").alias("sku_months"))
        .withColumn("net_ratio", safe_divide("nsv", "gross_sales"))
    )


def brand_pnl_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each brand's monthly P&L from gross sales down to contribution, with margins and SKU coverage.

    A derived line includes only the SKUs where it is non-null, so columns reconcile only if all SKUs are complete.
    """
    books = read_books(spark, data_dir)
    by_brand_month = join_products(books.statements, books.products).groupBy(
        *BRAND_MONTH
    )
    return by_brand_month.agg(
        *(F.sum(name).alias(name) for name in lines.columns(lines.STATEMENT_LINES)),
        count("*").alias("skus"),
        count(CONTRIBUTION.column).alias("complete_skus"),
        _margin_ratio(GROSS_PROFIT).alias("gross_margin"),
        _margin_ratio(CONTRIBUTION).alias("contribution_margin"),
    )


def year_to_date_and_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and trailing twelve-month totals of each product's profit lines."""
    books = read_books(spark, data_dir)
    monthly_df = filter_valid_periods(
        build_derived_rows(books.line_totals, {"booked": books.formulas})
    )
    trailing_window = monthly_window("sku_code", "line").rangeBetween(-11, 0)
    return monthly_df.select(
        "sku_code",
        "line",
        "year",
        "month",
        "amount",
        F.sum("amount")
        .over(monthly_window("sku_code", "line", "year"))
        .alias("year_to_date"),
        F.sum("amount").over(trailing_window).alias("trailing_12"),
        count("*").over(trailing_window).cast("int").alias("trailing_months"),
    )


def _margin_ratio(line: StatementLine) -> Column:
    """Return an aggregate expression dividing a line's total by the NSV of the SKUs where it is non-null."""
    return safe_divide(
        F.sum(line.column), F.sum(when(isnotnull(line.column), col("nsv")))
    )
