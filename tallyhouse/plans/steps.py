"""Individual build steps exposed as read-only jobs, for tracing a figure back to its source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tallyhouse import lines
from tallyhouse.functions.stamps import DEFAULT_LOAD_TIME
from tallyhouse.lines import StatementLine
from tallyhouse.operators import allocation, constraints, dimensions, star
from tallyhouse.operators.ledger import (
    BRAND_MONTH,
    LEDGER_COLUMNS,
    SKU_MONTH,
    normalize_sku_codes,
)
from tallyhouse.plans.books import (
    read_accounts,
    read_books,
    read_postings,
    read_products,
    read_sales,
)
from tallyhouse.plans.profit import derived_lines
from tallyhouse.plans.spend import read_allocation_inputs
from tallyhouse.sources import workbooks
from tallyhouse.sources.inbox import (
    get_latest_file_versions,
    is_expected_file,
    read_inbox,
)
from tallyhouse.sources.layouts import ACCOUNTS, BRAND_SPEND, PRODUCTS, SheetLayout
from tallyhouse.sources.tables import read_table


def xlsx_skip_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows between the header and footer of each current workbook as strings, with conformed column names."""
    parsed_rows = workbooks.parse_sheet_rows(
        get_latest_file_versions(read_inbox(spark, data_dir))
    )
    return parsed_rows.where(col("role") == "data").drop("role", "error")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed workbook rows, with invalid numbers set to null and the failing columns listed in ``defects``."""
    typed_rows = workbooks.parse_typed_rows(
        get_latest_file_versions(read_inbox(spark, data_dir))
    ).where(col("role") == "data")
    return typed_rows.withColumn(
        "defects", array_join("defects.column_name", "|")
    ).drop("role", "error")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows of all current product workbooks."""
    return _read_workbook_rows(spark, data_dir, PRODUCTS)


def extract_pl_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows of all current charts of accounts."""
    return _read_workbook_rows(spark, data_dir, ACCOUNTS)


def extract_brand_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows of all current brand spend workbooks."""
    return _read_workbook_rows(spark, data_dir, BRAND_SPEND)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows whose dimension key is null after SKU normalization."""
    return constraints.find_null_keys(
        normalize_sku_codes(read_table(spark, data_dir, PRODUCTS.table)), "sku_code"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate SKUs in the product sheet."""
    return constraints.find_duplicate_keys(
        normalize_sku_codes(read_table(spark, data_dir, PRODUCTS.table)), "sku_code"
    )


def stamp_validity(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the products with an open-ended validity period starting at ``load_time``."""
    return dimensions.format_validity_timestamps(
        dimensions.with_validity_period(read_products(spark, data_dir), load_time)
    )


def drop_null_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all current charts of accounts, excluding heading rows."""
    return dimensions.drop_heading_rows(extract_pl_structure(spark, data_dir))


def lookup_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first account of each statement line across all current charts of accounts."""
    return dimensions.get_first_account_per_line(
        dimensions.build_account_dimension(extract_pl_structure(spark, data_dir))
    )


def normalize_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with free-form product codes normalized to SKUs."""
    return read_postings(spark, data_dir).select(*LEDGER_COLUMNS)


def resolve_sales_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with the sales placeholder replaced by the gross sales account."""
    return read_books(spark, data_dir).booked_postings.select(*LEDGER_COLUMNS)


def join_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales eligible for allocation (those of known products), with their brand."""
    sales_with_brand = star.join_brand(
        read_sales(spark, data_dir), read_products(spark, data_dir)
    )
    return sales_with_brand.select(*SKU_MONTH, "amount", "short_brand")


def join_brand_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of each allocation: the spend amount, the sale amount and the brand's monthly sales total."""
    matched = allocation.join_spend_to_sales(*read_allocation_inputs(spark, data_dir))
    return matched.select(
        *BRAND_MONTH, "sku_code", "gl_code_sap", "amount", "sales", "brand_total"
    )


def ods_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger, containing all postings and allocations."""
    return read_books(spark, data_dir).ledger


def classify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with each row's statement line, which is null for unknown accounts."""
    return star.join_statement_line(
        ods_ledger(spark, data_dir), read_accounts(spark, data_dir)
    )


def filter_line(
    spark: SparkSession, data_dir: str, line: StatementLine = lines.AP_SPEND
) -> DataFrame:
    """Return the ledger rows for one posted statement line."""
    return classify_ledger(spark, data_dir).where(col("line") == line.label)


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SKU and month with a column per statement line, showing derived lines alongside their inputs."""
    return read_books(spark, data_dir).statements.select(
        *SKU_MONTH, *lines.columns(lines.STATEMENT_LINES)
    )


def nsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales value (gross sales after duties and discounts) per SKU and month."""
    return (
        _compute_derived_line(spark, data_dir, lines.NSV)
        .where(col("preset") == "conventional")
        .drop("preset")
    )


def triple_nsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3NSV (NSV after selling cost) per SKU and month for both presets."""
    return _compute_derived_line(spark, data_dir, lines.TRIPLE_NSV)


def gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit (3NSV after COGS and logistics) per SKU and month for both presets."""
    return _compute_derived_line(spark, data_dir, lines.GROSS_PROFIT)


def st_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ST Contribution (gross profit after advertising and promotion) per SKU and month for both presets."""
    return _compute_derived_line(spark, data_dir, lines.CONTRIBUTION)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: the ledger plus the derived lines."""
    return read_books(spark, data_dir).fact


def join_fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with each row's brand and portfolio."""
    return star.join_products(
        fact_table(spark, data_dir), read_products(spark, data_dir)
    )


def join_fact_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with each row's account hierarchy."""
    return star.join_accounts(
        fact_table(spark, data_dir), read_accounts(spark, data_dir)
    )


def join_fact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with each row's half-year and quarter."""
    return star.with_calendar_columns(fact_table(spark, data_dir))


def data_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data mart rows without publishing them."""
    books = read_books(spark, data_dir)
    return star.join_dimensions(
        books.fact, stamp_validity(spark, data_dir), books.accounts
    )


def _read_workbook_rows(
    spark: SparkSession, data_dir: str, layout: SheetLayout
) -> DataFrame:
    typed_rows = workbooks.parse_typed_rows(
        get_latest_file_versions(
            read_inbox(spark, data_dir).where(is_expected_file((layout,)))
        )
    )
    return workbooks.get_accepted_rows(typed_rows).select(
        *workbooks.ROW_LINEAGE_COLUMNS, *layout.columns
    )


def _compute_derived_line(
    spark: SparkSession, data_dir: str, line: StatementLine
) -> DataFrame:
    return derived_lines(spark, data_dir).where(col("line") == line.label).drop("line")
