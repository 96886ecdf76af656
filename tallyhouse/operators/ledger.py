"""From raw postings to the clean ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.functions.periods import PERIOD_COLUMNS
from tallyhouse.lines import SALES_PLACEHOLDER
from tallyhouse.sources import layouts
from tallyhouse.sources.tables import union_by_name

LEDGER_COLUMNS = ("gl_code_sap", "amount", "year", "month", "sku_code", "source")
SKU_MONTH = ("sku_code", *PERIOD_COLUMNS)
BRAND_MONTH = ("short_brand", *PERIOD_COLUMNS)


def is_sale_row() -> Column:
    """True for rows of the sales feed. Only these attract spend, whatever account other rows are on."""
    return col("source") == layouts.SALES.source


def normalize_sku_codes(postings: DataFrame) -> DataFrame:
    """Replace every spelling of a product code by its SKU."""
    # As a plain column, the pattern would be copied into every later filter and matched again there.
    return postings.withColumn("sku_code", explode(array(extract_sku_number())))


def assign_sales_account(postings: DataFrame, code: str) -> DataFrame:
    """Book the rows that carry the sales placeholder to the account ``code``."""
    account = col("gl_code_sap")
    return postings.withColumn(
        "gl_code_sap", when(account == SALES_PLACEHOLDER, code).otherwise(account)
    )


def append_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Add computed entries, such as allocations, to the ledger. They have no ``source``."""
    return union_by_name([ledger, entries]).select(*LEDGER_COLUMNS)
