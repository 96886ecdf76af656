"""Layouts and column types for the eight sheet types submitted by reporting units."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse.functions.money import AMOUNT_TYPE

LEVEL_COLUMNS = ("pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3")

COLUMN_TYPES = {
    "gl_code_sap": "string",
    "amount": AMOUNT_TYPE,
    "year": "int",
    "month": "int",
    "sku_code": "string",
    "short_brand": "string",
    "portfolio_type": "string",
    **dict.fromkeys(LEVEL_COLUMNS, "string"),
}


@dataclass(frozen=True)
class SheetLayout:
    """Layout of a sheet type, delivered as either the workbook ``source`` or the Parquet table ``table``."""

    source: str
    table: str
    footer_rows: int
    headers: Mapping[str, str] = field(compare=False)

    @property
    def columns(self) -> list[str]:
        return list(self.headers.values())


# Mappings from workbook header text to column name.
_PRODUCT_HEADERS = {
    "SKU Code": "sku_code",
    "Short Brand": "short_brand",
    "Portfolio Type": "portfolio_type",
}
_ACCOUNT_HEADERS = {
    "GL Code SAP": "gl_code_sap",
    "PL Structure - Level 1": "pl_structure_level_1",
    "PL Structure - Level 2": "pl_structure_level_2",
    "PL Structure - Level 3": "pl_structure_level_3",
}
_COST_HEADERS = {
    "GL Code SAP": "gl_code_sap",
    "Sum": "amount",
    "Year": "year",
    "Month": "month",
    "SKU Code": "sku_code",
}
_SALES_HEADERS = {
    "Sales": "amount",
    "Year": "year",
    "Month": "month",
    "SKU Code": "sku_code",
}
_SPEND_HEADERS = {
    "GL Code SAP": "gl_code_sap",
    "Sum": "amount",
    "Year": "year",
    "Month": "month",
    "Short Brand": "short_brand",
}

# Each layout lists the workbook file name, table name, footer row count and header mapping.
PRODUCTS = SheetLayout("Products.xlsx", "product_master", 0, _PRODUCT_HEADERS)
ACCOUNTS = SheetLayout("PL Structure.xlsx", "pl_structure", 2, _ACCOUNT_HEADERS)
COGS = SheetLayout("COGS.xlsx", "cogs_feed", 3, _COST_HEADERS)
DUTIES_DISCOUNTS = SheetLayout(
    "Duties & Discounts.xlsx", "duties_discounts_feed", 3, _COST_HEADERS
)
LOGISTICS = SheetLayout("Logistics.xlsx", "logistics_feed", 3, _COST_HEADERS)
SELLING_COSTS = SheetLayout(
    "Selling Costs.xlsx", "selling_costs_feed", 3, _COST_HEADERS
)
SALES = SheetLayout("Sales.xlsx", "sales_feed", 3, _SALES_HEADERS)
BRAND_SPEND = SheetLayout("A&P by Brand.xlsx", "brand_spend_feed", 3, _SPEND_HEADERS)

LEDGER_FEEDS = (COGS, DUTIES_DISCOUNTS, LOGISTICS, SELLING_COSTS, SALES)
FEEDS = (*LEDGER_FEEDS, BRAND_SPEND)
LAYOUTS = (PRODUCTS, ACCOUNTS, *FEEDS)


def get_source_names(layouts: tuple[SheetLayout, ...]) -> list[str]:
    return [layout.source for layout in layouts]
