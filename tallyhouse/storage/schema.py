"""The tables of the warehouse.

``staging`` holds the inputs as delivered, ``ods`` the cleaned ledger and its master data, ``dds``
the star schema, and ``data_mart`` what is published. ``quarantine`` holds what could not be loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.periods import FIRST_YEAR, LAST_YEAR
from tallyhouse.functions.stamps import VALID_FROM, VALID_TO
from tallyhouse.sources import layouts

TIMESTAMP = "timestamp_ntz"


class ComputedPartition(NamedTuple):
    """A low-cardinality integer partition ``column``, computed on write from a SQL ``expression``."""

    column: str
    expression: str


# Valid periods are partitioned by yyyyMM, e.g. 202301. All rows with an invalid period share one partition.
INVALID_PERIOD_PARTITION = 0
PERIOD_PARTITIONING = ComputedPartition(
    "period_key",
    f"if(year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND month BETWEEN 1 AND 12, year * 100 + month, {INVALID_PERIOD_PARTITION})",
)
WORKBOOK_PARTITIONING = ComputedPartition(
    "shelf", "int(pmod(workbook_id div 1000, 256))"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table, partitioned by either its ``partition_by`` columns or the computed partition ``split``.

    If ``key`` is set, loads validate that the column is non-null and unique.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    key: str | None = None
    split: ComputedPartition | None = None

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (self.split.column,) if self.split else self.partition_by

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True, eq=False)
class View:
    """A view whose ``query`` references each entry in ``tables`` through a ``{name}`` placeholder."""

    layer: str
    name: str
    query: str
    tables: Mapping[str, Table]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


def _get_column_types(layout: layouts.SheetLayout) -> dict[str, str]:
    return {name: layouts.COLUMN_TYPES[name] for name in layout.columns}


SHEET_POSITION_FIELDS = {"workbook_id": "bigint", "row_no": "bigint"}
DELIVERY_FIELDS = {"delivery_id": "bigint", "arrived_at": TIMESTAMP}
PRODUCT_FIELDS = {
    "sku_code": "int",
    "short_brand": "string",
    "brand_portfolio_type": "string",
}
VALIDITY_FIELDS = {VALID_FROM: TIMESTAMP, VALID_TO: TIMESTAMP}
ENTRY_FIELDS = {
    "gl_code_sap": "string",
    "amount": AMOUNT_TYPE,
    "year": "int",
    "month": "int",
    "sku_code": "int",
}
REVISION_FIELDS = {
    "revision_id": "bigint",
    "changed_at": TIMESTAMP,
    **_get_column_types(layouts.PRODUCTS),
}
BATCH_FIELDS = {"batch_id": "bigint"}

_SOURCE_FIELDS = {"source": "string"}
_REASON_FIELDS = {"reason": "string"}
_RETAINED_ROW_FIELDS = {"kept_workbook_id": "bigint", "kept_row_no": "bigint"}
_RAW_ACCOUNT_FIELDS = {
    **SHEET_POSITION_FIELDS,
    **_SOURCE_FIELDS,
    **_get_column_types(layouts.ACCOUNTS),
}
_RAW_PRODUCT_FIELDS = {
    **SHEET_POSITION_FIELDS,
    **_SOURCE_FIELDS,
    **_get_column_types(layouts.PRODUCTS),
}
_RAW_POSTING_FIELDS = {
    **SHEET_POSITION_FIELDS,
    **DELIVERY_FIELDS,
    **_SOURCE_FIELDS,
    **_get_column_types(layouts.COGS),
}
_RAW_SPEND_FIELDS = {
    **SHEET_POSITION_FIELDS,
    **DELIVERY_FIELDS,
    **_SOURCE_FIELDS,
    **_get_column_types(layouts.BRAND_SPEND),
}

# No ledger calculation spans months, so postings are partitioned and restated by period.
# Staged rows include their batch ID so that a replayed batch can overwrite its earlier rows.
STAGED_ACCOUNTS = Table("staging", "pl_struct", _RAW_ACCOUNT_FIELDS)
STAGED_PRODUCTS = Table("staging", "prod", _RAW_PRODUCT_FIELDS)
STAGED_SPEND = Table(
    "staging",
    "stg_ap_brand",
    {**_RAW_SPEND_FIELDS, **BATCH_FIELDS},
    split=PERIOD_PARTITIONING,
)
STAGED_POSTINGS = Table(
    "staging",
    "stg_data",
    {**_RAW_POSTING_FIELDS, **BATCH_FIELDS},
    split=PERIOD_PARTITIONING,
)

ODS_ACCOUNTS = Table(
    "ods",
    "pl_struct",
    {
        **_get_column_types(layouts.ACCOUNTS),
        **SHEET_POSITION_FIELDS,
        "first_of_line": "boolean",
    },
    key="gl_code_sap",
)
ODS_PRODUCTS = Table(
    "ods", "prod", {**PRODUCT_FIELDS, **VALIDITY_FIELDS}, key="sku_code"
)
ODS_LEDGER = Table(
    "ods", "ods_data", {**ENTRY_FIELDS, **_SOURCE_FIELDS}, split=PERIOD_PARTITIONING
)

DIM_ACCOUNTS = Table(
    "dds", "dim_pl", _get_column_types(layouts.ACCOUNTS), key="gl_code_sap"
)
DIM_PRODUCTS = Table(
    "dds", "dim_prods", {**PRODUCT_FIELDS, **VALIDITY_FIELDS}, key="sku_code"
)
DIM_CALENDAR = Table(
    "dds",
    "dim_calendar",
    {"month": "int", "half_year": "int", "quarter": "int"},
    key="month",
)
FACT = Table(
    "dds", "fact_tbl", {**ENTRY_FIELDS, **_SOURCE_FIELDS}, split=PERIOD_PARTITIONING
)

STAGED_FEED_TABLES = (STAGED_SPEND, STAGED_POSTINGS)
STAGING_TABLES = (STAGED_ACCOUNTS, STAGED_PRODUCTS, *STAGED_FEED_TABLES)
ODS_TABLES = (ODS_ACCOUNTS, ODS_PRODUCTS, ODS_LEDGER)
STAR_TABLES = (DIM_ACCOUNTS, DIM_PRODUCTS, DIM_CALENDAR, FACT)

MART = View(
    "data_mart",
    "data_mart",
    """
    WITH product AS (
        SELECT sku_code, short_brand, brand_portfolio_type,
               substring_index(string(st_date_portfolio), '.', 1) AS st_date_portfolio,
               substring_index(string(end_date_portfolio), '.', 1) AS end_date_portfolio
        FROM {products}
    )
    SELECT gl_code_sap, amount, year, month, sku_code, source,
           short_brand, brand_portfolio_type, st_date_portfolio, end_date_portfolio,
           pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, half_year, quarter
    FROM {fact}
    LEFT JOIN product USING (sku_code)
    LEFT JOIN {accounts} USING (gl_code_sap)
    LEFT JOIN {calendar} USING (month)
    """,
    {
        "fact": FACT,
        "products": DIM_PRODUCTS,
        "accounts": DIM_ACCOUNTS,
        "calendar": DIM_CALENDAR,
    },
)

UNREADABLE_FILES = Table(
    "quarantine",
    "files",
    {"workbook_id": "bigint", **_SOURCE_FIELDS, **_REASON_FIELDS},
    split=WORKBOOK_PARTITIONING,
)
REJECTED_CELLS = Table(
    "quarantine",
    "cells",
    {
        "workbook_id": "bigint",
        "row_no": "int",
        "column_name": "string",
        **_SOURCE_FIELDS,
        "value": "string",
        **_REASON_FIELDS,
    },
    split=WORKBOOK_PARTITIONING,
)
REJECTED_ACCOUNTS = Table(
    "quarantine",
    "accounts",
    {**_RAW_ACCOUNT_FIELDS, **_REASON_FIELDS, **_RETAINED_ROW_FIELDS},
)
REJECTED_PRODUCTS = Table(
    "quarantine",
    "products",
    {**_RAW_PRODUCT_FIELDS, **_REASON_FIELDS, **_RETAINED_ROW_FIELDS},
)
REJECTED_REVISIONS = Table(
    "quarantine",
    "revisions",
    {**REVISION_FIELDS, **_REASON_FIELDS, **BATCH_FIELDS},
    ("batch_id",),
)
UNALLOCATED_SPEND = Table(
    "quarantine",
    "unallocated_spend",
    {**_RAW_SPEND_FIELDS, **_REASON_FIELDS},
    split=PERIOD_PARTITIONING,
)
