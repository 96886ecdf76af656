"""Helpers for writing small input tables in tests."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

DEFAULT_ARRIVED_AT = datetime(2023, 2, 3, 9)

CHART_OF_ACCOUNTS = [
    ("4000", "Gross sales", "Revenue", "Product sales"),
    ("4100", "Duties", "Deductions", "Import duties"),
    ("4200", "Discounts", "Deductions", "On-invoice"),
    ("4210", "Discounts", "Deductions", "Off-invoice"),
    ("1", "NSV", "Subtotal", None),
    ("5000", "Selling Cost", "Commercial", "Field force"),
    ("2", "3NSV", "Subtotal", None),
    ("6000", "COGS", "Supply", "Materials"),
    ("6500", "Logistics", "Supply", "Freight"),
    ("3", "Gross Profit", "Subtotal", None),
    ("7000", "A&P", "Marketing", "Media"),
    ("7010", "A&P", "Marketing", "Events"),
    ("4", "ST Contribution", "Subtotal", None),
    (None, "Memo", None, None),
]

Tables = Mapping[str, list[tuple]]


def add_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(row_no, *row) for row_no, row in enumerate(rows, start=2)]


def make_sales_row(
    amount, sku="1", year=2023, month=1, delivery=1, arrived_at=DEFAULT_ARRIVED_AT
) -> tuple:
    return (
        delivery,
        arrived_at,
        None if amount is None else Decimal(str(amount)),
        year,
        month,
        sku,
    )


def make_cost_row(
    account_code,
    amount,
    sku_or_brand="1",
    year=2023,
    month=1,
    delivery=1,
    arrived_at=DEFAULT_ARRIVED_AT,
) -> tuple:
    """Build a row for a cost feed or the brand spend feed."""
    return (
        delivery,
        arrived_at,
        account_code,
        *make_sales_row(amount, sku_or_brand, year, month)[2:],
    )


def append_table_files(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table, with an increasing mtime, and return the data directory."""
    for table, rows in tables.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[data_type])
            for name, data_type in re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS[table])
        )
        table_dir = Path(table_path(str(folder), table))
        table_dir.mkdir(parents=True, exist_ok=True)
        part_no = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_no}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            ),
            path,
        )
        os.utime(path, (1_700_000_000 + part_no,) * 2)
    return str(folder)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables and return the data directory. Omitted tables are empty, except for a full chart of accounts."""
    return append_table_files(
        folder,
        **{
            **dict.fromkeys(SCHEMAS, []),
            "pl_structure": add_row_numbers(CHART_OF_ACCOUNTS),
            **tables,
        },
    )


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    return {
        table: [
            tuple(row.values())
            for row in pq.read_table(table_path(data_dir, table)).to_pylist()
        ]
        for table in SCHEMAS
    }
