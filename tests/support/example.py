"""Example January data for one reporting unit, small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import SheetLayout
from tests.support.tables import CHART_OF_ACCOUNTS
from tests.support.xlsx import build_layout_workbook

SAVED_AT = datetime(2023, 2, 1)


def _make_january_rows(*rows: tuple) -> list[tuple]:
    return [(*leading_values, 2023, 1, key) for *leading_values, key in rows]


EXAMPLE_ROWS_BY_LAYOUT = {
    layouts.PRODUCTS: [
        ("SKU_101", "Alpha", "Core"),
        ("SKU-102", "Alpha", "Growth"),
        (201, "Beta", "Core"),
        ("SKU_301", "Gamma", "Tail"),
    ],
    layouts.ACCOUNTS: CHART_OF_ACCOUNTS,
    layouts.SALES: _make_january_rows(
        (400, "SKU_101"),
        (200, "SKU_101"),
        (400, "SKU-102"),
        (500, "201"),
        (100, "SKU_301"),
        (-100, "SKU_301"),
        (50, "SKU_999"),
    ),
    layouts.DUTIES_DISCOUNTS: _make_january_rows(
        (4100, 30, "SKU_101"),
        (4200, 40, "SKU_101"),
        (4210, 20, "SKU_101"),
        (4100, 20, "SKU-102"),
        (4200, 40, "SKU-102"),
        (4100, 25, "201"),
    ),
    layouts.SELLING_COSTS: _make_january_rows(
        (5000, 10, "SKU_101"), (5000.0, 15, "SKU-102"), ("5000", 5, "201")
    ),
    layouts.COGS: _make_january_rows(
        (6000, 200, "SKU_101"),
        (9999, 7, "SKU_101"),
        (6000, 150, "SKU-102"),
        (6000, 250, "201"),
        (6000, 9, "UNKNOWN"),
    ),
    layouts.LOGISTICS: _make_january_rows(
        (6500, 25, "SKU_101"), (6500, None, "SKU-102"), (6500, 10, "201")
    ),
    layouts.BRAND_SPEND: [
        *_make_january_rows(
            (7000, 100, "Alpha"),
            (7010, 50, "Alpha"),
            (7000, 80, "Beta"),
            (7000, 30, "Gamma"),
        ),
        (7000, 60, 2023, 2, "Beta"),
    ],
}


def make_inbox_row(
    workbook_id: int,
    layout: SheetLayout,
    content,
    folder: str = "unit",
    saved_at: datetime = SAVED_AT,
) -> tuple:
    """Build an inbox row. ``content`` is either the workbook's bytes or the data rows to build one from."""
    content = (
        content
        if isinstance(content, bytes)
        else build_layout_workbook(layout, content)
    )
    return workbook_id, folder, layout.source, saved_at, content


def example_inbox_rows() -> list[tuple]:
    return [
        make_inbox_row(workbook_id, layout, rows)
        for workbook_id, (layout, rows) in enumerate(EXAMPLE_ROWS_BY_LAYOUT.items())
    ]
