"""Tests for workbook headers, footers, types and versions. The malformed cells and files are synthetic."""

import re
from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tallyhouse.plans import steps
from tallyhouse.quality import workbooks
from tallyhouse.sources.layouts import (
    ACCOUNTS,
    BRAND_SPEND,
    COGS,
    COLUMN_TYPES,
    FEEDS,
    LAYOUTS,
    PRODUCTS,
    SALES,
)
from tallyhouse.storage import schema
from tests.support.compare import to_row_multiset
from tests.support.example import (
    SAVED_AT,
    EXAMPLE_ROWS_BY_LAYOUT,
    example_inbox_rows,
    make_inbox_row,
)
from tests.support.tables import CHART_OF_ACCOUNTS, read_tables, write_tables
from tests.support.xlsx import build_workbook

HEADERS = list(SALES.headers)
LATER_SAVED_AT = SAVED_AT + timedelta(hours=1)


def write_inbox(folder, *inbox_rows) -> str:
    return write_tables(folder, workbooks=list(inbox_rows))


def compute_expected_staged_rows(spark, data_dir: str) -> list[dict]:
    """Compute the expected staged rows by applying the staging rules to each scanned cell in plain Python."""
    sheets: dict = {}
    for workbook_id, row_no, column_no, _, value in sorted(
        to_row_multiset(workbooks.xlsx_scan(spark, data_dir))
    ):
        sheets.setdefault(workbook_id, {}).setdefault(row_no, {})[column_no] = value
    inbox_rows = sorted(
        read_tables(data_dir)["workbooks"], key=lambda row: (row[3], row[0])
    )
    latest_id_by_file = {
        (folder, name): workbook_id for workbook_id, folder, name, *_ in inbox_rows
    }
    layouts_by_source = {layout.source: layout for layout in LAYOUTS}

    staged_rows = []
    for workbook_id, name in sorted(
        (workbook_id, name)
        for (_, name), workbook_id in latest_id_by_file.items()
        if name in layouts_by_source
    ):
        sheet = sheets.get(workbook_id, {})
        first_column_by_header = {
            header: column_no
            for column_no, header in reversed(sheet.get(1, {}).items())
        }
        last_data_row = max(sheet, default=0) - layouts_by_source[name].footer_rows
        for row_no in (row_no for row_no in sheet if 1 < row_no <= last_data_row):
            raw_values = {
                column: sheet[row_no].get(first_column_by_header.get(header))
                for header, column in layouts_by_source[name].headers.items()
            }
            raw_values |= {"gl_code_sap": "Sales code"} if name == SALES.source else {}
            try:
                values = {
                    column: parse_expected_value(raw_values.get(column), data_type)
                    for column, data_type in COLUMN_TYPES.items()
                }
            except ValueError:
                continue
            staged_rows.append(
                {"workbook_id": workbook_id, "row_no": row_no, "source": name, **values}
            )
    return staged_rows


def parse_expected_value(text: str | None, data_type: str):
    if text is None or (data_type == "string" and len(text) <= 255):
        return text
    if (
        data_type == "int"
        and re.fullmatch(" *-?[0-9]+ *", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if data_type.startswith("decimal") and re.fullmatch(
        r" *-?[0-9]+(\.[0-9]+)? *", text
    ):
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=999)
        )
        if abs(amount) < 10**16:
            return amount
    raise ValueError(text)


def test_skips_footer_rows_per_file(spark, tmp_path):
    inbox_rows = [
        make_inbox_row(n, SALES, [(1, 2023, 1, "1")] * row_count, folder=str(n))
        for n, row_count in enumerate([5, 5, 0])
    ]
    assert to_row_multiset(
        steps.xlsx_skip_footer(spark, write_inbox(tmp_path, *inbox_rows)), "workbook_id"
    ) == {(0,): 5, (1,): 5}


def test_inventory(spark, tmp_path):
    data_dir = write_inbox(
        tmp_path,
        make_inbox_row(1, SALES, [], saved_at=LATER_SAVED_AT),
        make_inbox_row(
            2,
            SALES,
            build_workbook([["Year", "Year", "sales", 7, "Month "], [], [1]]),
            saved_at=LATER_SAVED_AT,
        ),
        make_inbox_row(3, SALES, build_workbook([])),
        make_inbox_row(4, COGS, b""),
        (5, "unit", "sales.xlsx", LATER_SAVED_AT, build_workbook([HEADERS])),
    )
    assert to_row_multiset(
        workbooks.workbook_inventory(spark, data_dir).drop("folder", "file_name")
    ) == Counter(
        [
            (1, "replaced", True, 4, "", 0),
            (2, "current", True, 3, "Month|SKU Code|Sales", 4),
            (3, "replaced", True, 0, "Month|SKU Code|Sales|Year", 0),
            (4, "current", False, None, None, None),
            (5, "stray", True, 1, None, None),
        ]
    )


def test_footer_check(spark, tmp_path):
    footers = [
        [[3, "Total"], [], ["note"]],
        [[5, "Total"], [], ["note"]],
        [["tbd", "Total"], [], ["note"]],
        [[4]],
    ]
    contents = [
        build_workbook([HEADERS, [1], [2], ["rejected"], *footer]) for footer in footers
    ]
    contents += [
        build_workbook([["Sales", "Total"], [], ["note"]]),
        build_workbook([]),
        b"",
    ]
    inbox_rows = [
        make_inbox_row(n, SALES, content, folder=str(n))
        for n, content in enumerate(contents)
    ]
    data_dir = write_inbox(tmp_path, *inbox_rows, make_inbox_row(9, PRODUCTS, []))
    assert to_row_multiset(
        workbooks.workbook_footer_check(spark, data_dir).drop("source")
    ) == Counter(
        [
            (0, 2, 3, 3, 0, "ok"),
            (1, 2, 3, 5, 2, "differs"),
            (2, 2, 3, None, None, "no_total"),
            (3, 1, 1, None, None, "no_total"),
            (4, 0, 0, None, None, "no_total"),
            (5, 0, 0, None, None, "no_total"),
        ]
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_version_diff_compares_consecutive_readable_versions(
    spark, tmp_path, request, crowded
):
    if crowded:
        request.getfixturevalue("at_scale")
    row_a = (1, 2023, None, "1")
    row_b = (2, 2023, 1, "1")
    corrected_row = (3, 2023, 1, "1")
    versions = [
        [row_a, row_a, row_b],
        [row_b, row_a, row_a, ("tbd", 2023, 1, "1")],
        b"cut short",
        [row_a, corrected_row],
        [],
        [row_b],
    ]
    inbox_rows = [make_inbox_row(n, SALES, rows) for n, rows in enumerate(versions)]
    data_dir = write_inbox(
        tmp_path, *inbox_rows, make_inbox_row(9, SALES, [row_a], "other")
    )
    diff_df = workbooks.workbook_version_diff(spark, data_dir)
    assert to_row_multiset(
        diff_df, "workbook_id", "previous_workbook_id", "amount", "copies_change"
    ) == Counter(
        [
            (3, 1, 1, -1),
            (3, 1, 2, -1),
            (3, 1, 3, 1),
            (4, 3, 1, -1),
            (4, 3, 3, -1),
            (5, 4, 2, 1),
        ]
    )


def test_preview_returns_first_rows_of_each_table(spark, tmp_path):
    data_dir = write_inbox(
        tmp_path,
        *example_inbox_rows(),
        make_inbox_row(9, SALES, [("tbd",), (1,)], "other")
    )
    preview_df = workbooks.staging_preview(spark, data_dir)
    expected_counts = {"pl_struct": 5, "prod": 4, "stg_ap_brand": 5, "stg_data": 6}
    assert to_row_multiset(preview_df.where("folder = 'unit'"), "staging_table") == {
        (name,): n for name, n in expected_counts.items()
    }
    non_cogs_df = preview_df.where(
        "staging_table = 'stg_data' AND source <> 'COGS.xlsx'"
    )
    assert to_row_multiset(
        non_cogs_df, "folder", "preview_no", "source", "row_no"
    ) == Counter(
        [("unit", 6, "Duties & Discounts.xlsx", 2), ("other", 1, "Sales.xlsx", 3)]
    )


def test_individual_extract_steps(spark, tmp_path):
    other_account = ("0001", "Discounts", None, None)
    data_dir = write_inbox(
        tmp_path,
        *example_inbox_rows(),
        make_inbox_row(9, ACCOUNTS, [other_account], "other")
    )

    def build_expected_rows(layout) -> list[tuple]:
        workbook_id = list(EXAMPLE_ROWS_BY_LAYOUT).index(layout)
        rows = [
            (first and str(first), *rest)
            for first, *rest in EXAMPLE_ROWS_BY_LAYOUT[layout]
        ]
        return [
            (workbook_id, row_no, layout.source, *row)
            for row_no, row in enumerate(rows, start=2)
        ]

    expected_accounts = [
        *build_expected_rows(ACCOUNTS),
        (9, 2, ACCOUNTS.source, *other_account),
    ]
    assert to_row_multiset(steps.extract_products(spark, data_dir)) == Counter(
        build_expected_rows(PRODUCTS)
    )
    assert to_row_multiset(steps.extract_brand_spend(spark, data_dir)) == Counter(
        build_expected_rows(BRAND_SPEND)
    )
    assert to_row_multiset(steps.extract_pl_structure(spark, data_dir)) == Counter(
        expected_accounts
    )
    assert to_row_multiset(steps.drop_null_accounts(spark, data_dir)) == Counter(
        row for row in expected_accounts if row[3]
    )
    first_code_by_line = {
        line: code for code, line, *_ in reversed(CHART_OF_ACCOUNTS) if code
    }
    assert to_row_multiset(steps.lookup_account(spark, data_dir)) == Counter(
        first_code_by_line.items()
    )
