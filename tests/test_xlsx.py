"""Tests for XLSX parsing. The corrupt files are synthetic."""

import io
import zipfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.quality.workbooks import xlsx_scan
from tallyhouse.sources.layouts import SALES
from tallyhouse.sources.xlsx import ROWS_PER_BLOCK, read_first_sheet
from tests.support.compare import to_row_multiset
from tests.support.example import make_inbox_row
from tests.support.tables import write_tables
from tests.support.xlsx import RawCell, build_workbook

CELL_TEXTS = st.text(
    st.characters(
        exclude_categories=["Cc", "Cs", "Cn"],
        include_characters="\n\t",
        exclude_characters="_",
    )
)
CELL_GRIDS = st.lists(
    st.lists(st.none() | st.booleans() | st.integers() | CELL_TEXTS, max_size=30),
    max_size=6,
)


def to_expected_cell(value) -> tuple[str, str]:
    if isinstance(value, bool):
        return "boolean", str(value).upper()
    return "text" if isinstance(value, str) else "number", str(value)


@settings(deadline=None, database=None)
@given(
    CELL_GRIDS,
    st.booleans(),
    st.sampled_from(["worksheets/sheet1.xml", "other/tab.xml"]),
    st.booleans(),
)
def test_cells_round_trip_across_storage_options(
    grid, shared_strings, sheet_path, include_cell_refs
):
    rows = {
        row_no: {
            column_no: to_expected_cell(value)
            for column_no, value in enumerate(row, start=1)
            if value not in (None, "")
        }
        for row_no, row in enumerate(grid, start=1)
    }
    non_empty_rows = {row_no: cells for row_no, cells in rows.items() if cells}
    assert (
        read_first_sheet(
            build_workbook(grid, shared_strings, sheet_path, include_cell_refs)
        )
        == non_empty_rows
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        (RawCell("n", "<v>4000.0</v>"), ("number", "4000")),
        (RawCell("n", "<v>1.2500E+1</v>"), ("number", "12.5")),
        (RawCell("n", "<v>-7E-2</v>"), ("number", "-0.07")),
        (RawCell("n", "<v>1E+30</v>"), ("number", "1" + "0" * 30)),
        (RawCell("n", "<v>0.30000000000000004</v>"), ("number", "0.30000000000000004")),
        (RawCell("n", "<v>0.00</v>"), ("number", "0")),
        (RawCell("n", "<f>SUM(B1:B2)</f><v>3</v>"), ("number", "3")),
        (RawCell("n", "<f>SUM(B1:B2)</f>"), None),
        (RawCell("str", "<f>B1</f><v> text </v>"), ("text", " text ")),
        (RawCell("e", "<v>#DIV/0!</v>"), None),
        (
            RawCell(
                "inlineStr", "<is><r><rPr><b/></rPr><t>SKU</t></r><r><t>_1</t></r></is>"
            ),
            ("text", "SKU_1"),
        ),
        (
            RawCell("inlineStr", "<is><t>薬</t><rPh><t>くすり</t></rPh></is>"),
            ("text", "薬"),
        ),
        ("a_x000D_b_x005F_x000D_", ("text", "a\rb_x000D_")),
    ],
)
def test_parses_raw_cell_values(stored, expected):
    assert read_first_sheet(build_workbook([[stored]])) == (
        {1: {1: expected}} if expected else {}
    )


def make_corrupt_lzma_archive(content: bytes) -> bytes:
    """Recompress the archive with LZMA and overwrite the start of each entry's compressed stream."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_LZMA
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name))
    corrupted = bytearray(buffer.getvalue())
    for entry in target.infolist():
        stream_offset = entry.header_offset + 30 + len(entry.filename) + 9
        corrupted[stream_offset : stream_offset + 8] = b"\xff" * 8
    return bytes(corrupted)


def test_scan_skips_corrupt_files_and_reads_large_sheets_in_full(spark, tmp_path):
    numbers = range(1, 17 * ROWS_PER_BLOCK)
    valid_file = build_workbook([[number] for number in numbers])
    malformed_cells = [
        RawCell("n", "<v>"),
        RawCell("s", "<v>99</v>"),
        RawCell("n", "<v>x</v>"),
        RawCell("n", "<v>1E+999999</v>"),
    ]
    corrupt_files = [
        b"",
        b"plain text",
        valid_file[:-40],
        make_corrupt_lzma_archive(valid_file),
    ]
    corrupt_files += [
        build_workbook([["fine so far"], [cell]]) for cell in malformed_cells
    ]
    inbox_rows = [
        make_inbox_row(workbook_id, SALES, content)
        for workbook_id, content in enumerate(
            [valid_file, *corrupt_files, build_workbook([])]
        )
    ]
    cells = to_row_multiset(
        xlsx_scan(spark, write_tables(tmp_path, workbooks=inbox_rows))
    )
    assert cells == Counter((0, number, 1, "number", str(number)) for number in numbers)
