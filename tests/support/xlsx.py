"""Helpers for building .xlsx test files in the storage variants that spreadsheet programs produce."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape

from tallyhouse.sources.layouts import SheetLayout

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(NamedTuple):
    """A serialized cell: its type attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(
    rows: Sequence[Sequence],
    shared_strings: bool = True,
    sheet_path: str = "worksheets/sheet1.xml",
    include_cell_refs: bool = True,
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, stored at ``sheet_path``. ``None`` marks a skipped cell."""
    string_indices: dict[str, int] = {}

    def to_raw_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell("b", f"<v>{value:d}</v>")
        if not isinstance(value, str):
            return RawCell("n", "" if value is None else f"<v>{value}</v>")
        if shared_strings:
            return RawCell(
                "s", f"<v>{string_indices.setdefault(value, len(string_indices))}</v>"
            )
        return RawCell("inlineStr", f"<is>{_text(value)}</is>")

    def build_cell_xml(row_no: int, column_index: int, value) -> str:
        if value is None and include_cell_refs:
            return ""
        column_letters = (
            chr(64 + column_index // 26) if column_index >= 26 else ""
        ) + chr(65 + column_index % 26)
        ref_attribute = f' r="{column_letters}{row_no}"' if include_cell_refs else ""
        return f'<c{ref_attribute} t="{to_raw_cell(value).kind}">{to_raw_cell(value).xml}</c>'

    rows_xml = "".join(
        f"<row>{''.join(build_cell_xml(row_no, *entry) for entry in enumerate(row))}</row>"
        for row_no, row in enumerate(rows, start=1)
        if row or not include_cell_refs
    )
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            data=("worksheet", sheet_path),
            notes=("worksheet", "notes.xml"),
            strings=("sharedStrings", "/xl/strings.xml"),
        ),
        "xl/notes.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>",
        f"xl/{sheet_path}": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{_text(text)}</si>' for text in string_indices)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def build_layout_workbook(layout: SheetLayout, rows: Sequence[Sequence]) -> bytes:
    """Build a workbook with the layout's headers and footer. ``rows`` must follow the layout's column order."""
    footer = [["Total"], [], ["Exported for the test"]][3 - layout.footer_rows :]
    return build_workbook([list(layout.headers), *rows, *footer])


def _text(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _build_relationships_xml(**relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'
