"""Decode the first sheet of .xlsx files into cells within Spark tasks.

This module handles only the file format; headers, footers and types are handled in Spark. It is
pickled by value and shipped to executors, so it must not import anything else from this package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa

# Sheets are emitted in blocks of this many rows to keep individual Spark rows small.
ROWS_PER_BLOCK = 512

# Limits of the .xlsx format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_EXPONENT = 324

_CELLS_TYPE = pa.map_(
    pa.int32(), pa.struct([("kind", pa.string()), ("value", pa.string())])
)
BLOCK_TYPE = pa.struct(
    [
        ("block_no", pa.int32()),
        ("error", pa.string()),
        ("last_row", pa.int32()),
        ("header", _CELLS_TYPE),
        ("rows", pa.list_(pa.struct([("row_no", pa.int32()), ("cells", _CELLS_TYPE)]))),
    ]
)

# Characters that are illegal in XML are escaped as _xHHHH_. Surrogates are not valid characters and stay escaped.
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

Cell = tuple[str, str]
Sheet = dict[int, dict[int, Cell]]


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``content`` column with ``block``, emitting at least one row per file."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        file_indices, blocks, pending_rows = [], [], 0
        for file_index, content in enumerate(batch.column("content")):
            for block in _blocks(content.as_py()):
                file_indices.append(file_index)
                blocks.append(block)
                pending_rows += len(block["rows"])
            if pending_rows >= 16 * ROWS_PER_BLOCK or file_index == batch.num_rows - 1:
                yield metadata.take(file_indices).append_column(
                    "block", pa.array(blocks, BLOCK_TYPE)
                )
                file_indices, blocks, pending_rows = [], [], 0


def read_first_sheet(content: bytes) -> Sheet:
    """Return the non-empty cells of the first sheet as ``{row_no: {column_no: (kind, value)}}``."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_path = _targets(package, "")["officeDocument"]
        targets = _targets(package, workbook_path)
        first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        relationship_id = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }["id"]
        strings_path = targets.get("sharedStrings")
        strings = (
            [
                _join_text_runs(item)
                for item in _iter_elements(package, strings_path, "}si")
            ]
            if strings_path
            else []
        )
        return _read_rows(
            _iter_elements(package, targets[relationship_id], "}row"), strings
        )


def _blocks(content: bytes) -> Iterator[dict]:
    try:
        sheet = read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as error:
        # Each decompressor and parser raises its own exception types; all of them mean the file is unreadable.
        yield {"block_no": 0, "error": ascii(error), "rows": []}
        return
    rows = list(sheet.items())
    sheet_metadata = {"last_row": max(sheet, default=0), "header": sheet.get(1, {})}
    for block_no, start in enumerate(range(0, max(len(rows), 1), ROWS_PER_BLOCK)):
        yield {
            "block_no": block_no,
            "rows": rows[start : start + ROWS_PER_BLOCK],
            **sheet_metadata,
        }


def _targets(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship target paths of ``part``, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        package.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", directory, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return targets


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag_suffix: str
) -> Iterator[ElementTree.Element]:
    with package.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_rows(rows: Iterator[ElementTree.Element], strings: list[str]) -> Sheet:
    """Parse row elements into a sheet. A row or cell with no explicit position follows the previous one."""
    sheet: Sheet = {}
    row_no = 0
    for row in rows:
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for element in row.findall(f"{namespace}c"):
            address = element.get("r")
            row_no, column_no = (
                _position(address) if address else (row_no, column_no + 1)
            )
            if not (1 <= row_no <= MAX_ROWS and 1 <= column_no <= MAX_COLUMNS):
                raise ValueError(f"cell {address} lies outside the sheet")
            if cell := _parse_cell(element, namespace, strings):
                sheet.setdefault(row_no, {})[column_no] = cell
    return sheet


def _position(address: str) -> tuple[int, int]:
    letters = address.rstrip("0123456789")
    column_no = 0
    for letter in letters.upper():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return int(address[len(letters) :]), column_no


def _parse_cell(
    element: ElementTree.Element, namespace: str, strings: list[str]
) -> Cell | None:
    cell_type = element.get("t", "n")
    raw_value = element.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        text = "".join(map(_join_text_runs, element.findall(f"{namespace}is")))
    elif cell_type == "e" or not raw_value:
        return None
    elif cell_type == "n":
        return "number", _normalize_number(raw_value)
    elif cell_type == "b":
        return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
    else:
        text = strings[int(raw_value)] if cell_type == "s" else _unescape(raw_value)
    return ("text", text) if text else None


def _join_text_runs(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _normalize_number(raw_value: str) -> str:
    """Format a number without an exponent or trailing fractional zeros, so that code 4000.0 matches code 4000."""
    number = Decimal(raw_value)
    if not number.is_finite() or abs(number.adjusted()) > MAX_EXPONENT:
        raise ValueError(f"{raw_value} is no spreadsheet number")
    digits = format(number, "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits
