"""Parse workbook files into typed rows.

Workbooks are not splittable, so parsing is parallelized by file. Each file is decoded once; header
mapping, footer detection and type casting then use column expressions, without a shuffle.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    explode,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import map_key_to_value
from tallyhouse.functions.parsing import get_parse_error, parse_as_type
from tallyhouse.lines import SALES_PLACEHOLDER
from tallyhouse.sources import layouts, xlsx
from tallyhouse.sources.layouts import COLUMN_TYPES, LAYOUTS, SheetLayout
from tallyhouse.sources.tables import Extracts
from tallyhouse.storage.files import count_input_files

cloudpickle.register_pickle_by_value(xlsx)

ROW_LINEAGE_COLUMNS = ("workbook_id", "row_no", "source")
TOTAL_LABEL = "Total"


def parse_sheet_blocks(workbooks_df: DataFrame) -> DataFrame:
    """Replace ``content`` with blocks of ``rows`` from the first sheet, keeping the other columns.

    Every file produces a block with ``block_no`` 0. Each block includes the sheet's ``header`` and
    ``last_row``, or an ``error`` if the file is unreadable.
    """
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if count_input_files(workbooks_df) < parallelism:
        # Decoding is expensive per byte, so repartition even if the input would fit in a single task.
        workbooks_df = workbooks_df.repartition(parallelism, "workbook_id")
    metadata_df = workbooks_df.drop("content")
    schema = StructType(
        [*metadata_df.schema, StructField("block", from_arrow_type(xlsx.BLOCK_TYPE))]
    )
    return workbooks_df.mapInArrow(xlsx.decode, schema).select(
        *metadata_df.columns, "block.*"
    )


def parse_sheet_cells(workbooks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in each file's first sheet."""
    rows_df = parse_sheet_blocks(workbooks_df.select("workbook_id", "content")).select(
        "workbook_id", inline("rows")
    )
    cells_df = rows_df.select(
        "workbook_id", "row_no", explode("cells").alias("column_no", "cell")
    )
    return cells_df.select("workbook_id", "row_no", "column_no", "cell.*")


def parse_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Parse the non-empty rows of recognized workbooks into string columns, using the header mappings.

    ``role`` is ``header``, ``data``, ``total`` or ``footer``. A file with no rows produces a single
    placeholder row with the role ``empty`` or ``unreadable``.
    """
    blocks_df = parse_sheet_blocks(
        workbooks_df.select("workbook_id", col("file_name").alias("source"), "content")
    )
    footer_rows = map_key_to_value(
        "source", {layout.source: layout.footer_rows for layout in LAYOUTS}
    )
    indexed_df = blocks_df.select(
        "workbook_id",
        "source",
        "error",
        "rows",
        (col("last_row") - footer_rows).alias("last_data_row"),
        *(_find_column_number(name).alias(name) for name in COLUMN_TYPES),
    )
    rows_df = indexed_df.select("*", inline_outer("rows"))
    string_columns = [
        try_element_at("cells", name)["value"].alias(name) for name in COLUMN_TYPES
    ]
    return rows_df.select(
        *ROW_LINEAGE_COLUMNS, _classify_row().alias("role"), "error", *string_columns
    )


def parse_typed_rows(workbooks_df: DataFrame) -> DataFrame:
    """Cast the output of :func:`parse_sheet_rows` to typed columns, listing invalid cells in ``defects``."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("value"),
            get_parse_error(name, dtype).alias("reason"),
        )
        for name, dtype in COLUMN_TYPES.items()
    ]
    parse_errors = F.filter(array(*checks), lambda check: check["reason"].isNotNull())
    typed_columns = {
        name: parse_as_type(name, dtype) for name, dtype in COLUMN_TYPES.items()
    }
    is_sales = col("source") == layouts.SALES.source
    typed_columns["gl_code_sap"] = when(is_sales, SALES_PLACEHOLDER).otherwise(
        typed_columns["gl_code_sap"]
    )
    return parse_sheet_rows(workbooks_df).withColumns(
        {**typed_columns, "defects": parse_errors}
    )


def is_accepted() -> Column:
    """Return a predicate matching the rows from :func:`parse_typed_rows` that should be loaded."""
    return (col("role") == "data") & (size("defects") == 0)


def get_accepted_rows(typed_df: DataFrame) -> DataFrame:
    """Return the data rows with no parse errors."""
    return typed_df.where(is_accepted()).select(*ROW_LINEAGE_COLUMNS, *COLUMN_TYPES)


def get_rejected_cells(typed_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell that causes a data row to be rejected."""
    cells_df = typed_df.where(col("role") == "data").select(
        *ROW_LINEAGE_COLUMNS, inline("defects")
    )
    return cells_df.select(
        "workbook_id", "row_no", "column_name", "source", "value", "reason"
    )


def get_unreadable_files(typed_df: DataFrame) -> DataFrame:
    """Return one row per file that could not be read as a workbook, with its error."""
    return typed_df.where(col("role") == "unreadable").select(
        "workbook_id", "source", col("error").alias("reason")
    )


def build_extracts(typed_df: DataFrame) -> Extracts:
    """Split the accepted rows by source into postings, spend, products and accounts."""
    accepted_df = get_accepted_rows(typed_df)

    def select_rows(*sheet_layouts: SheetLayout) -> DataFrame:
        return accepted_df.where(
            col("source").isin(layouts.get_source_names(sheet_layouts))
        ).select(*ROW_LINEAGE_COLUMNS, *sheet_layouts[0].columns)

    return Extracts(
        postings=select_rows(*layouts.LEDGER_FEEDS),
        spend=select_rows(layouts.BRAND_SPEND),
        products=select_rows(layouts.PRODUCTS),
        accounts=select_rows(layouts.ACCOUNTS),
    )


def cell_values(cells_column: str) -> Column:
    """Return the values of a row's non-empty cells as an array."""
    return map_values(cells_column)["value"]


def _find_column_number(name: str) -> Column:
    """Return the number of the leftmost sheet column whose header maps to ``name`` in the workbook's layout."""
    headers_by_source = {
        layout.source: header
        for layout in LAYOUTS
        for header, column in layout.headers.items()
        if column == name
    }
    expected_header = map_key_to_value("source", headers_by_source)
    return array_min(
        map_keys(map_filter("header", lambda _, cell: cell["value"] == expected_header))
    )


def _classify_row() -> Column:
    row_no = col("row_no")
    last_data_row = col("last_data_row")
    return (
        when(isnotnull("error"), "unreadable")
        .when(row_no.isNull(), "empty")
        .when(row_no == 1, "header")
        .when(row_no <= last_data_row, "data")
        .when(
            (row_no == last_data_row + 1)
            & array_contains(cell_values("cells"), TOTAL_LABEL),
            "total",
        )
        .otherwise("footer")
    )
