"""Data quality checks for inbox workbooks: cell contents, load previews and validation errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    col,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.columns import map_key_to_value
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources import layouts, workbooks
from tallyhouse.sources.inbox import (
    FILE_KEY,
    FILE_VERSION_COLUMNS,
    FILE_VERSION_ORDER,
    get_latest_workbook_ids,
    get_latest_file_versions,
    is_expected_file,
    read_inbox,
)
from tallyhouse.storage import schema
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, open_warehouse

# Each entry is (staging table, preview row limit, source workbook layouts).
_PREVIEW_SPECS = (
    (schema.STAGED_ACCOUNTS, 5, (layouts.ACCOUNTS,)),
    (schema.STAGED_PRODUCTS, 4, (layouts.PRODUCTS,)),
    (schema.STAGED_SPEND, 7, (layouts.BRAND_SPEND,)),
    (schema.STAGED_POSTINGS, 6, layouts.LEDGER_FEEDS),
)

_POSTING_COLUMNS = ("gl_code_sap", "amount", "year", "month", "sku_code", "short_brand")


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the first sheet of each file; unreadable files produce no rows."""
    return workbooks.parse_sheet_cells(read_inbox(spark, data_dir))


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first few rows that each unit's folder would load into each staging table."""
    inbox_df = read_inbox(spark, data_dir)
    accepted_df = workbooks.get_accepted_rows(
        workbooks.parse_typed_rows(get_latest_file_versions(inbox_df))
    )
    staging_table = map_key_to_value(
        "source",
        {
            layout.source: table.name
            for table, _, sheet_layouts in _PREVIEW_SPECS
            for layout in sheet_layouts
        },
    )
    row_limits = {table.name: limit for table, limit, _ in _PREVIEW_SPECS}
    feed_position = array_position(
        lit(layouts.get_source_names(layouts.LEDGER_FEEDS)), col("source")
    )
    load_order_window = Window.partitionBy("folder", "staging_table").orderBy(
        feed_position, "row_no"
    )
    return (
        lookup_join(
            accepted_df, inbox_df.select("workbook_id", "folder"), ["workbook_id"]
        )
        .withColumn("staging_table", staging_table)
        .withColumn("preview_no", row_number().over(load_order_window))
        # A constant limit lets Spark discard the remaining rows before the shuffle.
        .where(col("preview_no") <= max(row_limits.values()))
        .where(col("preview_no") <= map_key_to_value("staging_table", row_limits))
        .select("folder", "staging_table", "preview_no", *accepted_df.columns)
    )


def staging_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Quarantine and return every cell that is invalid for its column, so that the sender can correct it."""
    warehouse = open_warehouse(spark, warehouse)
    typed_df = workbooks.parse_typed_rows(
        get_latest_file_versions(read_inbox(spark, data_dir))
    )
    warehouse.replace({schema.REJECTED_CELLS: workbooks.get_rejected_cells(typed_df)})
    return warehouse.read(schema.REJECTED_CELLS)


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file version with its status (current, replaced or unexpected), readability and header drift."""
    inbox_df = read_inbox(spark, data_dir)
    sheets_df = workbooks.parse_sheet_blocks(inbox_df.drop("modified_at")).where(
        col("block_no") == 0
    )
    latest_ids_df = get_latest_workbook_ids(inbox_df).withColumn(
        "is_current", lit(True)
    )

    status = (
        when(~is_expected_file(), "stray")
        .when(col("is_current"), "current")
        .otherwise("replaced")
    )
    is_readable = isnull("error")
    expected_headers = map_key_to_value(
        "file_name",
        {layout.source: lit(sorted(layout.headers)) for layout in layouts.LAYOUTS},
    )
    actual_headers = workbooks.cell_values("header")
    return sheets_df.join(latest_ids_df, "workbook_id", "left").select(
        "workbook_id",
        *FILE_KEY,
        status.alias("status"),
        is_readable.alias("readable"),
        "last_row",
        array_join(array_except(expected_headers, actual_headers), "|").alias(
            "missing_headers"
        ),
        (
            array_size(actual_headers)
            - array_size(array_intersect(expected_headers, actual_headers))
        ).alias("extra_headers"),
    )


def workbook_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workbook's footer total with its loaded total to detect stale totals and missing footers."""
    inbox_df = read_inbox(spark, data_dir).where(is_expected_file(layouts.FEEDS))
    typed_df = workbooks.parse_typed_rows(get_latest_file_versions(inbox_df)).where(
        col("role") != "unreadable"
    )
    totals_df = typed_df.groupBy("workbook_id", "source").agg(
        count_if(workbooks.is_accepted()).alias("loaded_rows"),
        total(where=workbooks.is_accepted()).alias("loaded_total"),
        F.max(when(col("role") == "total", col("amount")))
        .cast(TOTAL_TYPE)
        .alias("stated_total"),
    )
    difference = col("stated_total") - col("loaded_total")
    status = (
        when(difference.isNull(), "no_total")
        .when(difference == 0, "ok")
        .otherwise("differs")
    )
    return totals_df.withColumns({"difference": difference, "status": status})


def workbook_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added or removed between consecutive versions of each workbook."""
    inbox_df = read_inbox(spark, data_dir).where(is_expected_file(layouts.FEEDS))
    multi_version_files_df = (
        inbox_df.groupBy(*FILE_KEY).count().where(col("count") > 1).select(*FILE_KEY)
    )
    typed_df = workbooks.parse_typed_rows(
        lookup_join(inbox_df, multi_version_files_df, FILE_KEY, "left_semi")
    ).where(col("role") != "unreadable")
    # Group rows that aren't loaded under a null posting, so that versions with no postings are retained.
    posting = when(workbooks.is_accepted(), struct(*_POSTING_COLUMNS)).alias("posting")
    posting_counts_df = materialize(typed_df.groupBy("workbook_id", posting).count())

    readable_versions_df = inbox_df.select(*FILE_VERSION_COLUMNS).join(
        posting_counts_df.select("workbook_id").distinct(), "workbook_id"
    )
    version_pairs_df = apply_per_group(
        readable_versions_df, FILE_KEY, _get_consecutive_version_pairs
    )
    sign_map = create_map(
        "pair.workbook_id", lit(1), "pair.previous_workbook_id", lit(-1)
    )
    signed_versions_df = version_pairs_df.select(
        "pair", explode(sign_map).alias("workbook_id", "sign")
    )
    return (
        lookup_join(
            posting_counts_df.where(isnotnull("posting")),
            signed_versions_df,
            ["workbook_id"],
            "inner",
        )
        .groupBy("pair", "posting")
        .agg(F.sum(col("sign") * col("count")).alias("copies_change"))
        .where(col("copies_change") != 0)
        .select("pair.*", "posting.*", "copies_change")
    )


def _get_consecutive_version_pairs(saves: DataFrame, files: GroupWindow) -> DataFrame:
    lagged_df = files.previous(
        saves, FILE_VERSION_ORDER, previous_workbook_id=col("workbook_id")
    )
    pair = struct("workbook_id", "previous_workbook_id")
    return lagged_df.where(isnotnull("previous_workbook_id")).select(pair.alias("pair"))
