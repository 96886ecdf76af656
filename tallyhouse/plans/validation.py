"""A strict load that rejects inputs a standard load would quarantine or accept."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from tallyhouse import lines
from tallyhouse.functions.parsing import is_too_long
from tallyhouse.operators.constraints import find_null_keys, find_duplicate_keys
from tallyhouse.operators.dimensions import LINE_LEVEL, build_account_dimension
from tallyhouse.operators.ledger import normalize_sku_codes
from tallyhouse.plans import layers
from tallyhouse.sources.layouts import (
    ACCOUNTS,
    COLUMN_TYPES,
    LAYOUTS,
    PRODUCTS,
    SheetLayout,
)
from tallyhouse.sources.tables import Extracts, read_extracts, union_by_name
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, open_warehouse


def build_constraint_report(extracts: Extracts) -> DataFrame:
    """Return one row per table, column and check, with its count of ``violations``."""
    return union_by_name([*_run_key_checks(extracts), *_run_length_checks(extracts)])


def validate_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Check keys, text lengths and the chart's lines; build the warehouse only if all checks pass.

    The report is returned either way.
    """
    extracts = read_extracts(spark, data_dir)
    report = materialize(build_constraint_report(extracts))
    load_allowed = report.where(col("violations") > 0).isEmpty()
    if load_allowed:
        layers.build(open_warehouse(spark, warehouse), extracts)
    return report.withColumn("load_allowed", lit(load_allowed))


def _run_key_checks(extracts: Extracts) -> Iterator[DataFrame]:
    products = normalize_sku_codes(extracts.products)
    duplicate_count = coalesce(F.sum(col("copies") - 1), lit(0))
    yield _build_check_report(
        find_null_keys(products, "sku_code"),
        PRODUCTS,
        "not_null",
        {"sku_code": F.count("*")},
    )
    yield _build_check_report(
        find_duplicate_keys(products, "sku_code"),
        PRODUCTS,
        "unique",
        {"sku_code": duplicate_count},
    )
    yield _build_check_report(
        find_duplicate_keys(extracts.accounts, "gl_code_sap"),
        ACCOUNTS,
        "unique",
        {"gl_code_sap": duplicate_count},
    )

    required_labels = lines.get_labels(lines.get_required_lines())
    matching_accounts = build_account_dimension(extracts.accounts).where(
        col(LINE_LEVEL).isin(required_labels)
    )
    yield _build_check_report(
        matching_accounts,
        ACCOUNTS,
        "has_lines",
        {LINE_LEVEL: len(required_labels) - count_distinct(LINE_LEVEL)},
    )


def _run_length_checks(extracts: Extracts) -> Iterator[DataFrame]:
    df = union_by_name(
        [extracts.postings, extracts.spend, extracts.products, extracts.accounts]
    )
    for layout in LAYOUTS:
        counts = {
            name: count_if(is_too_long(name))
            for name in layout.columns
            if COLUMN_TYPES[name] == "string"
        }
        yield _build_check_report(
            df.where(col("source") == layout.source), layout, "max_length", counts
        )


def _build_check_report(
    df: DataFrame, layout: SheetLayout, check_name: str, violations: dict[str, Column]
) -> DataFrame:
    """Aggregate ``df`` in a single pass and return one report row per checked column."""
    counts = df.agg(*(count.alias(name) for name, count in violations.items()))
    return counts.unpivot([], list(violations), "column_name", "violations").select(
        lit(layout.table).alias("table_name"),
        "column_name",
        lit(check_name).alias("check_name"),
        "violations",
    )
