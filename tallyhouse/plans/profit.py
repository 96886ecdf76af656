"""Read-only jobs that compute profit lines per product and month from the feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lines import FORMULA_PRESETS, Formula
from tallyhouse.operators.ledger import LEDGER_COLUMNS
from tallyhouse.operators.profit import build_derived_rows
from tallyhouse.plans.books import read_books
from tallyhouse.sources.layouts import LEDGER_FEEDS
from tallyhouse.sources.tables import read_feeds


def extract_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales feed and the four cost feeds into one raw ledger, tagged by source."""
    return read_feeds(spark, data_dir, *LEDGER_FEEDS).select(
        *LEDGER_COLUMNS, "delivery_id", "arrived_at"
    )


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the totals of the seven posted lines into columns per SKU and month; a line with no rows is null."""
    return read_books(spark, data_dir).line_totals


def derived_lines(
    spark: SparkSession,
    data_dir: str,
    presets: Mapping[str, Sequence[Formula]] = FORMULA_PRESETS,
) -> DataFrame:
    """NSV, 3NSV, Gross Profit and ST Contribution per SKU and month, under each set of formulas."""
    return build_derived_rows(line_totals(spark, data_dir), presets)
