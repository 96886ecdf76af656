"""Reconciliation checks that account for every input row and report what is excluded from the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhouse import lines
from tallyhouse.functions.columns import sum_columns, all_not_null
from tallyhouse.functions.money import count_and_total, or_zero, total
from tallyhouse.functions.periods import PERIOD_COLUMNS
from tallyhouse.operators.dimensions import LINE_LEVEL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import BRAND_MONTH, SKU_MONTH
from tallyhouse.operators.profit import concat_missing_labels
from tallyhouse.plans.books import read_books
from tallyhouse.sources.tables import union_by_name


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked spend with allocated spend, unallocated spend and rounding per brand and month."""
    books = read_books(spark, data_dir)
    spend_dfs = {
        "spend": books.extracts.spend,
        "allocated": books.allocations,
        "unallocated": books.unallocated,
    }
    totals_df = union_by_name(
        df.groupBy(*BRAND_MONTH).agg(
            count("*").alias(f"{category}_rows"), total().alias(category)
        )
        for category, df in spend_dfs.items()
    )
    count_exprs = [
        or_zero(F.sum(name)).alias(name) for name in ("spend_rows", "allocated_rows")
    ]
    return (
        totals_df.groupBy(*BRAND_MONTH)
        .agg(*count_exprs, *(total(category).alias(category) for category in spend_dfs))
        .withColumn("rounding", col("spend") - col("allocated") - col("unallocated"))
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ledger rows by source, month and outcome: counted in the line totals, or the exclusion reason."""
    books = read_books(spark, data_dir)
    is_posted = coalesce(
        col(LINE_LEVEL).isin(lines.get_labels(lines.POSTED_LINES)), lit(False)
    )
    ledger_df = lookup_join(
        books.ledger,
        books.accounts.select("gl_code_sap", is_posted.alias("is_posted")),
        ["gl_code_sap"],
    )
    exclusion_reason = (
        when(~all_not_null(*SKU_MONTH), "missing_key")
        .when(isnull("is_posted"), "unknown_account")
        .when(~col("is_posted"), "other_line")
    )
    sku_totals_df = ledger_df.groupBy(
        "source", *SKU_MONTH, exclusion_reason.alias("obstacle")
    ).agg(*count_and_total())

    known_skus_df = books.products.select("sku_code", lit("counted").alias("if_known"))
    outcome = coalesce("obstacle", "if_known", lit("counted_unknown_sku"))
    return (
        lookup_join(sku_totals_df, known_skus_df, ["sku_code"])
        .groupBy("source", *PERIOD_COLUMNS, outcome.alias("outcome"))
        .agg(F.sum("row_count").alias("row_count"), total().alias("amount"))
    )


def missing_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU-months with null profit lines due to a missing posted line, and the amounts affected."""
    sales, *costs = (or_zero(line.column) for line in lines.POSTED_LINES)
    null_line_labels = [
        when(isnull(formula.line.column), formula.line.label)
        for formula in lines.CONVENTIONAL_FORMULAS
    ]
    incomplete_df = read_books(spark, data_dir).statements.where(
        isnull(lines.CONTRIBUTION.column)
    )
    return incomplete_df.select(
        *SKU_MONTH,
        concat_missing_labels(lines.POSTED_LINES).alias("missing_lines"),
        coalesce(*null_line_labels).alias("first_lost_line"),
        "gross_sales",
        (sales - sum_columns(costs)).alias("contribution_if_zero"),
    )
