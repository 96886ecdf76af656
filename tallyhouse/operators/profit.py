"""Totals of the posted lines per SKU and month, and the profit lines derived from them.

A line without postings is null rather than 0, and the null propagates to every line derived from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse import lines
from tallyhouse.functions.columns import sum_columns, all_not_null, map_key_to_value
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.lines import Formula, StatementLine
from tallyhouse.operators.dimensions import validate_required_lines
from tallyhouse.operators.ledger import SKU_MONTH, append_entries, is_sale_row
from tallyhouse.operators.pivot import pivot_totals
from tallyhouse.operators.star import join_statement_line


def with_posted_line(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``line`` to postings. Sales rows have no account yet and are labelled as gross sales."""
    line = when(is_sale_row(), lines.GROSS_SALES.label).otherwise(col("line"))
    return join_statement_line(postings, accounts).withColumn("line", line)


def aggregate_posted_lines(
    ledger: DataFrame,
    accounts: DataFrame,
    posted_lines: Sequence[StatementLine] = lines.POSTED_LINES,
) -> DataFrame:
    """Pivot the ledger to one row per SKU-month and one column per requested line, in a single aggregation.

    A column is null if the line has no rows, and 0 if all its rows have null amounts.
    """
    entries = join_statement_line(ledger, accounts).where(
        all_not_null(*SKU_MONTH) & col("line").isin(lines.get_labels(posted_lines))
    )
    return pivot_totals(
        entries,
        SKU_MONTH,
        {column: col("line") == label for label, column in posted_lines},
    )


def build_formula_expressions(
    formulas: Sequence[Formula],
) -> dict[StatementLine, Column]:
    """Build an expression for each formula in terms of the posted line columns."""
    expressions: dict[StatementLine, Column] = {}

    def resolve_line(line: StatementLine) -> Column:
        return expressions[line] if line in expressions else col(line.column)

    for formula in formulas:
        expressions[formula.line] = resolve_line(formula.start) - sum_columns(
            map(resolve_line, formula.less)
        )
    return expressions


def with_derived_lines(
    totals: DataFrame, formulas: Sequence[Formula] = lines.CONVENTIONAL_FORMULAS
) -> DataFrame:
    """Add a column for each derived line."""
    return totals.withColumns(
        {
            line.column: expr
            for line, expr in build_formula_expressions(formulas).items()
        }
    )


def build_derived_rows(
    totals: DataFrame, presets: Mapping[str, Sequence[Formula]]
) -> DataFrame:
    """Return one row per ``preset``, SKU-month and derived ``line`` whose inputs are all non-null."""
    line_structs = [
        struct(
            lit(preset).alias("preset"),
            lit(line.label).alias("line"),
            expr.alias("amount"),
        )
        for preset, formulas in presets.items()
        for line, expr in build_formula_expressions(formulas).items()
    ]
    derived_df = totals.select(*SKU_MONTH, inline(array(*line_structs))).where(
        isnotnull("amount")
    )
    return derived_df.select("preset", *SKU_MONTH, "line", "amount")


def build_derived_entries(
    totals: DataFrame,
    formulas: Sequence[Formula],
    account_codes: Mapping[StatementLine, str],
) -> DataFrame:
    """Return the derived lines as ledger entries booked to ``account_codes``. Amounts that overflow become null."""
    account_codes = {**account_codes, lines.NSV: lines.NSV_ACCOUNT}
    validate_required_lines(account_codes, [formula.line for formula in formulas])
    account = map_key_to_value(
        "line",
        {formula.line.label: account_codes[formula.line] for formula in formulas},
    )
    return build_derived_rows(totals, {"booked": formulas}).select(
        account.alias("gl_code_sap"),
        col("amount").try_cast(AMOUNT_TYPE).alias("amount"),
        "year",
        "month",
        "sku_code",
    )


def append_derived_entries(
    ledger: DataFrame,
    accounts: DataFrame,
    formulas: Sequence[Formula],
    account_codes: Mapping[StatementLine, str],
) -> DataFrame:
    """Build the fact table from all ledger rows plus the derived lines. Summing across lines would double-count."""
    return append_entries(
        ledger,
        build_derived_entries(
            aggregate_posted_lines(ledger, accounts), formulas, account_codes
        ),
    )


def concat_missing_labels(required_lines: Sequence[StatementLine]) -> Column:
    """Concatenate the labels of the lines whose columns are null, separated by ``|``."""
    return concat_ws(
        "|", *(when(isnull(column), label) for label, column in required_lines)
    )
