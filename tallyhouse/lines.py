"""Profit-and-loss statement lines and the formulas for derived lines."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class StatementLine(NamedTuple):
    """A statement line: its level-1 label in the chart of accounts and its column name in wide tables."""

    label: str
    column: str


class Formula(NamedTuple):
    """Defines ``line`` as ``start`` minus every line in ``less``. Operands may be results of earlier formulas."""

    line: StatementLine
    start: StatementLine
    less: tuple[StatementLine, ...]


# Labels must exactly match the level-1 labels in the chart of accounts.
GROSS_SALES = StatementLine("Gross sales", "gross_sales")
DUTIES = StatementLine("Duties", "duties")
DISCOUNTS = StatementLine("Discounts", "discounts")
NSV = StatementLine("NSV", "nsv")
SELLING_COST = StatementLine("Selling Cost", "selling_cost")
TRIPLE_NSV = StatementLine("3NSV", "triple_nsv")
COGS = StatementLine("COGS", "cogs")
LOGISTICS = StatementLine("Logistics", "logistics")
GROSS_PROFIT = StatementLine("Gross Profit", "gross_profit")
AP_SPEND = StatementLine("A&P", "ap_spend")
CONTRIBUTION = StatementLine("ST Contribution", "st_contribution")

PRODUCT_COST_LINES = (DUTIES, DISCOUNTS, SELLING_COST, COGS, LOGISTICS)
POSTED_LINES = (GROSS_SALES, *PRODUCT_COST_LINES, AP_SPEND)

# Sales arrive without an account code and use this placeholder until it is resolved from the chart of accounts.
SALES_PLACEHOLDER = "Sales code"
# NSV is booked to this fixed account code; other derived lines look theirs up in the chart of accounts.
NSV_ACCOUNT = "1"

CONVENTIONAL_FORMULAS = (
    Formula(NSV, GROSS_SALES, (DUTIES, DISCOUNTS)),
    Formula(TRIPLE_NSV, NSV, (SELLING_COST,)),
    Formula(GROSS_PROFIT, TRIPLE_NSV, (COGS, LOGISTICS)),
    Formula(CONTRIBUTION, GROSS_PROFIT, (AP_SPEND,)),
)

# For lines below NSV, this preset subtracts the subtotal from the cost. It exists to reconcile
# with figures that were produced using that operand order.
AS_WRITTEN_FORMULAS = (
    Formula(NSV, GROSS_SALES, (DUTIES, DISCOUNTS)),
    Formula(TRIPLE_NSV, SELLING_COST, (NSV,)),
    Formula(GROSS_PROFIT, LOGISTICS, (COGS, TRIPLE_NSV)),
    Formula(CONTRIBUTION, AP_SPEND, (GROSS_PROFIT,)),
)

FORMULA_PRESETS = {
    "conventional": CONVENTIONAL_FORMULAS,
    "as_written": AS_WRITTEN_FORMULAS,
}

# All lines in statement order, top to bottom.
STATEMENT_LINES = (
    GROSS_SALES,
    *(
        line
        for formula in CONVENTIONAL_FORMULAS
        for line in (*formula.less, formula.line)
    ),
)


def get_required_lines(
    formulas: Iterable[Formula] = CONVENTIONAL_FORMULAS,
) -> list[StatementLine]:
    """Return the lines that must have an account in the chart of accounts in order to be booked."""
    return [GROSS_SALES, *(formula.line for formula in formulas if formula.line != NSV)]


def get_lines_through(last_line: StatementLine) -> tuple[StatementLine, ...]:
    """Return the statement lines from the first through ``last_line``, inclusive."""
    return STATEMENT_LINES[: STATEMENT_LINES.index(last_line) + 1]


def get_labels(lines: Iterable[StatementLine]) -> list[str]:
    return [line.label for line in lines]


def columns(lines: Iterable[StatementLine]) -> list[str]:
    return [line.column for line in lines]
