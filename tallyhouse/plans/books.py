"""Accounting datasets derived from a set of extracts, exposed as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import lines
from tallyhouse.functions.money import count_and_total
from tallyhouse.lines import Formula, StatementLine
from tallyhouse.operators import allocation, dimensions, profit, star
from tallyhouse.operators.groups import estimate_num_partitions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import (
    SKU_MONTH,
    append_entries,
    is_sale_row,
    assign_sales_account,
    normalize_sku_codes,
)
from tallyhouse.sources import layouts
from tallyhouse.sources.tables import (
    Extracts,
    read_extracts,
    read_feeds,
    read_sheet,
    union_by_name,
)
from tallyhouse.storage.scratch import materialize


class Books:
    """Dimensions, ledger and profit lines derived from extracts. Jobs access only the stages they need.

    ``products`` and ``accounts`` are built from the extracts unless existing dimensions are passed in.
    """

    def __init__(
        self,
        extracts: Extracts,
        formulas: Sequence[Formula] = lines.CONVENTIONAL_FORMULAS,
        products: DataFrame | None = None,
        accounts: DataFrame | None = None,
    ):
        self.extracts = extracts
        self.formulas = formulas
        self.products = (
            dimensions.build_product_dimension(extracts.products)
            if products is None
            else products
        )
        self.accounts = (
            dimensions.build_account_dimension(extracts.accounts)
            if accounts is None
            else accounts
        )

    @cached_property
    def codes(self) -> Mapping[StatementLine, str]:
        """The account code that represents each statement line."""
        return dimensions.get_account_codes_by_line(self.accounts)

    @cached_property
    def postings(self) -> DataFrame:
        """The rows of the five ledger feeds, with product codes normalized to SKUs."""
        return normalize_sku_codes(self.extracts.postings)

    @cached_property
    def sales(self) -> DataFrame:
        return self.postings.where(is_sale_row())

    @cached_property
    def booked_postings(self) -> DataFrame:
        """The postings, with sales assigned to the first gross sales account."""
        dimensions.validate_required_lines(self.codes, [lines.GROSS_SALES])
        return assign_sales_account(self.postings, self.codes[lines.GROSS_SALES])

    @cached_property
    def allocations(self) -> DataFrame:
        return allocation.allocate_spend(self.sales, self.extracts.spend, self.products)

    @cached_property
    def unallocated(self) -> DataFrame:
        return allocation.unallocated(self.sales, self.extracts.spend, self.products)

    @cached_property
    def ledger(self) -> DataFrame:
        """The union of all postings and allocations."""
        return append_entries(self.booked_postings, self.allocations)

    @cached_property
    def line_totals(self) -> DataFrame:
        """Totals per SKU and month, with a column for each of the seven posted lines."""
        return profit.aggregate_posted_lines(self.ledger, self.accounts)

    @cached_property
    def statements(self) -> DataFrame:
        """Totals per SKU and month, with a column for each posted and derived line."""
        return profit.with_derived_lines(self.line_totals, self.formulas)

    def statements_down_to(self, last_line: StatementLine) -> DataFrame:
        """Return :attr:`statements` through ``last_line``, for the SKU-months with entries on those lines.

        Spend is rarely booked above the A&P line, so allocation runs only for the few brands where it is.
        """
        included_lines = lines.get_lines_through(last_line)
        posted_lines = [line for line in lines.POSTED_LINES if line in included_lines]
        spend = star.join_statement_line(self.extracts.spend, self.accounts).where(
            col("line").isin(lines.get_labels(posted_lines))
        )
        ledger = self.booked_postings
        if not spend.isEmpty():
            products = lookup_join(
                self.products,
                spend.select("short_brand").distinct(),
                ["short_brand"],
                "left_semi",
            )
            ledger = append_entries(
                ledger,
                allocation.allocate_spend(self.sales, spend, materialize(products)),
            )
        formulas = [
            formula for formula in self.formulas if formula.line in included_lines
        ]
        return profit.with_derived_lines(
            profit.aggregate_posted_lines(ledger, self.accounts, posted_lines), formulas
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The ledger plus its derived lines. The ledger is materialized so that spend is allocated only once."""
        dimensions.validate_required_lines(
            self.codes, lines.get_required_lines(self.formulas)
        )
        return profit.append_derived_entries(
            materialize(self.ledger), self.accounts, self.formulas, self.codes
        )

    @cached_property
    def balances(self) -> DataFrame:
        """The mart aggregated to ``row_count`` and ``amount`` per account, SKU and month.

        Reports that only need totals start here, so individual postings are aggregated once and
        never joined to the product dimension. Balances are clustered by SKU, which allows partial
        aggregation before a shuffle and makes the shuffled data compress well.
        """
        posted_df = self.ledger.groupBy("gl_code_sap", *SKU_MONTH).agg(
            *count_and_total()
        )
        partitioned_df = posted_df.repartition(self._tasks, "sku_code")
        posted_df = materialize(
            partitioned_df.sortWithinPartitions(
                "sku_code", "year", "gl_code_sap", "month"
            )
        )
        derived_df = profit.build_derived_entries(
            profit.aggregate_posted_lines(posted_df, self.accounts),
            self.formulas,
            self.codes,
        )
        fact = union_by_name([posted_df, derived_df.withColumn("row_count", lit(1))])
        return star.join_dimensions(fact, self.products, self.accounts)

    def balances_by(self, *keys: str) -> DataFrame:
        """Repartition :attr:`balances` by ``keys``, keeping partition size stable as the input grows.

        Groupings that include ``keys`` need no further shuffle.
        """
        return self.balances.repartition(self._tasks, *keys)

    @cached_property
    def _tasks(self) -> int:
        postings = self.extracts.postings
        return max(
            estimate_num_partitions(postings),
            postings.sparkSession.sparkContext.defaultParallelism,
        )


def read_books(
    spark: SparkSession,
    data_dir: str,
    formulas: Sequence[Formula] = lines.CONVENTIONAL_FORMULAS,
) -> Books:
    """Create :class:`Books` from the typed tables in ``data_dir``."""
    return Books(read_extracts(spark, data_dir), formulas)


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five ledger feeds with normalized SKUs, for jobs that only need postings."""
    return normalize_sku_codes(read_feeds(spark, data_dir, *layouts.LEDGER_FEEDS))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales feed with normalized SKUs."""
    return normalize_sku_codes(read_feeds(spark, data_dir, layouts.SALES))


def read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the brand spend feed."""
    return read_feeds(spark, data_dir, layouts.BRAND_SPEND)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension, without validity timestamps."""
    return dimensions.build_product_dimension(
        read_sheet(spark, data_dir, layouts.PRODUCTS)
    )


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account dimension."""
    return dimensions.build_account_dimension(
        read_sheet(spark, data_dir, layouts.ACCOUNTS)
    )
