"""Incremental warehouse refresh that restates only the months affected by new rows.

One late sale changes every allocation for its brand and month, so results can't simply be appended.
Months are independent of each other, so it is enough to recompute the affected ones from staging.
Periods are partition values of :data:`tallyhouse.storage.schema.PERIOD_PARTITIONING`, of which there are at most 1,201.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.money import total
from tallyhouse.functions.periods import PERIOD_COLUMNS
from tallyhouse.functions.stamps import timestamp_literal
from tallyhouse.lines import CONVENTIONAL_FORMULAS, Formula, get_required_lines
from tallyhouse.operators.dimensions import LINE_LEVEL, validate_required_lines
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profit import append_derived_entries
from tallyhouse.plans import layers
from tallyhouse.plans.books import Books
from tallyhouse.sources.tables import read_extracts, union_by_name
from tallyhouse.storage import schema
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import (
    Warehouse,
    open_warehouse,
    count_rows_by_partition,
    skip_shuffle_if_large,
)

DEFAULT_CUTOFF = datetime(2023, 10, 1)

_RESTATED_TABLES = (schema.ODS_LEDGER, schema.FACT, schema.UNALLOCATED_SPEND)


def restate_periods(
    warehouse: Warehouse,
    periods: set[int],
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
    master: Books | None = None,
) -> None:
    """Recompute the ledger, fact and unallocated spend for ``periods`` from staging, leaving other partitions untouched.

    Products and accounts come from ``master`` if given, otherwise from the stored dimensions.
    """
    if not periods:
        return
    master = master or _read_stored_books(warehouse, formulas)
    validate_required_lines(master.codes, get_required_lines(formulas))
    books = Books(
        layers.read_staging(warehouse, periods),
        formulas,
        master.products,
        master.accounts,
    )
    books.codes = master.codes
    empty_periods = periods - warehouse.stored_parts(schema.STAGED_POSTINGS, periods)

    def overwrite_partitions(
        table: Table, df: DataFrame, empty_partitions: set[int]
    ) -> None:
        warehouse.replace_partitions({table: df})
        warehouse.drop_parts(table, empty_partitions)

    def restate_ledger_and_fact() -> None:
        overwrite_partitions(
            schema.ODS_LEDGER,
            skip_shuffle_if_large(
                schema.ODS_LEDGER, books.ledger, books.extracts.postings
            ),
            empty_periods,
        )
        ledger = warehouse.read(schema.ODS_LEDGER, periods)
        fact = append_derived_entries(ledger, books.accounts, formulas, books.codes)
        overwrite_partitions(
            schema.FACT, skip_shuffle_if_large(schema.FACT, fact, ledger), empty_periods
        )

    def restate_unallocated() -> None:
        unallocated = materialize(books.unallocated)
        overwrite_partitions(
            schema.UNALLOCATED_SPEND,
            unallocated,
            periods.difference(
                count_rows_by_partition(schema.UNALLOCATED_SPEND, unallocated)
            ),
        )

    run_concurrently(
        warehouse.spark,
        lambda task: task(),
        [restate_ledger_and_fact, restate_unallocated],
    )


def get_all_periods(warehouse: Warehouse) -> set[int]:
    """Return every period present in the staged feeds or the restated tables."""
    return set().union(
        *map(warehouse.stored_parts, (*schema.STAGED_FEED_TABLES, *_RESTATED_TABLES))
    )


def apply_master_data(
    warehouse: Warehouse,
    periods: set[int],
    load_time: datetime,
    formulas: Sequence[Formula],
) -> None:
    """Load the staged products and accounts, restating ``periods`` and any periods affected by the changes.

    The ODS dimensions are written last so that a retry after a failure detects the same changes. An incomplete
    chart of accounts is also stored before the error is raised; loading a corrected chart then restates all periods.
    """
    staged = layers.read_staging(warehouse)
    ods_tables = layers.build_ods_products(
        staged.products, load_time
    ) | layers.build_ods_accounts(staged.accounts)
    dimensions = [schema.ODS_PRODUCTS, schema.ODS_ACCOUNTS]
    products, accounts = run_concurrently(
        warehouse.spark, lambda table: materialize(ods_tables[table]), dimensions
    )
    books = Books(staged, formulas, products, accounts)
    if all(line in books.codes for line in get_required_lines(formulas)):
        restate_periods(
            warehouse,
            periods | _find_affected_periods(warehouse, books),
            formulas,
            books,
        )
        warehouse.replace(layers.build_star_dimensions(products, accounts))
    warehouse.replace(ods_tables | dict(zip(dimensions, (products, accounts))))
    validate_required_lines(books.codes, get_required_lines(formulas))


def merge_batch(
    warehouse: Warehouse,
    postings: DataFrame,
    spend: DataFrame,
    batch_id: int,
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
) -> set[int]:
    """Stage new deliveries under ``batch_id``, then restate and return the affected periods.

    The merge is idempotent for a given batch and ID, so a failed merge can safely be retried.
    """
    feeds = layers.build_staged_feeds(postings, spend, batch_id)
    is_current_batch = col("batch_id") == batch_id

    def stage_feed(table: Table) -> dict[int, int]:
        partition_counts = count_rows_by_partition(table, feeds[table])
        warehouse.append({table: skip_shuffle_if_large(table, feeds[table])})
        # Any extra rows are left over from an earlier attempt at this batch.
        if warehouse.read(table, partition_counts).where(
            is_current_batch
        ).count() != sum(partition_counts.values()):
            warehouse.rewrite(
                table,
                lambda existing: union_by_name(
                    [existing.where(~is_current_batch), feeds[table]]
                ),
                partition_counts,
            )
        return partition_counts

    affected_periods = set().union(
        *run_concurrently(warehouse.spark, stage_feed, feeds)
    )
    restate_periods(warehouse, affected_periods, formulas)
    return affected_periods


def merge_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the warehouse as of ``cut_off``, merge what arrived since, and report the change.

    The report compares the stored fact before and after, per period and account.
    """
    warehouse = open_warehouse(spark, warehouse)
    extracts = read_extracts(spark, data_dir)
    is_late = col("arrived_at") >= timestamp_literal(cut_off)

    layers.build(warehouse, extracts.where(~is_late))
    before = materialize(_aggregate_account_totals(warehouse, "before"))
    late = extracts.where(is_late)
    merge_batch(
        warehouse, late.postings, late.spend, batch_id=layers.FULL_LOAD_BATCH_ID + 1
    )

    by_account = union_by_name(
        [before, _aggregate_account_totals(warehouse, "after")]
    ).groupBy(*PERIOD_COLUMNS, "gl_code_sap")
    counts = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    amounts = [total(name).alias(name) for name in ("amount_before", "amount_after")]
    affected_periods = (
        union_by_name([late.postings, late.spend])
        .select(*PERIOD_COLUMNS, lit(True).alias("touched"))
        .distinct()
    )
    return lookup_join(
        by_account.agg(*counts, *amounts),
        affected_periods,
        PERIOD_COLUMNS,
        match_nulls=True,
    ).fillna({"touched": False})


def _read_stored_books(warehouse: Warehouse, formulas: Sequence[Formula]) -> Books:
    products = warehouse.read(schema.ODS_PRODUCTS)
    accounts = warehouse.read(schema.ODS_ACCOUNTS)
    return Books(layers.read_staging(warehouse), formulas, products, accounts)


def _find_affected_periods(warehouse: Warehouse, new: Books) -> set[int]:
    """Return the periods with sales of a SKU whose brand changed, or rows on an account whose statement line changed."""
    old = _read_stored_books(warehouse, new.formulas)
    if any(
        old.codes.get(line) != new.codes[line]
        for line in get_required_lines(new.formulas)
    ):
        return get_all_periods(warehouse)

    def count_affected_rows(
        df: DataFrame, key: str, attribute: str, *snapshots: DataFrame
    ) -> dict[int, int]:
        pairs = union_by_name(
            snapshot.select(key, attribute).dropna() for snapshot in snapshots
        )
        changed_keys = materialize(
            pairs.groupBy(key, attribute).count().where("count = 1").select(key)
        )
        return (
            {}
            if changed_keys.isEmpty()
            else count_rows_by_partition(
                schema.FACT, lookup_join(df, changed_keys, [key], "left_semi")
            )
        )

    comparisons = [
        (new.sales, "sku_code", "short_brand", old.products, new.products),
        (
            union_by_name([new.extracts.postings, new.extracts.spend]),
            "gl_code_sap",
            LINE_LEVEL,
            old.accounts,
            new.accounts,
        ),
    ]
    return set().union(
        *run_concurrently(
            warehouse.spark, lambda args: count_affected_rows(*args), comparisons
        )
    )


def _aggregate_account_totals(warehouse: Warehouse, suffix: str) -> DataFrame:
    by_account = warehouse.read(schema.FACT).groupBy(*PERIOD_COLUMNS, "gl_code_sap")
    return by_account.agg(
        count("*").alias(f"rows_{suffix}"), total().alias(f"amount_{suffix}")
    )
