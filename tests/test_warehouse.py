"""Tests for warehouse writes, reloads, merges and failure recovery."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.operators.dimensions import build_calendar_dimension
from tallyhouse.plans import layers
from tallyhouse.plans.maintenance import compact_staging
from tallyhouse.plans.master_data import (
    REVISED_PRODUCTS,
    merge_revisions,
    upsert_products,
)
from tallyhouse.plans.recovery import SimulatedBuildFailure
from tallyhouse.plans.restatement import merge_late_deliveries
from tallyhouse.plans.validation import validate_load
from tallyhouse.sources.tables import REVISIONS_TABLE, read_extracts, read_table
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import compact, get_partition_file_stats
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.scratch import materialize, get_checkpoint_dir
from tallyhouse.storage.warehouse import Warehouse
from tests.support.compare import to_row_multiset
from tests.support.tables import (
    make_cost_row,
    add_row_numbers,
    make_sales_row,
    write_tables,
)

PRODUCTS = add_row_numbers([("SKU_1", "Alpha", "Core"), ("SKU_2", "Alpha", "Core")])
LATE_ARRIVED_AT = datetime(2023, 10, 1)


def list_parquet_files(warehouse: Warehouse, pattern: str = "**") -> set[Path]:
    return set(
        Path(warehouse.location.removeprefix("file:")).glob(f"{pattern}/*.parquet")
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write source tables where January's sales arrive on time, one February sale is late, and March's only sale is late."""
    late_rows = [
        make_sales_row(*row, arrived_at=LATE_ARRIVED_AT)
        for row in [(30, "2", 2023, 2), (5, "1", 2023, 3), (1, "1", None, 1)]
    ]
    return write_tables(
        tmp_path / "data",
        product_master=PRODUCTS,
        sales_feed=[
            make_sales_row(10, month=1),
            make_sales_row(10, month=2),
            *late_rows,
        ],
        brand_spend_feed=[
            make_cost_row("7000", 8, "Alpha", month=month) for month in (1, 2, 3)
        ],
    )


def test_key_violation_aborts_all_writes_in_load(spark, warehouse):
    calendar_df = build_calendar_dimension(spark)
    progress_df = spark.sql("SELECT 'a' AS run_id, 1 AS stored_layers")
    with pytest.raises(ConstraintError):
        warehouse.replace(
            {
                layers.BUILD_PROGRESS: progress_df,
                schema.DIM_CALENDAR: calendar_df.union(calendar_df),
            }
        )
    assert not list_parquet_files(warehouse)


def test_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.create(schema.FACT)
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.prefix).create(
            schema.FACT
        )


def test_compaction_recovers_from_failure_and_is_idempotent(
    spark, data_dir, warehouse, reopened, monkeypatch
):
    extracts = read_extracts(spark, data_dir)
    table = schema.STAGED_POSTINGS
    for batch_id in range(3):
        warehouse.append(
            layers.build_staged_feeds(
                extracts.postings, extracts.spend.limit(3 * (not batch_id)), batch_id
            )
        )
    original_rows = to_row_multiset(warehouse.read(table))
    spend_files = list_parquet_files(warehouse, "*/stg_ap_brand/*")
    original_write = Warehouse._write

    def drop_partition_and_fail(self, target_table, *args, **options):
        if target_table is table:
            self.drop_parts(table, [202302])
            raise SimulatedBuildFailure
        original_write(self, target_table, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(SimulatedBuildFailure):
        patch.setattr(Warehouse, "_write", drop_partition_and_fail)
        compact(warehouse, table)
    report_df = compact_staging(spark, reopened()).where("table_name = 'stg_data'")
    expected = [
        (2023, 1, 3, 30, 1, 1),
        (2023, 2, 6, 120, 2, 1),
        (2023, 3, 3, 15, 1, 1),
        (None, None, 3, 3, 1, 1),
    ]
    assert to_row_multiset(
        report_df.drop("table_name", "files_before", "bytes_after")
    ) == Counter(expected)

    compacted_files = list_parquet_files(warehouse)
    compact(reopened(), table)
    assert (
        list_parquet_files(warehouse) == compacted_files
        and spend_files < compacted_files
        and len(compacted_files) == 7
    )
    assert to_row_multiset(reopened().read(table)) == original_rows


def test_compaction_uses_target_file_size(spark, warehouse):
    table = schema.Table(
        "staging",
        "noise",
        {"value": "bigint"},
        split=schema.ComputedPartition("part", "1"),
    )
    warehouse.append(
        {table: spark.range(0, 50_000, 1, 40).select(xxhash64("id").alias("value"))},
        rebalance=False,
    )
    compact(warehouse, table, target_bytes=90_000)
    assert to_row_multiset(get_partition_file_stats(warehouse, table), "files") == {
        (4,): 1
    }
    assert (
        warehouse.read(table).distinct().count()
        == warehouse.read(table).count()
        == 50_000
    )


def test_merge_revisions_is_idempotent(spark, awkward_dir, warehouse):
    upsert_products(spark, awkward_dir, warehouse)
    merged_rows = to_row_multiset(warehouse.read(REVISED_PRODUCTS))
    merge_revisions(
        warehouse,
        read_table(spark, awkward_dir, REVISIONS_TABLE).where("revision_id < 50"),
        batch_id=1,
    )
    assert to_row_multiset(warehouse.read(REVISED_PRODUCTS)) == merged_rows
    assert not warehouse.read(schema.REJECTED_REVISIONS).isEmpty()


def test_keyed_table_replaces_rows_by_key_across_snapshots(spark, warehouse, reopened):
    table = KeyedTable(
        "ods", "keyed", {"key": "int", "value": "int"}, keys=["key"], snapshot_every=2
    )
    updates = [
        (
            "(1, 10), (1, 11), (2, 20), (NULL, 0)",
            "(9)",
            [(1, 10), (1, 11), (2, 20), (None, 0)],
        ),
        ("(1, 12)", "(1)", [(1, 12), (2, 20), (None, 0)]),
        ("(NULL, 1), (3, 30)", "(2)", [(1, 12), (3, 30), (None, 1)]),
        ("(2, 21)", "(3)", [(1, 12), (2, 21), (None, 1)]),
    ]
    for update_no, (upserts, deleted_keys, expected) in enumerate(updates):
        upserts = spark.sql(f"VALUES {upserts} AS t(key, value)")
        deleted_keys = spark.sql(f"VALUES {deleted_keys} AS t(key)")
        for _ in range(2):
            table.update(warehouse, update_no, upserts, deleted_keys)
        assert to_row_multiset(table.read(reopened())) == Counter(expected)
    assert {path.parent.name for path in list_parquet_files(warehouse)} == {
        "update_no=2",
        "update_no=3",
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
