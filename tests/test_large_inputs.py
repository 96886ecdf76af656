"""Test that inputs split across many tasks give the same results as small ones, without unnecessary shuffles or sorts."""

import re
from datetime import datetime

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import compact, get_partition_file_stats
from tests.support.compare import assert_same_rows, run_reference_query, to_row_multiset
from tests.support.plans import executed_plans, get_shuffle_keys, get_write_plans
from tests.support.tables import (
    make_cost_row,
    add_row_numbers,
    make_sales_row,
    write_tables,
)

LATE_ARRIVED_AT = datetime(2023, 10, 1)


@pytest.fixture(autouse=True)
def few_rows_per_task(configure):
    configure({"spark.tallyhouse.rowsPerTask": 1})


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write two years of data with two brands, an unknown product, invalid months, a duplicate delivery and a brand change."""
    initial_rows = [
        make_sales_row(10),
        make_sales_row(30, "2"),
        make_sales_row(5, year=2022),
        make_sales_row(7, month=2),
        make_sales_row(1, month=13),
        make_sales_row(2, None, month=7),
    ]
    late_rows = [(3, "1", 2023, None), (4, "3", 2023, 1), (6, "9", 2023, 4)]
    redelivered_rows = [
        make_sales_row(*row, delivery=day, arrived_at=LATE_ARRIVED_AT.replace(day=day))
        for day in (2, 3)
        for row in late_rows
    ]
    return write_tables(
        tmp_path / "data",
        product_master=add_row_numbers(
            [("1", "Alpha", "Core"), ("2", "Alpha", "Core"), ("3", "Beta", None)]
        ),
        product_revisions=[(1, LATE_ARRIVED_AT, "2", "Beta", "Core")],
        sales_feed=[*initial_rows, *redelivered_rows],
        duties_discounts_feed=[
            make_cost_row("4100", 1),
            make_cost_row("4200", 2),
            make_cost_row("4210", 3),
        ],
        brand_spend_feed=[
            make_cost_row("7000", 8, "Alpha"),
            make_cost_row("7010", 9, "Beta"),
        ],
    )


def verify_job_and_get_plans(
    spark, job: str, data_dir: str, definition: str | None = None
) -> list[str]:
    """Run a job, assert that its output matches its SQL definition, and return the executed plans."""
    with executed_plans(spark) as plans:
        actual = JOBS[job](spark, data_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_reference_query(definition or job, data_dir))
    return plans


def test_compaction_stages_files_without_shuffle(spark, warehouse):
    table = schema.Table(
        "staging",
        "numbers",
        {"id": "bigint"},
        split=schema.ComputedPartition("part", "int(id % 2)"),
    )
    warehouse.append({table: spark.range(0, 40, 1, 4)}, rebalance=False)
    with executed_plans(spark) as plans:
        compact(warehouse, table)
    assert not get_shuffle_keys(get_write_plans(plans, "drafts/staging_numbers"))
    assert to_row_multiset(get_partition_file_stats(warehouse, table), "files") == {
        (1,): 2
    }
    assert_same_rows(warehouse.read(table), spark.range(40))
