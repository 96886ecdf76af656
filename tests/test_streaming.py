"""Streaming jobs match the batch result regardless of arrival order, restarts and replays."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import JOBS
from tallyhouse.plans import restatement
from tallyhouse.sources.layouts import ACCOUNTS, COGS, FEEDS, PRODUCTS, SALES
from tallyhouse.sources.tables import WORKBOOKS_TABLE, read_table
from tallyhouse.storage import compaction, schema
from tallyhouse.storage.files import exists
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.alerts import SALES_OCCURRENCES
from tallyhouse.streaming.runner import (
    BACKLOG_BATCHES_KEY,
    REFRESH_SECONDS_KEY,
    StreamJob,
)
from tallyhouse.streaming.saves import refresh_from_workbooks
from tests.support.compare import to_row_multiset
from tests.support.example import make_inbox_row
from tests.support.tables import (
    CHART_OF_ACCOUNTS,
    append_table_files,
    make_sales_row,
    write_tables,
)
from tests.support.xlsx import build_layout_workbook

STREAMING_JOBS = [
    "incremental_refresh",
    "stream_arrival_monitor",
    "stream_close_readiness",
    "stream_duplicate_alerts",
    "stream_line_totals",
    "stream_product_history",
    "stream_spend_wait",
]


@pytest.fixture
def run_and_fail(monkeypatch):
    """Run a job and fail it after its next batch is written but before the commit, so the batch is replayed on restart."""
    original_run = StreamJob.run

    def failing_run(self, stream, handle_batch, **options):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise ConnectionError("lost before the commit")

        original_run(self, stream, handle_then_fail, **options)

    def run_job(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before the commit"
        ):
            patch.setattr(StreamJob, "run", failing_run)
            job(*args)

    return run_job


def test_late_duplicate_updates_earlier_alert(spark, tmp_path):
    def make_occurrence(delivery_id: int, day: int) -> tuple:
        return make_sales_row(
            5, delivery=delivery_id, arrived_at=datetime(2023, 2, day)
        )

    write_tables(
        tmp_path,
        sales_feed=[
            make_occurrence(1, 1),
            make_occurrence(2, 8),
            make_occurrence(3, 20),
        ],
    )
    data_dir = append_table_files(
        tmp_path,
        sales_feed=[
            make_occurrence(2, 7),
            make_occurrence(5, 6),
            make_occurrence(4, 6),
            make_occurrence(6, 13),
        ],
    )
    alerts_df = JOBS["stream_duplicate_alerts"](spark, data_dir)
    expected = Counter([(4, 1), (5, 1), (2, 4), (2, 4), (6, 2), (3, 6)])
    assert to_row_multiset(alerts_df, "delivery_id", "earlier_delivery_id") == expected


def test_overwritten_workbook_replaces_its_rows(spark, tmp_path, warehouse, configure):
    configure({BACKLOG_BATCHES_KEY: 1})
    unit_dir = tmp_path / "units" / "north"
    unit_dir.mkdir(parents=True)
    (unit_dir / ACCOUNTS.source).write_bytes(
        build_layout_workbook(ACCOUNTS, CHART_OF_ACCOUNTS)
    )
    # Both modification times map to the ambiguous 01:30 when daylight saving time ends in the session time zone.
    for modified_at, amount in [
        (1_699_162_200, 5),
        (1_699_165_800, 7),
        (1_699_165_800, 7),
    ]:
        (unit_dir / SALES.source).write_bytes(
            build_layout_workbook(SALES, [(amount, 2023, 1, "1")])
        )
        os.utime(unit_dir / SALES.source, (modified_at, modified_at))
        assert to_row_multiset(
            refresh_from_workbooks(spark, str(tmp_path / "units"), warehouse), "amount"
        ) == {(amount,): 1}
    versions_df = read_table(
        spark, f"{warehouse.location}/inbox", WORKBOOKS_TABLE
    ).where("file_name = 'Sales.xlsx'")
    assert to_row_multiset(versions_df, "modified_at") == Counter(
        (datetime(2023, 11, 5, hour, 30),) for hour in (5, 6)
    )

    (unit_dir / SALES.source).write_bytes(b"")
    assert refresh_from_workbooks(spark, str(tmp_path / "units"), warehouse).isEmpty()


def test_staging_partition_and_file_counts_stay_low_after_many_batches(
    spark, tmp_path, warehouse, configure, monkeypatch
):
    num_batches = 2 * compaction.COMPACTION_INTERVAL_BATCHES + 1
    configure({BACKLOG_BATCHES_KEY: num_batches})
    monkeypatch.setattr(restatement, "restate_periods", lambda *_: None)
    data_dir = write_tables(tmp_path)
    for batch_no in range(1, num_batches):
        append_table_files(
            tmp_path,
            sales_feed=[
                make_sales_row(batch_no),
                make_sales_row(batch_no, year=batch_no),
            ],
        )
    JOBS["incremental_refresh"](spark, data_dir, warehouse)
    staged_df = warehouse.read(schema.STAGED_POSTINGS)
    assert to_row_multiset(staged_df, "amount", "year") == Counter(
        (n, year) for n in range(1, num_batches) for year in (n, 2023)
    )
    assert warehouse.stored_parts(schema.STAGED_POSTINGS) == {
        202301,
        schema.INVALID_PERIOD_PARTITION,
    }
    assert len(staged_df.inputFiles()) == 4


def test_very_late_duplicate_reads_only_nearby_weeks(
    spark, tmp_path, warehouse, configure, monkeypatch
):
    configure({BACKLOG_BATCHES_KEY: 1})
    arrival_dates = [datetime(2023, 1, 5) + timedelta(weeks=week) for week in range(20)]
    data_dir = write_tables(
        tmp_path,
        sales_feed=[
            make_sales_row(n, delivery=n, arrived_at=day)
            for n, day in enumerate(arrival_dates)
        ],
    )
    JOBS["stream_duplicate_alerts"](spark, data_dir, warehouse)
    append_table_files(
        tmp_path,
        sales_feed=[
            make_sales_row(
                n, delivery=99, arrived_at=arrival_dates[n] - timedelta(days=7)
            )
            for n in (2, 19)
        ],
    )
    original_read, rows_read = Warehouse.read, []

    def counting_read(self, relation, *partitions):
        if relation is SALES_OCCURRENCES:
            rows_read.append(original_read(self, relation, *partitions).count())
        return original_read(self, relation, *partitions)

    monkeypatch.setattr(Warehouse, "read", counting_read)
    alerts_df = JOBS["stream_duplicate_alerts"](spark, data_dir, warehouse)
    assert to_row_multiset(alerts_df, "delivery_id", "earlier_delivery_id") == Counter(
        [(2, 99), (19, 99)]
    )
    assert rows_read == [8]


def test_follow_mode_ingests_files_arriving_during_refresh(
    spark, tmp_path, warehouse, configure
):
    configure({REFRESH_SECONDS_KEY: 1})
    data_dir = write_tables(tmp_path / "data", sales_feed=[make_sales_row(1)])
    (new_file,) = Path(
        append_table_files(tmp_path / "later", sales_feed=[make_sales_row(2, month=2)])
    ).glob("*/*.parquet")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["incremental_refresh"], spark, data_dir, warehouse, follow=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            new_file.rename(tmp_path / "data" / new_file.parent.name / "later.parquet")
            while (
                not future.done()
                and sum(progress.numInputRows > 0 for progress in query.recentProgress)
                < 2
            ):
                time.sleep(0.1)
        finally:
            query.stop()
        assert to_row_multiset(future.result(), "month", "amount") == Counter(
            [(1, 1), (2, 2)]
        )


def test_follow_mode_rescans_directory_after_each_poll_interval(
    spark, tmp_path, warehouse, configure, monkeypatch
):
    configure({BACKLOG_BATCHES_KEY: 1})
    (unit_dir := tmp_path / "unit").mkdir()
    (unit_dir / ACCOUNTS.source).write_bytes(
        build_layout_workbook(ACCOUNTS, CHART_OF_ACCOUNTS)
    )

    def write_workbook_or_interrupt(seconds: int) -> None:
        if (unit_dir / SALES.source).exists():
            raise InterruptedError(seconds)
        (unit_dir / SALES.source).write_bytes(
            build_layout_workbook(SALES, [(5, 2023, 1, "1")])
        )

    monkeypatch.setattr("tallyhouse.streaming.saves.sleep", write_workbook_or_interrupt)
    with pytest.raises(InterruptedError, match="60"):
        refresh_from_workbooks(spark, str(unit_dir), warehouse, follow=True)
    assert to_row_multiset(warehouse.read(schema.MART), "amount") == {(5,): 1}


def test_micro_batch_enables_aqe_and_cleans_up_scratch_files(
    spark, small_dir, warehouse
):
    aqe_settings, scratch_files = [], []

    def handle_batch(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        scratch_files.extend(
            *run_concurrently(
                spark, lambda df: materialize(df).inputFiles(), [batch_df]
            )
        )

    job = StreamJob(spark, "probe", small_dir, warehouse, follow=False)
    job.run(job.table(SALES.table), handle_batch)
    assert set(aqe_settings) == {"true"}
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
