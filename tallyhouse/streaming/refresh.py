"""Incremental refresh of the fact table from streams of postings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.stamps import DEFAULT_LOAD_TIME
from tallyhouse.lines import CONVENTIONAL_FORMULAS, Formula
from tallyhouse.plans import layers
from tallyhouse.plans.restatement import merge_batch
from tallyhouse.sources.layouts import ACCOUNTS, BRAND_SPEND, FEEDS, PRODUCTS
from tallyhouse.sources.tables import Extracts, read_sheet
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import compact_periodically
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
    load_time: datetime = DEFAULT_LOAD_TIME,
    formulas: Sequence[Formula] = CONVENTIONAL_FORMULAS,
) -> DataFrame:
    """Stage each batch of postings, restate the affected months, and return the fact table.

    Late data is never dropped: after every batch the fact table matches a full load of all rows seen so far.
    The first batch rebuilds the warehouse, and later batches reuse the products and accounts it loaded.
    """
    job = StreamJob(spark, "incremental_refresh", data_dir, warehouse, follow)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_spend = col("source") == BRAND_SPEND.source
        postings = batch_df.where(~is_spend)
        spend = batch_df.where(is_spend)
        if batch_id == layers.FULL_LOAD_BATCH_ID:
            products, accounts = (
                read_sheet(spark, data_dir, sheet) for sheet in (PRODUCTS, ACCOUNTS)
            )
            layers.build(
                job.warehouse,
                Extracts(postings, spend, products, accounts),
                load_time,
                formulas,
            )
        else:
            merge_batch(job.warehouse, postings, spend, batch_id, formulas)
            job.warehouse.publish(schema.MART)
            compact_periodically(job.warehouse, batch_id, *schema.STAGED_FEED_TABLES)

    job.run(job.feeds(*FEEDS), process_batch)
    return job.warehouse.read(schema.FACT)
