"""Incremental maintenance of the product history (SCD Type 2) from a stream of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.operators.dimensions import format_validity_timestamps
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.revisions import build_initial_versions, build_product_history
from tallyhouse.plans.books import read_products
from tallyhouse.plans.master_data import PRODUCT_HISTORY, quarantine_revisions
from tallyhouse.sources.tables import REVISIONS_TABLE
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import compact_periodically
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.schema import ComputedPartition, Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, count_rows_by_partition
from tallyhouse.streaming.runner import StreamJob

REVISION_LOG = Table(
    "staging",
    "product_revisions",
    {**schema.REVISION_FIELDS, "sku": "int"},
    split=ComputedPartition("sku_group", "pmod(hash(sku), 32)"),
)
LIVE_HISTORY = KeyedTable(
    "dds", "dim_prods_history_live", PRODUCT_HISTORY.columns, keys=["sku_code"]
)


def stream_product_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain product validity intervals from a stream of revisions that may be late or duplicated.

    A late revision can split, merge or renumber versions, so each affected SKU is recomputed from all its
    revisions. The log is hash-partitioned by SKU; only affected partitions are read and only affected SKUs written.
    """
    job = StreamJob(spark, "product_history", data_dir, warehouse, follow)
    products = materialize(read_products(spark, data_dir))
    if not job.warehouse.stored_parts(LIVE_HISTORY.table):
        LIVE_HISTORY.update(job.warehouse, 0, build_initial_versions(products))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_revisions(job.warehouse, batch_df, batch_id)
        new_revisions = batch_df.withColumn("sku", extract_sku_number()).where(
            isnotnull("sku")
        )
        # A replayed batch is appended twice, but duplicate revisions do not affect the result.
        job.warehouse.append({REVISION_LOG: new_revisions})

        revision_log = job.warehouse.read(
            REVISION_LOG, count_rows_by_partition(REVISION_LOG, new_revisions)
        )
        affected_skus = new_revisions.select("sku").distinct()
        versions = build_product_history(
            products.join(affected_skus.toDF("sku_code"), "sku_code", "left_semi"),
            lookup_join(revision_log, affected_skus, ["sku"], "left_semi"),
        )
        LIVE_HISTORY.update(job.warehouse, batch_id + 1, versions)
        compact_periodically(job.warehouse, batch_id, REVISION_LOG)

    job.run(job.table(REVISIONS_TABLE), process_batch)
    return format_validity_timestamps(LIVE_HISTORY.read(job.warehouse))
