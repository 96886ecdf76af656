"""Alerts for sales postings that are duplicated across deliveries.

Rows can arrive arbitrarily late, so no occurrence of a posting can ever be evicted. Occurrences are
therefore stored in a table partitioned by arrival week rather than in streaming state. Each batch
reads only its own weeks and the adjacent ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.groups import (
    GroupWindow,
    apply_per_group,
    estimate_num_partitions,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import SKU_MONTH, normalize_sku_codes
from tallyhouse.sources.layouts import SALES
from tallyhouse.storage import schema
from tallyhouse.storage.compaction import compact_periodically
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.schema import ComputedPartition, Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, count_rows_by_partition
from tallyhouse.streaming.runner import StreamJob

DUPLICATE_WINDOW = timedelta(days=7)

_POSTING_KEY = [*SKU_MONTH, "amount"]
_OCCURRENCE_FIELDS = {
    **dict.fromkeys(SKU_MONTH, "int"),
    "amount": AMOUNT_TYPE,
    **schema.DELIVERY_FIELDS,
}
_WEEK_PARTITIONING = ComputedPartition(
    "arrival_week", f"int(floor(unix_date(date(arrived_at)) / {DUPLICATE_WINDOW.days}))"
)

SALES_OCCURRENCES = Table(
    "monitoring",
    "sales_sightings",
    {**_OCCURRENCE_FIELDS, **schema.BATCH_FIELDS},
    split=_WEEK_PARTITIONING,
)
ALERTS = KeyedTable(
    "monitoring",
    "duplicate_alerts",
    {**_OCCURRENCE_FIELDS, "earlier_delivery_id": "bigint"},
    keys=list(_OCCURRENCE_FIELDS),
)


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Record an alert when a sales posting reappears in a different delivery within a week."""
    job = StreamJob(spark, "duplicate_alerts", data_dir, warehouse, follow)
    sales = normalize_sku_codes(job.table(SALES.table)).where(
        all_not_null(*_POSTING_KEY)
    )
    job.run(
        sales,
        lambda batch_df, batch_id: merge_occurrences(job.warehouse, batch_df, batch_id),
    )
    return ALERTS.read(job.warehouse)


def merge_occurrences(warehouse: Warehouse, sales: DataFrame, batch_id: int) -> None:
    """Append a batch and upsert alerts for its occurrences and for any later ones that it may precede.

    A replayed batch is appended twice, which is harmless because occurrences are deduplicated.
    """
    batch_weeks = count_rows_by_partition(SALES_OCCURRENCES, sales)
    warehouse.append({SALES_OCCURRENCES: sales.withColumn("batch_id", lit(batch_id))})
    occurrences = warehouse.read(
        SALES_OCCURRENCES,
        {week + offset for week in batch_weeks for offset in (-1, 0, 1)},
    )
    is_new = col("batch_id") == batch_id
    has_multiple_deliveries = F.min("delivery_id") < F.max("delivery_id")
    # Repartition first: nearly all postings are unique, so map-side aggregation would hold whole files in memory.
    by_posting = occurrences.repartition(
        estimate_num_partitions(occurrences), *_POSTING_KEY
    ).groupBy(*_POSTING_KEY)
    postings = by_posting.agg(
        (has_multiple_deliveries & bool_or(is_new)).alias("is_candidate")
    )
    # There are few candidates, so a hash join is cheaper than a sort-merge join.
    candidates = lookup_join(
        occurrences,
        postings.where("is_candidate").hint("shuffle_hash"),
        _POSTING_KEY,
        "left_semi",
    )
    # A week can be evaluated only if the preceding week was also read.
    in_evaluated_weeks = expr(_WEEK_PARTITIONING.expression).isin(
        [week + offset for week in batch_weeks for offset in (0, 1)]
    )
    ALERTS.update(
        warehouse,
        batch_id,
        find_suspected_duplicates(candidates).where(in_evaluated_weeks),
    )
    compact_periodically(warehouse, batch_id, SALES_OCCURRENCES)


def find_suspected_duplicates(sales: DataFrame) -> DataFrame:
    """Return occurrences whose posting appeared in a different delivery within the preceding week."""
    return apply_per_group(
        materialize(sales.select(*_OCCURRENCE_FIELDS).distinct()),
        _POSTING_KEY,
        _find_earlier_deliveries,
    )


def _find_earlier_deliveries(sightings: DataFrame, postings: GroupWindow) -> DataFrame:
    """Match each occurrence to an earlier delivery in one sorted pass per posting, avoiding a self-join.

    The match is the latest occurrence with an earlier timestamp or, if that is from the same delivery,
    the latest one before it from any other. For equal timestamps the lowest id sorts last and wins the tie.
    """
    order_by = ["arrived_at", desc("delivery_id")]
    current = struct(
        "arrived_at", bitwise_not("delivery_id").alias("tie_break"), "delivery_id"
    )
    previous = col("previous")
    delivery_id = col("delivery_id")

    df = postings.previous(sightings, order_by, previous=current)
    df = postings.running_max(
        df, order_by, other=when(previous["delivery_id"] != delivery_id, previous)
    )
    df = postings.previous(df, order_by, other_than_previous=col("other"))
    is_new_timestamp = previous["arrived_at"] < col("arrived_at")
    df = postings.running_max(
        df,
        order_by,
        before=when(is_new_timestamp, struct(previous, "other_than_previous")),
    )

    nearest = col("before.previous")
    earlier = when(nearest["delivery_id"] != delivery_id, nearest).otherwise(
        col("before.other_than_previous")
    )
    duplicates = df.where(earlier["arrived_at"] >= col("arrived_at") - DUPLICATE_WINDOW)
    return duplicates.select(
        *_OCCURRENCE_FIELDS, earlier["delivery_id"].alias("earlier_delivery_id")
    )
