"""Build a globally sorted index of web archive captures using an external merge sort.

Each batch of captures is sorted locally into a *run*. Runs are range-partitioned on shared boundaries,
and one task per key range merges its slices of all runs using a loser tree.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    broadcast_value,
)
from tallyhouse.llm.tables import store
from tallyhouse.llm.urls import url_key
from tallyhouse.operators.joins import lookup_join

CAPTURES_PER_SHARD = 200_000

_SAMPLES_PER_SHARD = 32


def merge_sorted_runs(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Yield the indexes of ``keys`` in sorted order by k-way merging the sorted runs delimited by ``offsets``.

    Uses a loser tree, where each internal node stores the run that lost the comparison at that node.
    Advancing the winning run only replays its path to the root, at one comparison per level.
    """
    num_runs = len(offsets) - 1
    heads, ends = list(offsets[:-1]), offsets[1:]

    def precedes(run: int, other: int) -> bool:
        return (
            heads[other] == ends[other]
            or heads[run] < ends[run]
            and keys[heads[run]] < keys[heads[other]]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    for _ in range(len(keys)):
        yield heads[winner]
        heads[winner] += 1
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def index_captures(
    records: DataFrame, *, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index records from :func:`tallyhouse.llm.warc.read_archives` by URL key, capture time and record id.

    Adds ``url_key``; ``shard`` and ``position``, which together define the global sort order; and
    ``capture_number``, the 1-based row number within each URL key. A null URL or timestamp sorts as
    an empty string. Duplicate records are kept, each with its own position.

    Each shard holds up to roughly ``shard_captures`` records. Boundaries are estimated from 32 sampled
    keys per shard and may split a URL's captures, so even a heavily skewed URL is spread across tasks.
    """
    spark = records.sparkSession
    limit_arrow_batch_size(spark)
    key_parts = [
        coalesce(col(name).cast("string"), lit(""))
        for name in ("captured_at", "record_id", "archive")
    ]
    keyed_df = records.select(
        url_key("url").alias("url_key"),
        concat_ws("\0", *key_parts, "offset").alias("key"),
        struct("*").alias("record"),
    )
    keyed_df = store(keyed_df.withColumn("key", concat_ws("\0", "url_key", "key")))

    partition_runs = partial(
        _partition_sorted_runs,
        broadcast_value(spark, _sample_shard_boundaries(keyed_df, shard_captures)),
    )
    slices = keyed_df.mapInArrow(
        partition_runs,
        StructType().add("shard", "long").add("run", ArrayType(keyed_df.schema)),
    )
    merged_schema = StructType.fromDDL(
        "shard bigint, position bigint, capture_number bigint"
    ).add("row", keyed_df.schema)
    merged_df = slices.groupBy("shard").applyInArrow(_merge_shard, merged_schema)
    merged_df = store(
        merged_df.select(
            "shard", "position", "capture_number", "row.url_key", "row.record"
        )
    )

    preceding_shards = (
        Window.partitionBy("url_key")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_counts = (
        merged_df.groupBy("url_key", "shard")
        .count()
        .withColumn("count", F.sum("count").over(preceding_shards))
    )
    merged_df = lookup_join(
        merged_df, preceding_counts.where("count > 0"), ["url_key", "shard"]
    )
    record = col("record").withField(
        "capture_number", col("capture_number") + zeroifnull("count")
    )
    for name in ("url_key", "shard", "position"):
        record = record.withField(name, col(name))
    return merged_df.select(record.alias("record")).select("record.*")


def _sample_shard_boundaries(keyed_df: DataFrame, shard_captures: int) -> list[str]:
    num_rows = keyed_df.count()
    num_shards = max(
        math.ceil(num_rows / shard_captures),
        int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sample_df = keyed_df.where(
        xxhash64("key") % max(num_rows // (num_shards * _SAMPLES_PER_SHARD), 1) == 0
    )
    keys = sorted(sample_df.select("key").distinct().toArrow()["key"].to_pylist())
    return keys[:: max(len(keys) // num_shards, 1)][1:]


def _partition_sorted_runs(
    boundaries: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run = batch.sort_by("key")
        shard_ids = [
            bisect_right(boundaries.value, key) for key in run["key"].to_pylist()
        ]
        shards, sizes = np.unique(shard_ids, return_counts=True)
        slices = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), run.to_struct_array()
        )
        yield pa.record_batch({"shard": shards, "run": slices})


def _merge_shard(slices: pa.Table) -> pa.Table:
    runs = slices["run"].combine_chunks()
    rows = runs.flatten()
    offsets = sizes_to_offsets(runs.value_lengths().to_numpy()).tolist()
    rows = rows.take(list(merge_sorted_runs(rows.field("key").to_pylist(), offsets)))
    url_key_ids = rows.field("url_key").dictionary_encode().indices.to_numpy()
    positions = np.arange(len(rows))
    capture_numbers = positions - url_key_ids.searchsorted(url_key_ids) + 1
    shard = pa.repeat(slices["shard"][0], len(rows))
    return pa.table(
        {
            "shard": shard,
            "position": positions,
            "capture_number": capture_numbers,
            "row": rows,
        }
    )
