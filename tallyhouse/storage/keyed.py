"""Tables that support upserts by key, at a cost proportional to the change rather than the table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import union_by_name
from tallyhouse.storage.schema import Table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse


class KeyedTable:
    """A merge-on-read table with one partition per update, where each key resolves to its latest update's rows.

    Updates are numbered consecutively from 0, and update 0 resets the table. Retrying the latest update
    after a failure is idempotent. A full snapshot is written every ``snapshot_every`` updates, and reads
    start from it. The next update confirms that the snapshot is final and deletes all older updates.
    """

    def __init__(
        self,
        layer: str,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = 60,
    ):
        partition_fields = {"snapshot_no": "bigint", "update_no": "bigint"}
        self.table = Table(
            layer,
            name,
            {**columns, "removed": "boolean", **partition_fields},
            tuple(partition_fields),
        )
        self.columns = list(columns)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def read(
        self,
        warehouse: Warehouse,
        as_of: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of update ``as_of`` (default: latest), optionally filtered to the keys in ``only``."""
        if as_of is None:
            as_of = warehouse.read(self.table).agg(F.max("update_no")).first()[0] or 0
        snapshot_update_no = as_of - as_of % self.snapshot_every
        updates_df = warehouse.read(self.table).where(
            col("update_no").between(snapshot_update_no, as_of)
        )
        if only is not None:
            updates_df = lookup_join(
                updates_df,
                only.select(*self.keys),
                self.keys,
                "left_semi",
                match_nulls=True,
            )
        if snapshot_update_no < as_of:
            latest_df = updates_df.groupBy(*self.keys).agg(
                F.max("update_no").alias("update_no")
            )
            updates_df = lookup_join(
                updates_df, latest_df, latest_df.columns, "left_semi", match_nulls=True
            )
        return updates_df.where(~col("removed")).select(*self.columns)

    def update(
        self,
        warehouse: Warehouse,
        update_no: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. Keys that appear only in ``cleared`` are deleted."""
        changes_df = df.select(*self.columns).withColumn("removed", lit(False))
        if cleared is not None:
            changes_df = union_by_name(
                [
                    changes_df,
                    cleared.select(*self.keys).withColumn("removed", lit(True)),
                ]
            )
        if update_no > 0 and update_no % self.snapshot_every == 0:
            changes_df = materialize(changes_df)
            previous_df = self.read(warehouse, update_no - 1).withColumn(
                "removed", lit(False)
            )
            unchanged_df = lookup_join(
                previous_df,
                changes_df.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
                match_nulls=True,
            )
            changes_df = materialize(union_by_name([unchanged_df, changes_df]))
        write = warehouse.replace_partitions if update_no > 0 else warehouse.replace
        partition_values = {
            "snapshot_no": lit(update_no // self.snapshot_every),
            "update_no": lit(update_no),
        }
        write({self.table: changes_df.withColumns(partition_values)})
        finalized_snapshot_no, updates_since_snapshot = divmod(
            update_no - 1, self.snapshot_every
        )
        if not updates_since_snapshot:
            warehouse.drop_parts(self.table, [finalized_snapshot_no - 1])

    def combined(
        self,
        warehouse: Warehouse,
        update_no: int,
        df: DataFrame,
        aggregations: Sequence[Column],
    ) -> DataFrame:
        """Compute ``aggregations`` for the keys in ``df`` over both the incoming and the stored rows.

        Stored rows are read as of the update before ``update_no``, so a retry does not double-count.
        """
        incoming_df = materialize(df.groupBy(*self.keys).agg(*aggregations))
        stored_df = self.read(warehouse, as_of=update_no - 1, only=incoming_df)
        return materialize(
            union_by_name([stored_df, incoming_df])
            .groupBy(*self.keys)
            .agg(*aggregations)
        )
