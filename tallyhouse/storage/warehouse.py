"""Warehouse storage: one catalog database per layer, with Parquet tables under a single root location."""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.operators.constraints import validate_primary_key
from tallyhouse.storage import files
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.schema import Table, View
from tallyhouse.storage.scratch import new_scoped_temp_path
from tallyhouse.storage.writers import unsorted_writes, should_repartition

_APPEND_SQL = "INSERT INTO {}"
_OVERWRITE_TABLE_SQL = "INSERT OVERWRITE {} WITH (partitionOverwriteMode = 'static')"
_OVERWRITE_PARTITIONS_SQL = (
    "INSERT OVERWRITE {} WITH (partitionOverwriteMode = 'dynamic')"
)

# Values of a table's first partition column; None selects the whole table.
PartitionValues = Collection[int] | None


class Warehouse:
    """Reads and writes the tables at ``location``, creating missing databases and tables on demand.

    Every write except :meth:`append` overwrites a table or whole partitions, so retries never duplicate rows.
    Only one writer at a time is supported. ``prefix`` is prepended to the database names so that
    several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.prefix = prefix
        self._created: set[str] = set()

    def name(self, relation: Table | View) -> str:
        """Return the qualified catalog name, for use in SQL."""
        return f"`{self.prefix}{relation.layer}`.`{relation.name}`"

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Register the tables in the catalog if needed, picking up any files written by earlier runs."""
        for table in tables:
            if str(table) not in self._created:
                self._create_layer(table.layer)
                self._create_table(table)
                self._created.add(str(table))

    def read(
        self, relation: Table | View, partitions: PartitionValues = None
    ) -> DataFrame:
        """Read a table or view, with columns in schema order. A table that was never written is empty."""
        if isinstance(relation, View):
            return self.spark.table(self.name(relation))
        self.create(relation)
        df = self.spark.table(self.name(relation))
        if partitions is not None:
            df = df.where(col(relation.partition_columns[0]).isin(sorted(partitions)))
        return df.selectExpr(*relation.columns)

    def stored_parts(
        self, table: Table, candidates: PartitionValues = None
    ) -> set[int]:
        """Return the table's existing partition values. Pass ``candidates`` to check only those and avoid a full listing."""
        self.create(table)
        if candidates is not None:
            path_prefix = f"{self.path(table)}/{table.partition_columns[0]}="
            return {
                value
                for value in candidates
                if files.exists(self.spark, f"{path_prefix}{value}")
            }
        specs = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {int(spec.partition.split("/")[0].partition("=")[2]) for spec in specs}

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables. Nothing is written if any DataFrame violates its table's primary key."""
        keyed_tables = [table for table in dfs_by_table if table.key]
        run_concurrently(
            self.spark,
            lambda table: validate_primary_key(dfs_by_table[table], table.key),
            keyed_tables,
        )
        self._write_all(dfs_by_table, _OVERWRITE_TABLE_SQL)

    def replace_partitions(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite only the partitions present in each DataFrame (dynamic partition overwrite)."""
        self._write_all(dfs_by_table, _OVERWRITE_PARTITIONS_SQL)

    def append(
        self, dfs_by_table: Mapping[Table, DataFrame], *, rebalance: bool = True
    ) -> None:
        """Append rows as new files. Without ``rebalance``, each DataFrame partition writes its own files."""
        self._write_all(dfs_by_table, _APPEND_SQL, rebalance)

    def drop_parts(self, table: Table, partitions: Collection[int]) -> None:
        """Delete the given partitions, which :meth:`replace_partitions` cannot do."""
        first_column, *other_columns = table.partition_columns
        null_values = ", ".join(
            "NULL" for name in table.columns if name != first_column
        )
        # Writes to the same table share its temporary output directory, so they must run sequentially.
        for value in self.stored_parts(table, partitions):
            partition_spec = f"PARTITION ({', '.join([f'{first_column} = {value}', *other_columns])})"
            self.spark.sql(
                f"{_OVERWRITE_TABLE_SQL.format(self.name(table))} {partition_spec} SELECT {null_values} WHERE false"
            )
            if not other_columns:
                self.spark.sql(
                    f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition_spec}"
                )

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: PartitionValues = None,
        read_draft: Callable[[Table], DataFrame] | None = None,
    ) -> None:
        """Rewrite partitions in place by applying ``transform``, without losing data if interrupted.

        The new rows are written to a draft table first. A marker file then commits the draft, which is
        copied into the table. If the copy is interrupted, the next write to the table retries it first.
        ``read_draft`` optionally reads the draft with the partitioning to use for the output files.
        """
        self.finish_rewrite(table)
        if partitions is not None and not partitions:
            return
        draft_table = _get_draft_table(table)
        self.replace({draft_table: transform(self.read(table, partitions))})
        files.write_text_file(
            self.spark,
            self._note(table),
            json.dumps(None if partitions is None else sorted(partitions)) + "\n",
        )
        self.finish_rewrite(table, read_draft(draft_table) if read_draft else None)

    def finish_rewrite(
        self, table: Table, partitioned_df: DataFrame | None = None
    ) -> None:
        """Complete a pending :meth:`rewrite` of the table, if its draft has been committed."""
        marker = files.read_text_file(self.spark, self._note(table))
        if not marker.endswith("\n"):
            return
        draft_table = _get_draft_table(table)
        partitions = json.loads(marker)
        self.create(table)
        df = self.read(draft_table) if partitioned_df is None else partitioned_df
        self._write(
            table,
            df,
            _OVERWRITE_TABLE_SQL if partitions is None else _OVERWRITE_PARTITIONS_SQL,
            rebalance=partitioned_df is None,
        )
        if partitions is not None:
            self.drop_parts(
                table, set(partitions) - self.stored_parts(draft_table, partitions)
            )
        files.write_text_file(self.spark, self._note(table), "")
        self._write(
            draft_table,
            self.read(table).limit(0),
            _OVERWRITE_TABLE_SQL,
            rebalance=False,
        )

    def publish(self, view: View) -> None:
        """Create or replace a view. It is not materialized, so it reflects later loads of its tables."""
        self.create(*view.tables.values())
        self._create_layer(view.layer)
        query = view.query.format(
            **{alias: self.name(table) for alias, table in view.tables.items()}
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def withdraw(self, view: View) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")

    def _note(self, table: Table) -> str:
        return f"{self.path(_get_draft_table(table))}.pending"

    def _write_all(
        self,
        dfs_by_table: Mapping[Table, DataFrame],
        sql_template: str,
        rebalance: bool = True,
    ) -> None:
        self.create(*dfs_by_table)
        for table in dfs_by_table:
            self.finish_rewrite(table)
        run_concurrently(
            self.spark,
            lambda table: self._write(
                table, dfs_by_table[table], sql_template, rebalance
            ),
            dfs_by_table,
        )

    def _write(
        self, table: Table, df: DataFrame, sql_template: str, rebalance: bool
    ) -> None:
        columns = [
            *(name for name in table.columns if name not in table.partition_by),
            *table.partition_columns,
        ]
        if table.split:
            rebalance = rebalance and table.split.column not in df.columns
            df = _with_partition_column(table, df)
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        hint = (
            f"/*+ REBALANCE({table.split.column}) */"
            if table.split and rebalance
            else ""
        )
        insert_clause = sql_template.format(self.name(table))
        with unsorted_writes(df.sparkSession):
            df.sparkSession.sql(
                f"{insert_clause} SELECT {hint} {', '.join(columns)} FROM {{rows}}",
                rows=df,
            )
        # A micro-batch DataFrame belongs to a separate session with its own file listing cache.
        self.spark.catalog.refreshTable(self.name(table))

    def _create_layer(self, layer: str) -> None:
        if layer in self._created:
            return
        database = f"`{self.prefix}{layer}`"
        path = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path", {"path": path}
        )
        actual_path = files.qualify_path(
            self.spark, unquote(self.spark.catalog.getDatabase(database).locationUri)
        )
        if actual_path != path:
            raise ValueError(
                f"The database {database} belongs to the warehouse at {actual_path}; choose another prefix"
            )
        self._created.add(layer)

    def _create_table(self, table: Table) -> None:
        column_types = {
            **table.columns,
            **({table.split.column: "int"} if table.split else {}),
        }
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_columns)})"
            if table.partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet OPTIONS (compression 'zstd') "
            f"{partition_clause} LOCATION :path",
            {"path": self.path(table)},
        )
        if table.partition_columns and files.exists(self.spark, self.path(table)):
            self.spark.sql(f"REPAIR TABLE {self.name(table)} SYNC PARTITIONS")


def open_warehouse(spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
    """Resolve a warehouse or location to a ``Warehouse``. For None, create a temporary one scoped to the application."""
    if warehouse is None:
        return Warehouse(
            spark,
            new_scoped_temp_path(spark, "warehouse"),
            prefix=f"trial_{uuid.uuid4().hex[:12]}_",
        )
    return (
        warehouse
        if isinstance(warehouse, Warehouse)
        else Warehouse(spark, str(warehouse))
    )


def count_rows_by_partition(table: Table, df: DataFrame) -> dict[int, int]:
    """Count the rows of ``df`` for each value of the table's computed partition column."""
    return dict(df.groupBy(expr(table.split.expression)).count().collect())


def skip_shuffle_if_large(
    table: Table, df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Prepare a large ``df`` to be written without a shuffle, with one file per task and table partition.

    Adds the computed partition column, whose presence disables rebalancing on write. A small ``df`` is
    returned unchanged. If ``df`` is expensive to size, pass a stored ``source_df`` that it scales with.
    """
    return (
        df
        if should_repartition(df if source_df is None else source_df)
        else _with_partition_column(table, df)
    )


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn(table.split.column, expr(table.split.expression))


def _get_draft_table(table: Table) -> Table:
    return dataclasses.replace(
        table, layer="drafts", name=f"{table.layer}_{table.name}"
    )
