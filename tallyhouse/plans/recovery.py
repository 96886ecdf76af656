"""Fault injection on real data and storage to verify that a failed build can be resumed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.plans import layers
from tallyhouse.sources.tables import read_extracts, union_by_name
from tallyhouse.storage import schema
from tallyhouse.storage.schema import Table, View
from tallyhouse.storage.warehouse import Warehouse, open_warehouse


class SimulatedBuildFailure(RuntimeError):
    """Raised deliberately to interrupt a build during a recovery test."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that writes only the first rows of ``table`` and then raises a simulated failure."""

    ROWS_BEFORE_STOP = 100

    def __init__(self, warehouse: Warehouse, table: Table):
        super().__init__(warehouse.spark, warehouse.location, warehouse.prefix)
        self._table = table

    def replace(self, contents: Mapping[Table, DataFrame]) -> None:
        if self._table in contents:
            super().replace(
                {self._table: contents[self._table].limit(self.ROWS_BEFORE_STOP)}
            )
            raise SimulatedBuildFailure(f"stopped while writing {self._table}")
        super().replace(contents)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount of every table in the four layers."""

    def compute_totals(relation: Table | View) -> DataFrame:
        df = warehouse.read(relation)
        amount = F.sum("amount") if "amount" in df.columns else lit(None)
        return df.agg(
            lit(str(relation)).alias("table_name"),
            count("*").alias("row_count"),
            amount.cast(TOTAL_TYPE).alias("amount_total"),
        )

    return union_by_name(
        map(
            compute_totals,
            (
                *schema.STAGING_TABLES,
                *schema.ODS_TABLES,
                *schema.STAR_TABLES,
                schema.MART,
            ),
        )
    )


def resume_interrupted_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Interrupt a build during the fact table write, resume it, and return every table's control totals."""
    warehouse = open_warehouse(spark, warehouse)
    extracts = read_extracts(spark, data_dir)
    run_id = uuid.uuid4().hex
    with suppress(SimulatedBuildFailure):
        layers.build(
            FaultInjectingWarehouse(warehouse, schema.FACT), extracts, run_id=run_id
        )
    layers.build(warehouse, extracts, run_id=run_id)
    return compute_control_totals(warehouse)
