"""Utilities for reading input tables as file streams and running jobs over their micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.layouts import SheetLayout
from tallyhouse.sources.tables import SCHEMAS, union_feeds, table_path
from tallyhouse.storage import files
from tallyhouse.storage.parallel import run_concurrently
from tallyhouse.storage.scratch import working_tables
from tallyhouse.storage.warehouse import Warehouse, open_warehouse

REFRESH_SECONDS_KEY = "spark.tallyhouse.refreshSeconds"
DEFAULT_REFRESH_SECONDS = 60

BACKLOG_BATCHES_KEY = "spark.tallyhouse.backlogBatches"
DEFAULT_BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def get_refresh_seconds(spark: SparkSession) -> int:
    """Return the interval, in seconds, at which a long-running job polls for new files."""
    return int(spark.conf.get(REFRESH_SECONDS_KEY, str(DEFAULT_REFRESH_SECONDS)))


class StreamJob:
    """One streaming job over the tables in ``data_dir``, with its checkpoint in the warehouse.

    With ``follow`` it looks for new files each minute until it is stopped. Otherwise it works off
    the files that have arrived, in several batches, and ends. Run again on the same warehouse, it
    carries on from the last complete batch, and repeats an incomplete one under the same id.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        warehouse: Warehouse | str | None,
        follow: bool,
    ):
        self.spark = spark
        self.warehouse = open_warehouse(spark, warehouse)
        self._data_dir = data_dir
        self._folder = f"{self.warehouse.location}/streams/{name}"
        self._follow = follow

    def table(self, table_name: str) -> DataFrame:
        """Read a table as a file stream. The source must be append-only: existing files must not change."""
        path = table_path(self._data_dir, table_name)
        if files.is_file(self.spark, path):
            path = self._split(table_name, path)
        # Raise maxFileAge: by default, Spark skips files more than a week older than the newest one seen.
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", "36500d"
        )
        return reader.option(
            "maxFilesPerTrigger", self._files_per_batch(table_name, path)
        ).parquet(path)

    def feeds(self, *feeds: SheetLayout) -> DataFrame:
        """Union several feeds into one stream, tagged by source, so that there is a single writer."""
        streams = run_concurrently(
            self.spark, lambda feed: self.table(feed.table), feeds
        )
        return union_feeds(dict(zip(feeds, streams)))

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. It must be idempotent for a given batch id."""
        interval = f"{get_refresh_seconds(self.spark)} seconds"
        trigger = (
            {"processingTime": interval} if self._follow else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(working_tables()(process_batch))
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @property
    def _backlog_batches(self) -> int:
        return int(
            self.spark.conf.get(BACKLOG_BATCHES_KEY, str(DEFAULT_BACKLOG_BATCHES))
        )

    def _files_per_batch(self, table_name: str, path: str) -> int:
        if self._follow:
            return MAX_FILES_PER_BATCH
        num_files = files.count_input_files(
            self.spark.read.schema(SCHEMAS[table_name]).parquet(path)
        )
        return min(
            max(math.ceil(num_files / self._backlog_batches), 1), MAX_FILES_PER_BATCH
        )

    def _split(self, table_name: str, path: str) -> str:
        """Split a single-file table into a directory of files, preserving row order. File streams require a directory."""
        backlog_dir = f"{self._folder}/backlog/{table_name}"
        if not files.exists(self.spark, f"{backlog_dir}/_SUCCESS"):
            df = self.spark.read.schema(SCHEMAS[table_name]).parquet(path)
            rows_per_file = math.ceil(df.count() / self._backlog_batches)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(backlog_dir)
        return backlog_dir
