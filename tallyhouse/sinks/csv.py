"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.storage.writers import unsorted_writes

# Stay below Excel's limit of 1,048,576 rows per sheet.
MAX_ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling and whitespace is preserved. Null is an empty field; the empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, partition_col: str, rebalance: bool = True
) -> None:
    """Overwrite the CSV export at ``path``, partitioned by ``partition_col``.

    If ``rebalance`` is false, the shuffle is skipped and each task writes its own files to every partition directory.
    """
    writer = (
        (df.hint("rebalance", partition_col) if rebalance else df)
        .write.mode("overwrite")
        .partitionBy(partition_col)
    )
    with unsorted_writes(df.sparkSession):
        writer.options(
            **_CSV_OPTIONS,
            partitionOverwriteMode="static",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`, failing on any record that doesn't match ``schema``."""
    # Empty fields are always read as null. A nullValue sentinel that never occurs keeps "" from becoming null too.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).select(*schema.names)
