"""Streaming monitors for incoming postings. Neither sets a watermark, so late data is never dropped.

Weekly arrivals need only one row per feed and day, so they are kept in streaming state. The number of
SKU-months grows with the business, so close readiness is kept in a table that each batch merges into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    window,
)

from tallyhouse import lines
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.periods import is_after_close, is_valid_period
from tallyhouse.operators.ledger import SKU_MONTH, normalize_sku_codes
from tallyhouse.operators.profit import concat_missing_labels, with_posted_line
from tallyhouse.plans.books import read_accounts
from tallyhouse.sources.layouts import FEEDS, LEDGER_FEEDS
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.schema import TIMESTAMP
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob

ARRIVALS = KeyedTable(
    "monitoring",
    "weekly_arrivals",
    {
        **{"source": "string", "window_start": TIMESTAMP},
        **{
            "row_count": "bigint",
            "bad_rows": "bigint",
            "late_rows": "bigint",
            "amount": TOTAL_TYPE,
        },
    },
    keys=["source", "window_start"],
)

_GROSS_PROFIT_INPUT_LINES = (lines.GROSS_SALES, *lines.PRODUCT_COST_LINES)
_GROSS_PROFIT_INPUT_COLUMNS = lines.columns(_GROSS_PROFIT_INPUT_LINES)

# In addition to the status columns, each required line has a column with its first arrival timestamp.
READINESS = KeyedTable(
    "monitoring",
    "close_readiness",
    {
        **dict.fromkeys(SKU_MONTH, "int"),
        **{
            "first_arrived_at": TIMESTAMP,
            "waiting_for": "string",
            "ready_at": TIMESTAMP,
        },
        **dict.fromkeys(_GROSS_PROFIT_INPUT_COLUMNS, TIMESTAMP),
    },
    keys=SKU_MONTH,
)


def aggregate_weekly_arrivals(df: DataFrame) -> DataFrame:
    """Aggregate volume, invalid rows and late rows per feed over seven-day sliding windows starting each midnight."""
    is_valid = coalesce(is_valid_period(), lit(False)) & isnotnull("amount")
    flagged = df.withColumns(
        {"is_bad": ~is_valid, "is_late": is_valid_period() & is_after_close()}
    )
    weekly_metrics = flagged.groupBy(
        "source", window("arrived_at", "7 days", "1 day")
    ).agg(
        count("*").alias("row_count"),
        count_if("is_bad").alias("bad_rows"),
        count_if("is_late").alias("late_rows"),
        total().alias("amount"),
    )
    return weekly_metrics.withColumn("window_start", col("window.start"))


def merge_readiness(
    warehouse: Warehouse, postings: DataFrame, accounts: DataFrame, batch_id: int
) -> None:
    """Upsert, for each SKU-month in a batch, which gross profit inputs are missing and when the last one arrived."""
    required_lines = _GROSS_PROFIT_INPUT_LINES
    line = col("line")
    df = with_posted_line(postings, accounts).where(
        all_not_null(*SKU_MONTH) & line.isin(lines.get_labels(required_lines))
    )
    df = df.withColumns(
        {
            column: when(line == label, col("arrived_at"))
            for label, column in required_lines
        }
    )
    first_arrivals = READINESS.combined(
        warehouse,
        batch_id,
        df,
        [F.min(name).alias(name) for name in _GROSS_PROFIT_INPUT_COLUMNS],
    )
    status_columns = {
        "first_arrived_at": least(*_GROSS_PROFIT_INPUT_COLUMNS),
        "waiting_for": concat_missing_labels(required_lines),
        "ready_at": when(
            all_not_null(*_GROSS_PROFIT_INPUT_COLUMNS),
            greatest(*_GROSS_PROFIT_INPUT_COLUMNS),
        ),
    }
    READINESS.update(warehouse, batch_id, first_arrivals.withColumns(status_columns))


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Monitor each feed's volume, late rows and invalid rows over seven-day sliding windows as deliveries arrive."""
    job = StreamJob(spark, "arrival_monitor", data_dir, warehouse, follow)
    weekly_metrics = aggregate_weekly_arrivals(job.feeds(*FEEDS))
    job.run(
        weekly_metrics,
        lambda batch_df, batch_id: ARRIVALS.update(job.warehouse, batch_id, batch_df),
        mode="update",
    )
    return ARRIVALS.read(job.warehouse)


def stream_close_readiness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track, as postings stream in, when each SKU-month has all the lines required for gross profit."""
    job = StreamJob(spark, "close_readiness", data_dir, warehouse, follow)
    accounts = materialize(read_accounts(spark, data_dir))
    postings = normalize_sku_codes(job.feeds(*LEDGER_FEEDS))
    job.run(
        postings,
        lambda batch_df, batch_id: merge_readiness(
            job.warehouse, batch_df, accounts, batch_id
        ),
    )
    return READINESS.read(job.warehouse).drop(*_GROSS_PROFIT_INPUT_COLUMNS)
