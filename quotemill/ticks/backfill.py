"""Backfill streaming outputs for past sessions from stored ticks. No ticks are dropped as late."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.messages import format_ticker_line
from quotemill.functions.times import format_iso_timestamp
from quotemill.operators.ordered import with_trailing_window_columns
from quotemill.operators.tick_means import (
    RECENT_TICKS,
    recent_mean_columns,
    compute_sliding_means,
)
from quotemill.sources.datasets import read_table
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Table
from quotemill.streaming.sliding import LIVE_MEANS
from quotemill.ticks.selection import is_complete
from quotemill.workspace import allocate_scratch_dir

log = logging.getLogger(__name__)


def backfill_live_table(ticks: DataFrame, live_table: Table) -> None:
    """Upsert the sliding means of stored ticks into the live table. Reruns are idempotent."""
    n_windows = live_table.upsert(compute_sliding_means(ticks.filter(is_complete())))
    log.info("Backfilled %d windows", n_windows)


def replay_ticker(ticks: DataFrame) -> DataFrame:
    """Return each tick with its ticker line and the mean of its symbol's last ten prices in arrival order."""
    means = with_trailing_window_columns(
        ticks.filter(is_complete()),
        ["symbol"],
        ["tick_id"],
        RECENT_TICKS - 1,
        recent_mean_columns,
    )
    line = format_ticker_line(
        format_iso_timestamp("tick_timestamp"),
        "symbol",
        "price",
        "n_ticks",
        "rolling_avg",
    )
    return means.select(
        "tick_id", "symbol", "price", "n_ticks", "rolling_avg", line.alias("line")
    )


def tick_sliding_avg_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live table's 30-second means from the stored ticks, including those the stream dropped as late."""
    live_table = FolderTable(
        spark, allocate_scratch_dir(spark, "live-means"), LIVE_MEANS
    )
    backfill_live_table(read_table(spark, data_dir, "price_ticks"), live_table)
    return live_table.read()


def tick_last10_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-tick rolling mean and ticker line for every stored tick."""
    return replay_ticker(read_table(spark, data_dir, "price_ticks"))
