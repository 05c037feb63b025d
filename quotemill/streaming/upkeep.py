"""Small-file compaction for tables written by repeated loads and micro-batches."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null
from quotemill.functions.times import SECONDS_PER_DAY
from quotemill.operators.indicators import with_indicators
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.tick_means import compute_sliding_means
from quotemill.plans.gold import GOLD_TABLE
from quotemill.plans.silver import read_stored_quotes
from quotemill.sources.datasets import read_table
from quotemill.sources.folder_table import FolderTable
from quotemill.streaming.archive import ARCHIVE, archive_ticks
from quotemill.streaming.sliding import LIVE_MEANS
from quotemill.workspace import materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

PORTIONS = 3


def compact_table(spark: SparkSession, path: str) -> tuple[int, int]:
    """Compact a folder table using its own schema, key and partitioning. Return the file counts before and after."""
    table = FolderTable.open(spark, path)
    n_files_before = table.n_files()
    table.compact()
    log.info("Compacted %s from %d files to %d", path, n_files_before, table.n_files())
    return n_files_before, table.n_files()


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, live and archive tables in batches, compact them, and summarize their contents."""
    base_dir = allocate_scratch_dir(spark, "tables")
    warehouse = FolderTable(spark, f"{base_dir}/warehouse", GOLD_TABLE)
    live_table = FolderTable(spark, f"{base_dir}/live", LIVE_MEANS)
    archive = FolderTable(spark, f"{base_dir}/archive", ARCHIVE)
    ticks = materialize(
        extract_valid_ticks(read_table(spark, data_dir, "tick_messages")), "ticks"
    )
    for bucket in range(PORTIONS):
        in_bucket = F.pmod(F.xxhash64("symbol"), F.lit(PORTIONS)) == bucket
        warehouse.upsert(
            with_indicators(read_stored_quotes(spark, data_dir).filter(in_bucket))
        )
        live_table.upsert(compute_sliding_means(ticks.filter(in_bucket)))
        archive_ticks(ticks.filter(in_bucket), archive)

    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * SECONDS_PER_DAY)
    summaries = [
        _compact_and_summarize("warehouse", warehouse, midnight, "close"),
        _compact_and_summarize(
            "live", live_table, F.col("tick_timestamp"), "rolling_avg"
        ),
        _compact_and_summarize("archive", archive, F.col("tick_timestamp"), "price"),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _compact_and_summarize(
    table_name: str, table: FolderTable, time_col: Column, value_col: str
) -> DataFrame:
    n_files_before, n_files_after = (
        compact_table(table.spark, table.path) if table.n_files() else (0, 0)
    )
    by_symbol = table.read().groupBy(F.lit(table_name).alias("table_name"), "symbol")
    return by_symbol.agg(
        F.count("*").alias("n_rows"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.avg(finite_or_null(value_col)).alias("mean_value"),
        F.lit(n_files_before).cast("long").alias("files_before"),
        F.lit(n_files_after).cast("long").alias("files_after"),
    )
