"""Gold layer: silver quotes with daily indicators, built by full refresh, incremental load or restatement."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.history import trailing_window
from quotemill.operators.indicators import LOOKBACK_ROWS, with_indicators
from quotemill.operators.skew import get_max_row_per_key
from quotemill.plans.silver import (
    conform,
    has_key,
    read_silver_quotes,
    read_stored_quotes,
)
from quotemill.schemas import GOLD_SCHEMA, QUOTE_KEY, QUOTE_SCHEMA
from quotemill.sources.datasets import (
    PREVIEW_ROWS,
    LayerReport,
    log_preview,
    read_dataset,
    read_table,
    replace_dataset,
)
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Table, TableSpec, partition_by_year
from quotemill.workspace import materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

GOLD_TABLE = TableSpec(GOLD_SCHEMA, QUOTE_KEY, partition_by_year("date"))


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> LayerReport:
    """Compute indicators over the full silver dataset and overwrite the gold dataset."""
    n_rows = replace_dataset(
        with_indicators(read_dataset(spark, silver_path, QUOTE_SCHEMA)), gold_path
    )
    report = LayerReport(n_rows, n_rows)
    log.info("Gold read %d rows and wrote %d", report.rows_read, report.rows_written)
    log_preview("Gold", read_dataset(spark, gold_path, GOLD_SCHEMA))
    return report


def create_gold_table(quotes: DataFrame, path: str) -> FolderTable:
    """Create a keyed gold table and run its initial load. `quotes` must be unique by symbol and date."""
    table = FolderTable(quotes.sparkSession, path, GOLD_TABLE)
    table.upsert(with_indicators(quotes))
    return table


def get_recent_history(stored: DataFrame) -> DataFrame:
    """Return the latest LOOKBACK_ROWS quotes per symbol, which is all the history that new indicators need.

    Older rows are dropped map-side, before the shuffle.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    ranked = stored.select(
        *QUOTE_SCHEMA.names, F.row_number().over(newest_first).alias("age")
    )
    return ranked.filter(F.col("age") <= LOOKBACK_ROWS).drop("age")


def compute_gold_increment(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute gold rows for silver dates after each symbol's high-water mark. Results match a full recomputation."""
    affected_history = stored.join(
        silver.select("symbol").distinct(), "symbol", "left_semi"
    )
    lookback = get_recent_history(affected_history).withColumn("is_stored", F.lit(True))
    is_stored = F.col("is_stored")
    high_water_mark = F.col("mark")
    history = (
        lookback.unionByName(silver.withColumn("is_stored", F.lit(False)))
        .withColumn(
            "mark",
            F.max(F.when(is_stored, F.col("date"))).over(Window.partitionBy("symbol")),
        )
        .filter(
            is_stored | high_water_mark.isNull() | (F.col("date") > high_water_mark)
        )
    )
    return with_indicators(history).filter(~is_stored).select(*GOLD_SCHEMA.names)


def append_gold_increment(table: Table, silver: DataFrame) -> DataFrame:
    """Append gold rows for the new dates in `silver` and return them. Idempotent: a rerun appends nothing."""
    new_rows = materialize(compute_gold_increment(table.read(), silver), "new-gold")
    n_added = table.upsert(new_rows, all_new=True)
    log.info("Added %d gold rows", n_added)
    return new_rows


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction per symbol and date, regardless of arrival order."""
    valid_corrections = corrections.filter(has_key()).select(
        *QUOTE_SCHEMA.names, "correction_id"
    )
    return get_max_row_per_key(valid_corrections, QUOTE_KEY, ["correction_id"])


def compute_restated_rows(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Recompute gold rows whose lookback window includes a correction. `corrected` flags directly corrected rows.

    Corrections must be unique by symbol and date. Each sorts right after the stored row it replaces,
    so deduplication and indicator computation share a single sort.
    """
    corrected_rows = conform(corrections).select(
        *QUOTE_SCHEMA.names, F.lit(True).alias("corrected")
    )
    affected_history = stored.join(
        corrections.select("symbol").distinct(), "symbol", "left_semi"
    )
    next_date = F.lead("date").over(
        Window.partitionBy("symbol").orderBy("date", "corrected")
    )
    history = (
        affected_history.select(*QUOTE_SCHEMA.names, F.lit(False).alias("corrected"))
        .unionByName(corrected_rows)
        .withColumn("is_replaced", next_date.eqNullSafe(F.col("date")))
        .filter(~F.col("is_replaced"))
        .withColumn(
            "affected", F.max("corrected").over(trailing_window(LOOKBACK_ROWS + 1))
        )
    )
    return (
        with_indicators(history)
        .filter("affected")
        .select(*GOLD_SCHEMA.names, "corrected")
    )


def restate_gold(
    table: Table, corrections: DataFrame, quarantine_path: str
) -> DataFrame:
    """Apply corrections to a gold table and return the restated rows. Corrections with a null key are quarantined."""
    n_quarantined = replace_dataset(corrections.filter(~has_key()), quarantine_path)
    restated = materialize(
        compute_restated_rows(table.read(), get_latest_corrections(corrections)),
        "restated-gold",
    )
    n_restated = table.upsert(restated)
    log.info(
        "Restated %d gold rows; quarantined %d corrections", n_restated, n_quarantined
    )
    return restated


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold dataset: silver quotes with price change, return, moving averages, volatility and average volume."""
    scratch_dir = allocate_scratch_dir(spark, "gold")
    replace_dataset(read_silver_quotes(spark, data_dir), f"{scratch_dir}/silver")
    build_gold(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold")
    return read_dataset(spark, f"{scratch_dir}/gold", GOLD_SCHEMA)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten gold rows, ordered by symbol and date."""
    # Window frames never include following rows, so it is safe to apply the limit before computing indicators.
    first_rows = (
        read_silver_quotes(spark, data_dir).orderBy(*QUOTE_KEY).limit(PREVIEW_ROWS)
    )
    return with_indicators(first_rows).orderBy(*QUOTE_KEY)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators incrementally for the new dates in bronze, using the stored history as lookback."""
    table = create_gold_table(
        read_stored_quotes(spark, data_dir), allocate_scratch_dir(spark, "gold")
    )
    return append_gold_increment(table, read_silver_quotes(spark, data_dir))


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price corrections, then recompute and return every gold row whose indicators they affect."""
    scratch_dir = allocate_scratch_dir(spark, "restatement")
    table = create_gold_table(
        read_stored_quotes(spark, data_dir), f"{scratch_dir}/gold"
    )
    return restate_gold(
        table,
        read_table(spark, data_dir, "price_corrections"),
        f"{scratch_dir}/quarantine",
    )
