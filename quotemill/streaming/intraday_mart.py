"""Provisional mart indicators computed from live ticks, for days not yet loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import to_utc_date
from quotemill.operators.history import cumulative_window
from quotemill.operators.indicators import with_indicators
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.plans.gold import get_recent_history
from quotemill.plans.silver import conform, read_stored_quotes
from quotemill.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUOTE_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from quotemill.sources.tables import Batch, Table, TableSpec
from quotemill.streaming.runtime import ReplayRun, StreamRun, await_queries
from quotemill.workspace import cached, materialize

INDICATOR_COLUMNS = [
    "daily_return_pct",
    "moving_avg_7",
    "moving_avg_20",
    "rolling_volatility_20",
    "price_change",
]
# Partial daily aggregate. The timestamp and id identify the current closing tick, which a later batch may supersede.
PARTIAL_DAY_SCHEMA = build_schema(
    symbol=STRING,
    date=DATE,
    n_ticks=LONG,
    tick_timestamp=TIMESTAMP,
    message_id=LONG,
    close=DOUBLE,
)
INTRADAY_MART = TableSpec(
    build_schema(PARTIAL_DAY_SCHEMA, **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE)),
    QUOTE_KEY,
)


def start_intraday_mart(
    messages: DataFrame, quotes: DataFrame, mart: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain one row per symbol and day not yet stored. Each batch upserts the affected days and all later ones.

    Each symbol's recent stored history is read once, at stream startup.
    """
    stored_history = materialize(
        get_recent_history(conform(quotes)).withColumn("is_stored", F.lit(True)),
        "recent-history",
    )

    def write_batch(ticks: DataFrame, batch: Batch) -> int:
        with cached(
            _merge_partial_days(
                ticks.withColumns({"n_ticks": F.lit(1), "is_new": F.lit(True)})
            )
        ) as new_days:

            def filter_to_batch_symbols(df: DataFrame) -> DataFrame:
                return df.join(new_days.select("symbol"), "symbol", "left_semi")

            existing_days = mart.read(only=filter_to_batch_symbols).select(
                *PARTIAL_DAY_SCHEMA.names, F.lit(False).alias("is_new")
            )
            merged_days = _merge_partial_days(new_days.unionByName(existing_days))
            last_stored_date = F.max(F.when(F.col("is_stored"), F.col("date"))).over(
                Window.partitionBy("symbol")
            )
            history = (
                merged_days.unionByName(
                    filter_to_batch_symbols(stored_history), allowMissingColumns=True
                )
                .withColumn("mark", last_stored_date)
                .filter("is_stored OR mark IS NULL OR date > mark")
                .withColumn("is_changed", F.max("is_new").over(cumulative_window()))
            )
            return mart.upsert(with_indicators(history).filter("is_changed"), batch)

    ticks = (
        extract_valid_ticks(messages)
        .filter(F.col("price") > 0)
        .withColumn("date", to_utc_date("tick_timestamp"))
    )
    return run.start(
        "intraday-mart", ticks.withColumnRenamed("price", "close"), write_batch
    )


def _merge_partial_days(partial_days: DataFrame) -> DataFrame:
    closing_tick = F.max(F.struct("tick_timestamp", "message_id", "close")).alias(
        "closing"
    )
    totals = partial_days.groupBy(*QUOTE_KEY).agg(
        F.sum("n_ticks").alias("n_ticks"), F.max("is_new").alias("is_new"), closing_tick
    )
    return totals.select(*QUOTE_KEY, "n_ticks", "is_new", "closing.*")


def stream_intraday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks and return provisional mart rows for the days after each symbol's stored history."""
    replay_run = ReplayRun(spark, data_dir)
    mart = replay_run.table("intraday_mart", INTRADAY_MART)
    await_queries(
        start_intraday_mart(
            replay_run.messages(),
            read_stored_quotes(spark, data_dir),
            mart,
            replay_run.run,
        )
    )
    return mart.read().drop("tick_timestamp", "message_id")
