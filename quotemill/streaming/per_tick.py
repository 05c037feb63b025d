"""Stateful per-tick streams that depend on a symbol's preceding ticks: the 10-tick rolling mean and price alerts.

Spark's per-key state would send all of a symbol's ticks in a batch to one Python task for an in-memory sort.
Instead, each symbol's latest prices are stored in a state table next to the checkpoint and prepended to the next
batch. Each batch is then a regular segmented window computation that stays in the JVM, even with a hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from quotemill.functions.numbers import TOLERANCE, percent_change
from quotemill.functions.times import SECONDS_PER_DAY
from quotemill.operators.history import filter_valid_closes
from quotemill.operators.ordered import WindowColumns, with_trailing_window_columns
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.skew import Lookup
from quotemill.operators.tick_means import RECENT_TICKS, recent_mean_columns
from quotemill.schemas import DOUBLE, INT, STRING, TICK_SCHEMA, build_schema
from quotemill.sources.datasets import read_table
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import (
    Batch,
    Table,
    TableSpec,
    partition_by_hash,
    partition_by_period,
)
from quotemill.streaming.runtime import (
    BatchWriter,
    ReplayRun,
    StreamRun,
    await_queries,
    with_cached_batch,
)

ALERT_PERCENT = 2.0

DAILY_PARTITIONING = partition_by_period("tick_timestamp", SECONDS_PER_DAY)
RECENT_MEANS = TableSpec(
    build_schema(TICK_SCHEMA, n_ticks=INT, rolling_avg=DOUBLE),
    ["message_id"],
    DAILY_PARTITIONING,
)
ALERTS = TableSpec(
    build_schema(TICK_SCHEMA, base_close=DOUBLE, change_pct=DOUBLE, side=STRING),
    ["message_id"],
    DAILY_PARTITIONING,
)

# Prices restored from state sort before the batch's ticks and use their array index as `message_id`.
ARRIVAL_ORDER = ["is_new", "message_id"]
NUM_BUCKETS = 8
LAST_PRICES = TableSpec(
    build_schema(symbol=STRING, prices=ArrayType(DOUBLE)),
    ["symbol"],
    partition_by_hash("symbol", NUM_BUCKETS),
)


def make_stateful_window_writer(
    state_table: FolderTable,
    lookback: int,
    window_columns: WindowColumns,
    write_batch: BatchWriter,
) -> BatchWriter:
    """Wrap `write_batch` to add window columns in arrival order, with frames that extend into earlier batches.

    `state_table` holds one row per symbol with its last `lookback` prices, and a batch reads and upserts only the
    rows for its own symbols. State is updated after the output is written, so a batch replayed after an
    interruption at any point either sees the same previous prices or is skipped.
    """

    @with_cached_batch
    def write_and_update_state(ticks: DataFrame, batch: Batch) -> int:
        if state_table.has_taken(batch):
            return 0
        df = ticks.withColumn("is_new", F.lit(1))
        symbols = ticks.select("symbol").distinct()
        if state_table.n_files():
            state = state_table.read(
                state_table.partitions_of(ticks),
                lambda stored: stored.join(symbols, "symbol", "left_semi"),
            )
            previous_prices = state.select(
                "symbol", F.posexplode("prices").alias("message_id", "price")
            )
            df = df.unionByName(
                previous_prices.withColumn("is_new", F.lit(0)), allowMissingColumns=True
            )
        windowed = with_trailing_window_columns(
            df, ["symbol"], ARRIVAL_ORDER, lookback, window_columns
        )
        n_rows = write_batch(windowed.filter(F.col("is_new") == 1), batch)

        # The rank filter lets each task keep only its latest rows per symbol before the shuffle.
        recency_rank = F.row_number().over(
            Window.partitionBy("symbol").orderBy(*map(F.desc, ARRIVAL_ORDER))
        )
        latest_rows = df.withColumn("age", recency_rank).filter(
            F.col("age") <= lookback
        )
        prices_oldest_first = F.sort_array(
            F.collect_list(F.struct("age", "price")), asc=False
        )["price"]
        state_table.upsert(
            latest_rows.groupBy("symbol").agg(prices_oldest_first.alias("prices")),
            batch,
        )
        return n_rows

    return write_and_update_state


def start_recent_means(
    messages: DataFrame, output: Table, run: StreamRun
) -> StreamingQuery:
    """Append every tick with the mean of its symbol's last ten prices, in message order."""
    last_prices = run.state_table(messages.sparkSession, "last-prices", LAST_PRICES)
    write_batch = make_stateful_window_writer(
        last_prices, RECENT_TICKS - 1, recent_mean_columns, output.append
    )
    return run.start("recent-means", extract_valid_ticks(messages), write_batch)


def start_price_alerts(
    messages: DataFrame, quotes: DataFrame, alerts: Table, run: StreamRun
) -> StreamingQuery:
    """Append an alert when a price leaves the 2% band around its symbol's last close, or jumps across it.

    Closes are read once, at stream startup. Across batches, a symbol's side is derived from its last price in state.
    """
    close_lookup = Lookup(
        filter_valid_closes(quotes)
        .groupBy("symbol")
        .agg(F.max_by("close", "date").alias("base_close")),
        ["symbol"],
    )

    def write_alerts(ticks: DataFrame, batch: Batch) -> int:
        ticks_with_close = close_lookup.joined_to(
            ticks, spread_by="message_id", how="inner"
        )
        classified = ticks_with_close.withColumns(
            {
                "change_pct": percent_change("base_close", "price"),
                "side": _classify_alert_side("price"),
            }
        )
        return alerts.append(
            classified.filter(
                ~F.col("side").isin("inside", _classify_alert_side("previous_price"))
            ),
            batch,
        )

    last_prices = run.state_table(
        messages.sparkSession, "last-alert-prices", LAST_PRICES
    )
    write_batch = make_stateful_window_writer(
        last_prices, 1, _previous_price, write_alerts
    )
    return run.start("price-alerts", extract_valid_ticks(messages), write_batch)


def _previous_price(in_arrival_order: WindowSpec) -> dict[str, Column]:
    return {"previous_price": F.lag("price").over(in_arrival_order)}


def _classify_alert_side(price_col: str) -> Column:
    change_pct = percent_change("base_close", price_col)
    threshold = ALERT_PERCENT + TOLERANCE
    return (
        F.when(change_pct > threshold, "above")
        .when(change_pct < -threshold, "below")
        .otherwise("inside")
    )


def stream_last10_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks and return each with the mean of its symbol's last ten prices in arrival order."""
    replay_run = ReplayRun(spark, data_dir)
    messages = replay_run.messages()
    output = replay_run.table("recent_means", RECENT_MEANS)
    await_queries(
        start_recent_means(messages, output, replay_run.run),
        replay_run.start_dead_letters(messages),
    )
    return output.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks and return alerts for moves of more than 2% from the last stored close."""
    replay_run = ReplayRun(spark, data_dir)
    quotes = read_table(spark, data_dir, "stored_prices")
    alerts = replay_run.table("alerts", ALERTS)
    await_queries(
        start_price_alerts(replay_run.messages(), quotes, alerts, replay_run.run)
    )
    return alerts.read()
