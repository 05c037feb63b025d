"""Live tables built from streaming aggregations of the tick topic: price bars, latest prices and feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_timestamp,
    seconds_between,
)
from quotemill.operators.parsing import parse_messages, extract_valid_ticks
from quotemill.schemas import (
    DOUBLE,
    INT,
    LONG,
    PRICE_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from quotemill.sources.tables import Table, TableSpec, partition_by_period
from quotemill.streaming.runtime import ReplayRun, StreamRun, await_queries, watermarked

BAR_MINUTES = [1, 5]

BARS = TableSpec(
    build_schema(
        symbol=STRING,
        minutes=INT,
        bar_start=TIMESTAMP,
        **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
        n_ticks=LONG,
    ),
    ["symbol", "minutes", "bar_start"],
    partition_by_period("bar_start", SECONDS_PER_HOUR),
)
QUOTE_BOARD = TableSpec(
    build_schema(
        symbol=STRING,
        message_id=LONG,
        tick_timestamp=TIMESTAMP,
        price=DOUBLE,
        n_ticks=LONG,
    ),
    ["symbol"],
)
FEED_HEALTH = TableSpec(
    build_schema(
        minute_start=TIMESTAMP,
        n_messages=LONG,
        n_bytes=LONG,
        n_bad=LONG,
        n_delayed=LONG,
        max_delay_seconds=DOUBLE,
    ),
    ["minute_start"],
    partition_by_period("minute_start", SECONDS_PER_DAY),
)


def start_minute_bars(
    messages: DataFrame, bars: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain one-minute and five-minute OHLC bars.

    Both sizes share one aggregation, whose state the watermark evicts in five-minute windows. A late tick therefore
    counts in both sizes or in neither, and a five-minute bar always equals the rollup of its one-minute bars.
    """
    sort_key = F.struct("tick_timestamp", "message_id")
    updates = (
        extract_valid_ticks(messages)
        .withColumn("minutes", F.explode(F.lit(BAR_MINUTES)))
        .withColumn(
            "bar_start",
            floor_timestamp("tick_timestamp", F.col("minutes") * SECONDS_PER_MINUTE),
        )
        .transform(watermarked)
        .groupBy(F.window("tick_timestamp", f"{max(BAR_MINUTES)} minutes"), *BARS.key)
        .agg(
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.count("*").alias("n_ticks"),
        )
    )
    return run.start("minute-bars", updates.drop("window"), bars.upsert, "update")


def start_quote_board(
    messages: DataFrame, board: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest tick per symbol by event time, so that out-of-order ticks never overwrite newer ones."""
    latest_tick = F.max(F.struct("tick_timestamp", "message_id", "price"))
    updates = (
        extract_valid_ticks(messages)
        .groupBy("symbol")
        .agg(latest_tick.alias("newest"), F.count("*").alias("n_ticks"))
    )
    return run.start(
        "quote-board",
        updates.select("symbol", "newest.*", "n_ticks"),
        board.upsert,
        "update",
    )


def start_feed_health(
    messages: DataFrame, health: Table, run: StreamRun
) -> StreamingQuery:
    """Track message volume, invalid messages and delivery delay per minute of arrival.

    There is no watermark: monitoring must also count late data, and the state grows by only one row per minute.
    """
    delay_seconds = F.when(F.col("ok"), seconds_between("tick_timestamp", "arrived_at"))
    updates = (
        parse_messages(messages)
        .groupBy(
            floor_timestamp("arrived_at", SECONDS_PER_MINUTE).alias("minute_start")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("n_bytes"),
            F.count_if(~F.col("ok")).alias("n_bad"),
            F.count_if(delay_seconds > SECONDS_PER_MINUTE).alias("n_delayed"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
    return run.start("feed-health", updates, health.upsert, "update")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute and five-minute OHLC bars from the recorded messages."""
    replay = ReplayRun(spark, data_dir)
    bars = replay.table("bars", BARS)
    await_queries(start_minute_bars(replay.messages(), bars, replay.run))
    return bars.read()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the latest recorded price per symbol. Out-of-order ticks never overwrite a newer price."""
    replay = ReplayRun(spark, data_dir)
    board = replay.table("board", QUOTE_BOARD)
    await_queries(start_quote_board(replay.messages(), board, replay.run))
    return board.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute message volume and counts of invalid messages and delayed ticks for the recorded topic."""
    replay = ReplayRun(spark, data_dir)
    health = replay.table("health", FEED_HEALTH)
    await_queries(start_feed_health(replay.messages(), health, replay.run))
    return health.read()
