"""Streaming mean price per symbol over 30-second windows that slide every 10 seconds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import SECONDS_PER_HOUR
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.tick_means import compute_sliding_means
from quotemill.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from quotemill.sources import files
from quotemill.sources.datasets import log_preview, read_table
from quotemill.sources.tables import Batch, Table, TableSpec, partition_by_period
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.late import LATE_TICKS, make_late_tick_writer, repair_windows
from quotemill.streaming.runtime import (
    ReplayRun,
    StreamRun,
    unshift_timestamp,
    await_queries,
    watermarked,
    with_cached_batch,
)

LIVE_COLUMNS = ["symbol", "rolling_avg", "tick_timestamp"]
LIVE_MEANS = TableSpec(
    build_schema(
        symbol=STRING, tick_timestamp=TIMESTAMP, n_ticks=LONG, rolling_avg=DOUBLE
    ),
    ["symbol", "tick_timestamp"],
    partition_by_period("tick_timestamp", SECONDS_PER_HOUR),
)
LIVE_LOG = TableSpec(
    build_schema(symbol=STRING, rolling_avg=DOUBLE, tick_timestamp=TIMESTAMP),
    [],
    partition_by_period("tick_timestamp", SECONDS_PER_HOUR),
)


def stream_window_means(messages: DataFrame) -> DataFrame:
    """Return a stream of window means. State is keyed by symbol and window, and the watermark evicts old windows."""
    return compute_sliding_means(watermarked(extract_valid_ticks(messages))).withColumn(
        "tick_timestamp", unshift_timestamp("tick_timestamp")
    )


def start_sliding_means(
    messages: DataFrame,
    live_table: Table,
    run: StreamRun,
    late_ticks: Table | None = None,
) -> StreamingQuery:
    """Start a query that upserts the latest mean for each symbol and window into `live_table`.

    If `late_ticks` is given, ticks dropped by the watermark are written to it. Ticks and means then share one
    query, because whether a tick is late depends on that query's micro-batch boundaries.
    """
    if late_ticks is None:
        return run.start(
            "sliding-means", stream_window_means(messages), live_table.upsert, "update"
        )
    write_late_ticks = make_late_tick_writer(messages.sparkSession, late_ticks, run)

    @with_cached_batch
    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        n_rows = live_table.upsert(batch_df.filter("message_id IS NULL"), batch)
        write_late_ticks(batch_df.filter("message_id IS NOT NULL"), batch)
        return n_rows

    means_and_ticks = stream_window_means(messages).unionByName(
        extract_valid_ticks(messages), allowMissingColumns=True
    )
    return run.start("sliding-means", means_and_ticks, write_batch, "update")


def start_sliding_log(
    messages: DataFrame, live_log: Table, run: StreamRun
) -> StreamingQuery:
    """Start a query that appends updated means, so a window appears once for each trigger in which it changed."""
    return run.start(
        "sliding-log", stream_window_means(messages), live_log.append, "update"
    )


def stream_sliding_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return each symbol's mean price over 30-second windows, every 10 seconds."""
    replay = ReplayRun(spark, data_dir)
    messages = replay.messages()
    live_table = replay.table("live_means", LIVE_MEANS)
    await_queries(
        start_sliding_means(messages, live_table, replay.run),
        replay.start_dead_letters(messages),
    )
    return live_table.read().select(*LIVE_COLUMNS)


def _replay_hourly(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    replay = ReplayRun(spark, data_dir)
    live_table = replay.table("live_means", LIVE_MEANS)
    late_ticks = replay.table("late_ticks", LATE_TICKS)
    for messages in replay.hourly_deliveries():
        await_queries(start_sliding_means(messages, live_table, replay.run, late_ticks))
    return live_table, late_ticks


def stream_sliding_avg_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages hour by hour, restart the stream for each hour, and return the live table.

    Window state and the watermark are restored from the checkpoint, so ticks delayed past the hour are dropped.
    They are written to a late-ticks table, and a preview of it is logged.
    """
    live_table, late_ticks = _replay_hourly(spark, data_dir)
    log_preview("Late ticks", late_ticks.read())
    return live_table.read().select(*LIVE_COLUMNS)


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an hourly replay, then recompute and return only the windows from which the watermark dropped ticks."""
    live_table, late_ticks = _replay_hourly(spark, data_dir)
    return repair_windows(
        live_table,
        late_ticks.read(),
        extract_valid_ticks(read_table(spark, data_dir, "tick_messages")),
    )


def stream_live_append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a topic from its latest offset, publish the recorded messages, and return the append log.

    The stream runs in live mode, on the ten-second trigger, and is stopped once it has processed those messages.
    """
    replay = ReplayRun(spark, data_dir)
    topic = FolderTopic(replay.inbox)
    live_log = replay.table("live_log", LIVE_LOG)
    files.make_folder(spark, topic.path)
    messages = topic.subscribe(spark, replay.run.checkpoint, start="latest")
    topic.publish(read_table(spark, data_dir, "tick_messages"))

    query = start_sliding_log(messages, live_log, replace(replay.run, live=True))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return live_log.read()
