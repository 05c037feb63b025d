"""Shared streaming runtime: triggers, checkpoints, table sinks and dead-letter output."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from quotemill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    periods_since_epoch,
)
from quotemill.operators.parsing import extract_dead_letters
from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.session import using_settings
from quotemill.sources import files
from quotemill.sources.datasets import read_table, table_path
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Batch, Table, TableSpec
from quotemill.sources.topics import FolderTopic, replay
from quotemill.workspace import cached, allocate_scratch_dir

log = logging.getLogger(__name__)

# Trigger interval for live streams, and the allowed event-time lateness for windowed aggregations.
TRIGGER_INTERVAL = "10 seconds"
WATERMARK_SECONDS = SECONDS_PER_MINUTE

# Spark's watermark starts at the Unix epoch and would treat pre-1970 ticks as late, so event times are shifted
# forward by this offset. The Gregorian calendar repeats every 400 years (146,097 days).
SHIFT_YEARS = 2_000
SHIFT_MICROS = SHIFT_YEARS // 400 * 146_097 * SECONDS_PER_DAY * MICROS_PER_SECOND

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing writes only a batch's changes.
# Values already set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Filter late rows using the watermark from all previous batches. By default Spark lags one batch behind to support
# chained stateful operators, and catches up in no-data micro-batches; none of these streams needs either.
LATE_DATA_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

DEAD_LETTERS = TableSpec(MESSAGE_SCHEMA)

# Takes a micro-batch DataFrame and its identifier, consumes all rows, and returns the number of rows written.
BatchWriter = Callable[[DataFrame, Batch], int]


def watermarked(ticks: DataFrame) -> DataFrame:
    """Shift `tick_timestamp` forward and set a watermark on it. Restore derived timestamps with `unshift_timestamp`."""
    shifted = ticks.withColumn(
        "tick_timestamp",
        F.timestamp_micros(F.unix_micros("tick_timestamp") + SHIFT_MICROS),
    )
    return shifted.withWatermark("tick_timestamp", f"{WATERMARK_SECONDS} seconds")


def unshift_timestamp(timestamp_col: str) -> Column:
    """Undo the event-time shift on a timestamp derived from `watermarked` ticks."""
    return F.timestamp_micros(F.unix_micros(timestamp_col) - SHIFT_MICROS)


def with_cached_batch(write: BatchWriter) -> BatchWriter:
    """Decorate a writer to cache its batch, so repeated reads fetch and parse the data only once."""

    def write_cached(batch_df: DataFrame, batch: Batch) -> int:
        with cached(batch_df):
            return write(batch_df, batch)

    return write_cached


@dataclass(frozen=True)
class StreamRun:
    """A job's checkpoint location and trigger mode: run indefinitely if `live`, or process available data and stop."""

    checkpoint: str
    live: bool = True

    def start(
        self, name: str, df: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each batch to `write`. Tables skip batches that are empty or replayed."""
        spark = df.sparkSession
        checkpoint_dir = f"{self.checkpoint}/{name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(
                files.read_json(spark, f"{checkpoint_dir}/metadata")["id"], batch_id
            )
            # Spark disables adaptive query execution for stateful queries, but these writes are regular batch jobs.
            with using_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                n_rows = write(batch_df, batch)
            if n_rows:
                log.info("Stream %s: batch %d wrote %d rows", name, batch_id, n_rows)

        trigger = (
            {"processingTime": TRIGGER_INTERVAL}
            if self.live
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        state_store_conf = {
            key: spark.conf.get(key, value) for key, value in STATE_STORE_CONF.items()
        }
        with using_settings(spark, state_store_conf | LATE_DATA_CONF):
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def state_table(
        self, spark: SparkSession, name: str, spec: TableSpec
    ) -> FolderTable:
        """Return a table under the checkpoint root for persisting state across batches."""
        return FolderTable(spark, f"{self.checkpoint}/{name}", spec)


def start_dead_letters(
    messages: DataFrame, dead_letters: Table, run: StreamRun
) -> StreamingQuery:
    """Append invalid tick messages, with their raw payloads, to the dead-letter table."""
    return run.start(
        "dead-letters", extract_dead_letters(messages), dead_letters.append
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, logging the number of rows dropped by their watermarks.

    If one fails, stop the others and raise its error.
    """
    running, last_seen = list(queries), {}
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            for progress in filter(None, [query.lastProgress for query in queries]):
                if last_seen.get(progress.id) != progress.timestamp:
                    last_seen[progress.id] = progress.timestamp
                    _log_late_rows(progress)
    finally:
        for query in queries:
            query.stop()


def _log_late_rows(progress: StreamingQueryProgress) -> None:
    # Spark counts dropped rows after partial aggregation, so one update may represent several of a symbol's ticks.
    if n_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        year, _, rest = progress.eventTime["watermark"].partition("-")
        watermark = f"{int(year) - SHIFT_YEARS}-{rest}"
        log.warning(
            "Batch %d dropped %d late updates of windows that ended by %s",
            progress.batchId,
            n_dropped,
            watermark,
        )


class ReplayRun:
    """A one-off streaming run over recorded input, with its checkpoint and tables in a new scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = allocate_scratch_dir(spark, "stream")
        self.inbox = f"{self.folder}/inbox"
        self.run = StreamRun(f"{self.folder}/checkpoint", live=False)

    def messages(self) -> DataFrame:
        """Return the recorded tick messages as a stream, starting from the earliest offset."""
        topic = FolderTopic(table_path(self.data_dir, "tick_messages"))
        return topic.subscribe(self.spark, self.run.checkpoint, start="earliest")

    def hourly_deliveries(self) -> Iterator[DataFrame]:
        """Publish the recorded messages to the inbox one arrival hour at a time, yielding the stream after each."""
        recorded_messages = read_table(self.spark, self.data_dir, "tick_messages")
        for _ in replay(
            recorded_messages,
            periods_since_epoch("arrived_at", SECONDS_PER_HOUR),
            self.inbox,
        ):
            yield FolderTopic(self.inbox).subscribe(
                self.spark, self.run.checkpoint, start="earliest"
            )

    def table(self, name: str, spec: TableSpec) -> FolderTable:
        """Return an output table in this run's scratch directory."""
        return FolderTable(self.spark, f"{self.folder}/{name}", spec)

    def start_dead_letters(self, messages: DataFrame) -> StreamingQuery:
        """Start this run's dead-letter query."""
        return start_dead_letters(
            messages, self.table("dead_letters", DEAD_LETTERS), self.run
        )
