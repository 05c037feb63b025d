"""Capture late ticks that the watermark drops from sliding windows, and repair the affected windows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import SECONDS_PER_DAY, floor_timestamp
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.tick_means import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    compute_sliding_means,
)
from quotemill.schemas import LONG, TICK_SCHEMA, TIMESTAMP, build_schema
from quotemill.sources.tables import Batch, Table, TableSpec, partition_by_period
from quotemill.streaming.runtime import (
    WATERMARK_SECONDS,
    BatchWriter,
    ReplayRun,
    StreamRun,
    await_queries,
    with_cached_batch,
)
from quotemill.streaming.spans import Spans
from quotemill.workspace import materialize

log = logging.getLogger(__name__)

WINDOW_KEY = ["symbol", "tick_timestamp"]
LATE_TICKS = TableSpec(
    build_schema(TICK_SCHEMA, window_end=TIMESTAMP),
    ["message_id", "window_end"],
    partition_by_period("window_end", SECONDS_PER_DAY),
)
# A single row holding the maximum event time seen so far, in epoch seconds.
WATERMARK_STATE = TableSpec(build_schema(newest=LONG))


def make_late_tick_writer(
    spark: SparkSession, late_ticks: Table, run: StreamRun
) -> BatchWriter:
    """Return a writer that appends a tick once for each of its windows closed by the previous batches' watermark.

    The watermark state is updated last, so a replayed batch either sees the same watermark or is skipped.
    """
    watermark_state = run.state_table(spark, "clock", WATERMARK_STATE)

    def write_batch(ticks: DataFrame, batch: Batch) -> int:
        if watermark_state.has_taken(batch):
            return 0
        previous_state = watermark_state.read().first()
        n_rows = 0
        if previous_state:
            is_closed = (
                F.unix_seconds("window_end")
                <= previous_state.newest - WATERMARK_SECONDS
            )
            n_rows = late_ticks.append(
                ticks.withColumn("window_end", _explode_window_ends()).filter(
                    is_closed
                ),
                batch,
            )
        event_times = ticks.select(
            F.unix_seconds("tick_timestamp").alias("newest")
        ).union(watermark_state.read())
        watermark_state.replace(
            event_times.agg(F.max("newest").alias("newest")).dropna(), batch
        )
        return n_rows

    return write_batch


def start_late_ticks(
    messages: DataFrame, late_ticks: Table, run: StreamRun
) -> StreamingQuery:
    """Capture late ticks in a standalone query. `sliding.start_sliding_means` can do this for its own batches instead."""
    write_batch = with_cached_batch(
        make_late_tick_writer(messages.sparkSession, late_ticks, run)
    )
    return run.start("late-ticks", extract_valid_ticks(messages), write_batch)


def repair_windows(
    live_table: Table, late_ticks: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Recompute the windows with late ticks from all `ticks`, upsert them, and return their old and new means."""
    affected_windows = (
        late_ticks.groupBy("symbol", "window_end").count().toDF(*WINDOW_KEY, "n_late")
    )
    end_spans = Spans.of(late_ticks, "window_end", SLIDE_SECONDS)
    means = compute_sliding_means(
        ticks.filter(
            end_spans.widened(WINDOW_SECONDS, -SLIDE_SECONDS).meets("tick_timestamp")
        )
    )
    old_means = (
        live_table.read()
        .filter(end_spans.meets("tick_timestamp"))
        .selectExpr(*WINDOW_KEY, "rolling_avg AS old_avg")
    )
    repaired = means.join(affected_windows, WINDOW_KEY).join(
        old_means, WINDOW_KEY, "left"
    )
    repaired = materialize(
        repaired.select(*WINDOW_KEY, "n_ticks", "n_late", "old_avg", "rolling_avg"),
        "repaired-windows",
    )
    log.info(
        "Repaired %d windows", live_table.upsert(repaired) if end_spans.ranges else 0
    )
    return repaired


def _explode_window_ends() -> Column:
    slot_start = F.unix_seconds(floor_timestamp("tick_timestamp", SLIDE_SECONDS))
    window_ends = [
        F.timestamp_seconds(slot_start + offset)
        for offset in range(SLIDE_SECONDS, WINDOW_SECONDS + 1, SLIDE_SECONDS)
    ]
    return F.explode(F.array(*window_ends))


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages hour by hour and return one row per late tick and missed window."""
    replay_run = ReplayRun(spark, data_dir)
    late_ticks = replay_run.table("late_ticks", LATE_TICKS)
    for messages in replay_run.hourly_deliveries():
        await_queries(start_late_ticks(messages, late_ticks, replay_run.run))
    return late_ticks.read()
