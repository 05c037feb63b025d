"""Sessionize each symbol's ticks by inactivity gap. The end of a session indicates a trading halt or feed outage.

Spark's session windows emit a session only after the watermark has closed it. Merging each batch into nearby
stored sessions instead exposes open sessions too, and lets a late tick merge two sessions.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import (
    SECONDS_PER_HOUR,
    periods_since_epoch,
    seconds_between,
)
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Batch, TableSpec, partition_by_period
from quotemill.streaming.runtime import ReplayRun, StreamRun, await_queries
from quotemill.streaming.spans import Spans
from quotemill.workspace import cached

SESSION_GAP_SECONDS = 60

PARTIAL_SESSION_SCHEMA = build_schema(
    symbol=STRING,
    first_tick=TIMESTAMP,
    last_tick=TIMESTAMP,
    n_ticks=LONG,
    price_sum=DOUBLE,
)
SESSION_KEY = ["symbol", "first_tick", "last_tick"]
SESSIONS = TableSpec(
    build_schema(PARTIAL_SESSION_SCHEMA, mean_price=DOUBLE),
    SESSION_KEY,
    partition_by_period("last_tick", SECONDS_PER_HOUR),
    deleted_if="n_ticks = 0",
)


def build_partial_sessions(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one partial session per symbol and minute. No gap within a minute can split a session."""
    partial_sessions = ticks.groupBy(
        "symbol", periods_since_epoch("tick_timestamp", SESSION_GAP_SECONDS)
    ).agg(
        F.min("tick_timestamp").alias("first_tick"),
        F.max("tick_timestamp").alias("last_tick"),
        F.count("*").alias("n_ticks"),
        F.sum("price").alias("price_sum"),
    )
    return partial_sessions.select(*PARTIAL_SESSION_SCHEMA.names)


def compute_session_changes(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return new and updated sessions, plus a tombstone (`n_ticks` = 0) for each stored session they supersede.

    Sessions merge if they overlap or are at most a minute apart. A symbol has at most two rows per minute, one new
    and one stored, so the size of its window partition is bounded by the time range.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("first_tick", "last_tick")
    max_previous_end = F.max("last_tick").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_sessions = (
        partial_sessions.withColumn("is_new", F.lit(True))
        .unionByName(
            stored_sessions.select(
                *PARTIAL_SESSION_SCHEMA.names, F.lit(False).alias("is_new")
            )
        )
        .withColumn(
            "after_silence",
            seconds_between(max_previous_end, "first_tick") > SESSION_GAP_SECONDS,
        )
        .withColumn("session", F.count_if("after_silence").over(symbol_window))
        .groupBy("symbol", "session")
        .agg(
            F.struct(
                F.min("first_tick").alias("first_tick"),
                F.max("last_tick").alias("last_tick"),
            ).alias("ends"),
            F.collect_list(
                F.when(~F.col("is_new"), F.struct("first_tick", "last_tick"))
            ).alias("stored_ends"),
            F.sum("n_ticks").alias("n_ticks"),
            F.sum("price_sum").alias("price_sum"),
            F.max("is_new").alias("is_changed"),
        )
    )
    changes = merged_sessions.filter("is_changed").withColumn(
        "key", F.explode(F.array_union(F.array("ends"), "stored_ends"))
    )
    n_ticks = (
        F.when(F.col("key") == F.col("ends"), F.col("n_ticks"))
        .otherwise(0)
        .alias("n_ticks")
    )
    return changes.select(
        "symbol",
        "key.*",
        n_ticks,
        "price_sum",
        F.expr("price_sum / n_ticks AS mean_price"),
    )


def start_sessions(
    messages: DataFrame, sessions: FolderTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the sessions table. Each batch reads the sessions near its ticks and upserts only those that change."""

    def write_batch(ticks: DataFrame, batch: Batch) -> int:
        with cached(build_partial_sessions(ticks)) as partial_sessions:
            scan_spans = Spans.of(
                partial_sessions, "first_tick", SESSION_GAP_SECONDS
            ).widened(SESSION_GAP_SECONDS, SESSION_GAP_SECONDS)
            if not scan_spans.ranges:
                return 0

            def filter_merge_candidates(stored_sessions: DataFrame) -> DataFrame:
                nearby_sessions = stored_sessions.filter(
                    scan_spans.meets("first_tick", "last_tick")
                )
                return nearby_sessions.join(
                    partial_sessions.select("symbol").distinct(), "symbol", "left_semi"
                )

            # A session that covers a tick may end in any later hourly partition; file statistics prune most of them.
            hour_partitions = range(
                scan_spans.ranges[0].start // SECONDS_PER_HOUR, sys.maxsize
            )
            return sessions.upsert(
                compute_session_changes(
                    partial_sessions,
                    sessions.read(hour_partitions, filter_merge_candidates),
                ),
                batch,
            )

    return run.start("sessions", extract_valid_ticks(messages), write_batch)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's recorded ticks. Session ends indicate trading halts and feed outages."""
    replay_run = ReplayRun(spark, data_dir)
    sessions = replay_run.table("sessions", SESSIONS)
    await_queries(start_sessions(replay_run.messages(), sessions, replay_run.run))
    return sessions.read().drop("price_sum")
