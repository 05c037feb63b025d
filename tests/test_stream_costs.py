"""Test that the rows a micro-batch reads and writes scale with the batch size, not the size of the history."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.functions.messages import encode_tick
from quotemill.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.topics import FolderTopic
from quotemill.streaming import archive, matching, per_tick, sessions
from quotemill.streaming.runtime import ReplayRun, await_queries
from tests.builders import MARKET_OPEN, make_bar, make_df, make_message

N_TICKS = 100_000


def recent_means(recording, messages):
    return per_tick.start_recent_means(
        messages, recording.table("output", per_tick.RECENT_MEANS), recording.run
    )


def alerts(recording, messages):
    stored_prices_df = make_df(
        recording.spark, "stored_prices", [make_bar("S1", 0, 10.0)]
    )
    return per_tick.start_price_alerts(
        messages,
        stored_prices_df,
        recording.table("output", per_tick.ALERTS),
        recording.run,
    )


def feed_sessions(recording, messages):
    return sessions.start_sessions(
        messages, recording.table("output", sessions.SESSIONS), recording.run
    )


def matches(recording, messages):
    return matching.start_matching(
        messages, recording.table("output", matching.MATCHES), recording.run
    )


def tick_archive(recording, messages):
    return archive.start_archive(messages, f"{recording.folder}/output", recording.run)


@pytest.mark.parametrize(
    ("start", "n_symbols", "most_read", "most_written"),
    [
        (recent_means, N_TICKS, 1, 4),
        (alerts, N_TICKS, 1, 2),
        (feed_sessions, 100, 9, 9),
        (matches, 10, 30, 20),
        (tick_archive, 100, 3 * SECONDS_PER_MINUTE, 3),
    ],
)
def test_io_is_bounded_for_on_time_late_and_day_old_ticks(
    spark, monkeypatch, start, n_symbols, most_read, most_written
):
    recording = ReplayRun(spark, "")
    topic = FolderTopic(recording.inbox)

    def publish_and_process(messages):
        topic.publish(messages)
        await_queries(
            start(
                recording, topic.subscribe(spark, recording.run.checkpoint, "earliest")
            )
        )

    epoch_seconds = F.unix_seconds(F.lit(f"{MARKET_OPEN}Z").cast("timestamp")) - F.col(
        "id"
    )
    payload = encode_tick(
        F.concat(F.lit("S"), F.col("id") % n_symbols),
        F.lit(10.0),
        F.timestamp_seconds(epoch_seconds),
    )
    publish_and_process(
        spark.range(N_TICKS).select(
            F.col("id").alias("message_id"), payload.cast("binary").alias("value")
        )
    )

    row_counts = Counter()
    original_read = FolderTable.read
    original_write = FolderTable._write

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        row_counts["read"] += df.count()
        return df

    def write_spy(*args):
        segments, n_rows = original_write(*args)
        row_counts["written"] += n_rows
        return segments, n_rows

    monkeypatch.setattr(FolderTable, "read", read_spy)
    monkeypatch.setattr(FolderTable, "_write", write_spy)
    ticks = [
        make_message(N_TICKS + i, "S1", 20, -age)
        for i, age in enumerate([0, 40 * SECONDS_PER_MINUTE, SECONDS_PER_DAY])
    ]
    publish_and_process(make_df(spark, "tick_messages", ticks))
    assert (
        0 < row_counts["read"] <= most_read
        and 0 < row_counts["written"] <= most_written
    )
