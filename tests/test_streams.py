"""Test streams across micro-batches, restarts and crashes. Single-batch results are checked against SQL elsewhere."""

from dataclasses import dataclass, replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotemill.operators import skew
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.plans.crosscheck_sql import WAREHOUSE
from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.sources.datasets import read_table, stream_dataset
from quotemill.sources.topics import FolderTopic, replay
from quotemill.streaming import (
    archive,
    boards,
    busiest,
    late,
    matching,
    per_tick,
    quotes,
    sessions,
    sliding,
    ticker,
)
from quotemill.streaming import crosscheck_sql as sql
from quotemill.streaming.intraday_mart import INTRADAY_MART, start_intraday_mart
from quotemill.streaming.runtime import (
    DEAD_LETTERS,
    ReplayRun,
    StreamRun,
    start_dead_letters,
    await_queries,
)
from quotemill.streaming.upkeep import table_compaction
from quotemill.ticks.crosscheck_sql import PARSED_MESSAGES
from tests.builders import (
    at,
    make_bar,
    make_df,
    make_message,
    lower_skew_thresholds,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

IN_ORDER = "message_id div 2500"
OUT_OF_ORDER = "pmod(xxhash64(message_id), 3)"


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A run that fails after writing a batch but before committing it to the checkpoint, forcing a replay."""

    def start(self, name, df, write, output_mode="append"):
        def write_and_crash(batch_df, batch):
            write(batch_df, batch)
            raise OSError("crashed on purpose")

        return super().start(name, df, write_and_crash, output_mode)


@pytest.fixture
def recording(spark, dirty_dir, monkeypatch):
    lower_skew_thresholds(monkeypatch)
    return ReplayRun(spark, dirty_dir)


def run_stream_with_crash(recording, df, batch_expr, start_stream, *stream_args):
    """Run a stream once per input batch, injecting a crash and restarting on the second batch."""
    for batch_index, _ in enumerate(replay(df, F.expr(batch_expr), recording.inbox)):
        source_df = stream_dataset(recording.spark, recording.inbox, df.schema)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="on purpose"):
                await_queries(
                    start_stream(
                        source_df,
                        *stream_args,
                        CrashingRun(recording.run.checkpoint, live=False),
                    )
                )
        await_queries(start_stream(source_df, *stream_args, recording.run))


def read_recorded_table(recording, name="tick_messages"):
    return read_table(recording.spark, recording.data_dir, name)


@pytest.mark.parametrize(
    ("start", "spec", "delivery", "expected"),
    [
        (
            per_tick.start_recent_means,
            per_tick.RECENT_MEANS,
            IN_ORDER,
            sql.RECENT_MEANS_SQL,
        ),
        (
            boards.start_quote_board,
            boards.QUOTE_BOARD,
            OUT_OF_ORDER,
            sql.QUOTE_BOARD_SQL,
        ),
        (
            boards.start_feed_health,
            boards.FEED_HEALTH,
            OUT_OF_ORDER,
            sql.FEED_HEALTH_SQL,
        ),
        (sessions.start_sessions, sessions.SESSIONS, IN_ORDER, sql.FEED_SESSIONS_SQL),
        (
            sessions.start_sessions,
            sessions.SESSIONS,
            OUT_OF_ORDER,
            sql.FEED_SESSIONS_SQL,
        ),
        (
            matching.start_matching,
            matching.MATCHES,
            OUT_OF_ORDER,
            sql.TICKS_WITH_MEANS_SQL,
        ),
        (
            start_dead_letters,
            DEAD_LETTERS,
            IN_ORDER,
            f"SELECT #1, #2, #3 FROM {PARSED_MESSAGES} WHERE NOT ok",
        ),
    ],
    ids=[
        "recent-means",
        "board",
        "health",
        "sessions",
        "late-sessions",
        "matching",
        "dead-letters",
    ],
)
def test_output_is_unaffected_by_batching_and_crashes(
    recording, start, spec, delivery, expected
):
    table = recording.table("output", spec)
    run_stream_with_crash(
        recording, read_recorded_table(recording), delivery, start, table
    )
    assert_matches_sql(table.read().drop("price_sum"), expected, recording.data_dir)


def test_alert_state_persists_across_restarts(recording):
    alerts = recording.table("alerts", per_tick.ALERTS)
    stored_prices_df = read_recorded_table(recording, "stored_prices")
    run_stream_with_crash(
        recording,
        read_recorded_table(recording),
        IN_ORDER,
        per_tick.start_price_alerts,
        stored_prices_df,
        alerts,
    )
    assert_matches_sql(alerts.read(), sql.PRICE_ALERTS_SQL, recording.data_dir)


def test_replayed_batch_emits_no_spurious_alerts(spark, recording):
    prices = {0: 110, 10: 111, 11: 100, 20: 90}
    messages_df = make_df(
        spark,
        "tick_messages",
        [
            make_message(message_id, "A", price, 0)
            for message_id, price in prices.items()
        ],
    )
    alerts = recording.table("alerts", per_tick.ALERTS)
    stored_prices_df = make_df(spark, "stored_prices", [make_bar("A", 0, 100.0)])
    run_stream_with_crash(
        recording,
        messages_df,
        "message_id div 10",
        per_tick.start_price_alerts,
        stored_prices_df,
        alerts,
    )
    assert collect_sorted_rows(alerts.read(), "message_id", "side") == [
        (0, "above"),
        (20, "below"),
    ]


@pytest.mark.parametrize(
    "limit", [0, skew.MAX_BROADCAST_BYTES], ids=["large-batches", "small-batches"]
)
def test_archive_deduplicates_resent_ticks_regardless_of_lateness(
    spark, recording, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    messages_df = read_recorded_table(recording)
    duplicated_df = messages_df.unionByName(
        messages_df.withColumn("message_id", F.col("message_id") + 1)
    )
    run_stream_with_crash(
        recording, duplicated_df, OUT_OF_ORDER, archive.start_archive, str(tmp_path)
    )
    assert_matches_sql(
        archive.read_archive(spark, str(tmp_path)),
        sql.TICK_ARCHIVE_SQL,
        recording.data_dir,
    )
    assert sorted(path.name for path in tmp_path.glob("tick*")) == [
        "tick_date=2026-04-01",
        "tick_date=2026-04-02",
    ]


def test_ingest_keeps_highest_response_id_regardless_of_arrival_order(recording):
    table = recording.table("quotes", quotes.INGESTED_QUOTES)
    quarantine = recording.table("quarantine", quotes.RESPONSE_QUARANTINE)
    responses_df = read_recorded_table(recording, "quote_responses")
    run_stream_with_crash(
        recording,
        responses_df,
        "-(response_id div 25)",
        quotes.start_quote_ingest,
        table,
        quarantine,
    )

    assert_matches_sql(table.read(), sql.INGESTED_QUOTES_SQL, recording.data_dir)
    failed_responses_df = responses_df.filter(
        "http_status IS NULL OR http_status >= 400"
    )
    http_errors_df = quarantine.read().filter("reason = 'http_error'")
    assert collect_sorted_rows(http_errors_df, "response_id") == collect_sorted_rows(
        failed_responses_df, "response_id"
    )
    assert {"not_json", "no_series", "bad_close"} <= {
        reason for (reason,) in collect_sorted_rows(quarantine.read(), "reason")
    }


def test_stale_correction_does_not_overwrite_newer_correction(spark, recording):
    table = recording.table("quotes", quotes.CORRECTED_QUOTES)
    quarantine = recording.table("quarantine", quotes.CORRECTION_QUARANTINE)
    table.append(
        read_recorded_table(recording, "stored_prices").withColumn(
            "correction_id", F.lit(None).cast("long")
        )
    )
    corrections_df = read_recorded_table(recording, "price_corrections")
    newest_first = "-(correction_id div 50)"
    run_stream_with_crash(
        recording,
        corrections_df,
        newest_first,
        quotes.start_corrections,
        table,
        quarantine,
    )

    assert_matches_sql(table.read(), sql.CORRECTED_QUOTES_SQL, recording.data_dir)
    assert (
        quarantine.read().count()
        == corrections_df.filter("symbol IS NULL OR date IS NULL").count()
    )


def test_late_tick_updates_only_open_windows(spark, recording, caplog):
    # After the first batch the watermark is at 20 s, which is the end of the late tick's first window.
    ticks = [
        make_message(0, "A", 10, 12),
        make_message(1, "B", 1, 80),
        make_message(10, "A", 30, 15),
        make_message(20, "A", 50, 35),
    ]
    table = recording.table("live", sliding.LIVE_MEANS)
    run_stream_with_crash(
        recording,
        make_df(spark, "tick_messages", ticks),
        "message_id div 10",
        sliding.start_sliding_means,
        table,
    )
    assert collect_sorted_rows(
        table.read().filter("symbol = 'A'"), "tick_timestamp", "rolling_avg"
    ) == [
        (at(20), 10.0),
        (at(30), 20.0),
        (at(40), 30.0),
        (at(50), 50.0),
        (at(60), 50.0),
    ]
    late_update_logs = [
        message for message in caplog.messages if "late updates" in message
    ]
    assert late_update_logs == [
        "Batch 1 dropped 1 late updates of windows that ended by 2026-04-01T14:00:20.000Z"
    ]


def test_log_appends_one_row_per_updated_window_per_trigger(spark, recording):
    messages_df = make_df(
        spark,
        "tick_messages",
        [make_message(0, "A", 10, 5), make_message(1, "A", 20, 25)],
    )
    table = recording.table("log", sliding.LIVE_LOG)
    run_stream_with_crash(
        recording, messages_df, "message_id", sliding.start_sliding_log, table
    )
    expected = [(10, 10.0), (20, 10.0), (30, 10.0), (30, 15.0), (40, 20.0), (50, 20.0)]
    assert collect_sorted_rows(table.read(), "tick_timestamp", "rolling_avg") == [
        (at(end), mean) for end, mean in expected
    ]


def test_late_tick_updates_both_bar_intervals_or_neither(spark, recording):
    ticks = [
        make_message(0, "A", 5, 200),
        make_message(1, "A", 7, 10),
        make_message(2, "A", 6, 400),
        make_message(3, "A", 99, 20),
    ]
    table = recording.table("bars", boards.BARS)
    messages_df = make_df(spark, "tick_messages", ticks)
    run_stream_with_crash(
        recording, messages_df, "message_id", boards.start_minute_bars, table
    )
    assert collect_sorted_rows(
        table.read(), "minutes", "bar_start", "open", "close", "n_ticks"
    ) == [
        (1, at(0), 7.0, 7.0, 1),
        (1, at(180), 5.0, 5.0, 1),
        (1, at(360), 6.0, 6.0, 1),
        (5, at(0), 7.0, 5.0, 2),
        (5, at(300), 6.0, 6.0, 1),
    ]


def test_finds_all_heavy_hitters_with_few_counters(spark, recording):
    symbols = ["EARLY"] * 150 + [
        f"S{i % 300}" if i % 8 else "STEADY" for i in range(1_000)
    ]
    messages_df = make_df(
        spark,
        "tick_messages",
        [make_message(i, symbol, 1, 0) for i, symbol in enumerate(symbols)],
    )
    summary = recording.table("summary", busiest.HEAVY_HITTER_SUMMARY)
    n_counters = 20
    run_stream_with_crash(
        recording,
        messages_df,
        "message_id div 300",
        lambda df, run: busiest.start_heavy_hitters(df, summary, run, n_counters),
    )

    heavy_hitters = collect_sorted_rows(
        busiest.get_heavy_hitters(summary.read(), share=0.1)
    )
    assert summary.read().count() <= n_counters
    assert [(symbol, total) for symbol, _, total in heavy_hitters] == [
        ("EARLY", len(symbols)),
        ("STEADY", len(symbols)),
    ]
    assert all(
        0 < symbols.count(symbol) - estimate <= len(symbols) / n_counters
        for symbol, estimate, _ in heavy_hitters
    )


def test_latest_offset_is_resolved_only_on_first_start(spark, recording):
    topic = FolderTopic(recording.inbox)
    board = recording.table("board", boards.QUOTE_BOARD)
    for i, symbol in enumerate(["BEFORE", "WHILE_STOPPED"]):
        topic.publish(make_df(spark, "tick_messages", [make_message(i, symbol, 1, 0)]))
        await_queries(
            boards.start_quote_board(
                topic.subscribe(spark, recording.run.checkpoint), board, recording.run
            )
        )
    assert collect_sorted_rows(board.read(), "symbol") == [("WHILE_STOPPED",)]


def test_stream_with_new_checkpoint_can_reuse_existing_table(
    spark, recording, tmp_path
):
    topic = FolderTopic(recording.inbox)
    board = recording.table("board", boards.QUOTE_BOARD)
    for i, price in enumerate([1.0, 2.0]):
        topic.publish(make_df(spark, "tick_messages", [make_message(i, "A", price, i)]))
        run = StreamRun(str(tmp_path / str(i)), live=False)
        await_queries(
            boards.start_quote_board(
                topic.subscribe(spark, run.checkpoint, "earliest"), board, run
            )
        )
    assert collect_sorted_rows(board.read(), "price", "n_ticks") == [(2.0, 2)]


def test_single_trigger_log_matches_live_table(spark, data_dir):
    assert_matches_sql(
        sliding.stream_live_append_log(spark, data_dir), sql.LIVE_MEANS_SQL, data_dir
    )


def test_live_stream_triggers_every_ten_seconds_until_drained(spark, recording):
    topic = FolderTopic(recording.inbox)
    log_table = recording.table("log", sliding.LIVE_LOG)
    for i in range(3):
        topic.publish(
            make_df(spark, "tick_messages", [make_message(i, f"S{i}", 1, 0)]).coalesce(
                1
            )
        )
    rate_limited_df = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(topic.path)
    )
    query = sliding.start_sliding_log(
        rate_limited_df, log_table, replace(recording.run, live=True)
    )
    query.processAllAvailable()
    query.stop()
    # The first batch starts immediately; later batches align to ten-second wall-clock boundaries.
    start_times = [
        datetime.fromisoformat(progress.timestamp)
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert (
        start_times[2].timestamp() % 10 < 1
        and 10 <= (start_times[2] - start_times[0]).total_seconds() < 21
    )
    assert log_table.read().count() == 9


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sliding.stream_sliding_avg, sql.LIVE_MEANS_SQL),
        (sliding.stream_sliding_avg_restarts, sql.LIVE_MEANS_AFTER_RESTARTS_SQL),
        (sliding.stream_live_append_log, sql.LIVE_MEANS_SQL),
        (boards.stream_minute_bars, sql.MINUTE_BARS_SQL),
    ],
    ids=["means", "restarts", "log", "bars"],
)
def test_first_batch_does_not_drop_pre_epoch_ticks_as_late(
    spark, tmp_path, query, expected
):
    pre_epoch_offset = (datetime(1969, 12, 31, 12) - at(0)).total_seconds()
    data_dir = write_tables(
        tmp_path,
        {
            "tick_messages": [
                make_message(0, "A", 1, pre_epoch_offset),
                make_message(1, "A", 2, 0),
            ]
        },
    )
    assert assert_matches_sql(query(spark, data_dir), expected, data_dir) >= 4


def test_late_tick_counts_reconcile_and_repair_restores_all_windows(recording):
    live_table = recording.table("live", sliding.LIVE_MEANS)
    late_table = recording.table("late", late.LATE_TICKS)

    def start_stream(stream_df, run):
        return sliding.start_sliding_means(stream_df, live_table, run, late_table)

    run_stream_with_crash(
        recording, read_recorded_table(recording), OUT_OF_ORDER, start_stream
    )
    ticks_df, (n_counted,) = (
        extract_valid_ticks(read_recorded_table(recording)),
        live_table.read().agg(F.sum("n_ticks")).first(),
    )
    assert 3 * ticks_df.count() - n_counted == late_table.count() > 0
    for _ in range(2):
        late.repair_windows(live_table, late_table.read(), ticks_df)
        assert_matches_sql(
            live_table.read().select(*sliding.LIVE_COLUMNS),
            sql.LIVE_MEANS_SQL,
            recording.data_dir,
        )

    repaired_version = live_table.version()
    assert late.repair_windows(
        live_table, late_table.read().limit(0), ticks_df
    ).isEmpty()
    assert live_table.version() == repaired_version


def test_intraday_mart_is_unaffected_by_arrival_order_and_crashes(recording):
    mart = recording.table("mart", INTRADAY_MART)
    stored_prices_df = read_recorded_table(recording, "stored_prices")
    run_stream_with_crash(
        recording,
        read_recorded_table(recording),
        OUT_OF_ORDER,
        start_intraday_mart,
        stored_prices_df,
        mart,
    )
    assert_matches_sql(
        mart.read().drop("tick_timestamp", "message_id"),
        sql.INTRADAY_MART_SQL,
        recording.data_dir,
    )


def test_console_prints_every_tick_in_arrival_order(spark, recording, capsys):
    tz_offset_message = (
        3,
        at(0),
        b'{"price": 1234.567, "symbol": "B", "timestamp": "2026-04-01T16:00:00.5\\u002b02:00"}',
    )
    ticks = [
        make_message(20, "A", 30, 0),
        tz_offset_message,
        make_message(1, "A", 10, 9),
        (2, at(0), b"junk"),
        make_message(11, "A", 11, 5),
    ]
    lines_table = recording.table("printed", ticker.TICKER_LINES)

    def start_stream(stream_df, run):
        return ticker.start_ticker(stream_df, lines_table, run, ticker.to_console)

    run_stream_with_crash(
        recording,
        make_df(spark, "tick_messages", ticks),
        "message_id div 10",
        start_stream,
    )
    expected_lines = [
        "[2026-04-01T14:00:09] A: price=10.00 rolling_avg(1 ticks)=10.00",
        "[2026-04-01T16:00:00.5+02:00] B: price=1234.57 rolling_avg(1 ticks)=1234.57",
        "[2026-04-01T14:00:05] A: price=11.00 rolling_avg(2 ticks)=10.50",
        "[2026-04-01T14:00:00] A: price=30.00 rolling_avg(3 ticks)=17.00",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    assert collect_sorted_rows(lines_table.read(), "line_number", "line") == list(
        enumerate(expected_lines, 1)
    )


def test_ticker_writes_text_log_by_default(spark, recording, capsys):
    messages_df = make_df(spark, "tick_messages", [make_message(1, "A", 10, 9)])
    run_stream_with_crash(
        recording,
        messages_df,
        "message_id div 10",
        ticker.start_ticker,
        recording.table("printed", ticker.TICKER_LINES),
    )
    assert capsys.readouterr().out == ""
    log_df = spark.read.text(
        f"{recording.run.checkpoint}/ticker-log", recursiveFileLookup=True
    )
    assert collect_sorted_rows(log_df) == [
        ("[2026-04-01T14:00:09] A: price=10.00 rolling_avg(1 ticks)=10.00",)
    ]


def test_text_log_writes_lines_exactly_once_in_order(recording, tmp_path):
    lines_table = recording.table("printed", ticker.TICKER_LINES)
    printer = ticker.make_text_log_printer(str(tmp_path))
    run_stream_with_crash(
        recording,
        read_recorded_table(recording),
        IN_ORDER,
        lambda df, run: ticker.start_ticker(df, lines_table, run, printer),
    )
    means_df = lines_table.read().select(
        "line_number", "message_id", "n_ticks", "rolling_avg"
    )
    select_list = "row_number() OVER (ORDER BY message_id) AS line_number, message_id, n_ticks, rolling_avg"
    assert_matches_sql(
        means_df,
        f"SELECT {select_list} FROM ({sql.RECENT_MEANS_SQL})",
        recording.data_dir,
    )
    log_text = "".join(
        path.read_text() for path in sorted(tmp_path.rglob("part-*.txt"))
    )
    assert log_text == "".join(
        f"{line}\n"
        for _, line in collect_sorted_rows(lines_table.read(), "line_number", "line")
    )


def test_compaction_merges_files_and_preserves_rows(spark, dirty_dir):
    expected = f"""
        SELECT table_name, symbol, count(*) AS n_rows, min(t) AS first_time, max(t) AS last_time, avg(v) AS mean_value
        FROM (
            SELECT 'warehouse' AS table_name, symbol, CAST(date AS TIMESTAMP) AS t, close AS v FROM {WAREHOUSE}
            UNION ALL SELECT 'live', symbol, tick_timestamp, rolling_avg FROM ({sql.LIVE_MEANS_SQL})
            UNION ALL SELECT 'archive', symbol, tick_timestamp, price FROM ({sql.TICK_ARCHIVE_SQL}))
        GROUP BY ALL"""
    summary_df = table_compaction(spark, dirty_dir)
    assert_matches_sql(
        summary_df.drop("files_before", "files_after"), expected, dirty_dir
    )
    assert summary_df.filter("files_after >= files_before").isEmpty()
