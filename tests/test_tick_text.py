"""Test the tick jobs that produce text output: published messages and ticker lines."""

import json
from collections import defaultdict
from statistics import fmean

import pytest

from quotemill.operators.parsing import extract_valid_ticks
from quotemill.sources.datasets import read_table
from quotemill.sources.topics import FolderTopic
from quotemill.ticks.backfill import tick_last10_backfill
from quotemill.ticks.crosscheck_sql import COMPLETE_TICKS, PARSED_MESSAGES
from quotemill.ticks.feed import decode, publish, publish_ticks
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    read_snapshot,
    table_to_tuples,
)


def load_complete_ticks(data_dir):
    return table_to_tuples(
        run_sql(
            f"SELECT * EXCLUDE (date) FROM {COMPLETE_TICKS} ORDER BY tick_id", data_dir
        )
    )


def test_published_ticks_round_trip(spark, data_dir, tmp_path):
    ticks_df = read_table(spark, data_dir, "price_ticks")
    expected = load_complete_ticks(data_dir)
    topic = FolderTopic(str(tmp_path))
    assert publish(ticks_df, topic) == (len(expected), ticks_df.count() - len(expected))
    assert collect_sorted_rows(extract_valid_ticks(topic.read(spark))) == expected


def test_message_has_expected_json_fields_in_order(spark, data_dir):
    published_rows = collect_sorted_rows(publish_ticks(spark, data_dir))
    for (tick_id, symbol, price, timestamp), row in zip(
        load_complete_ticks(data_dir), published_rows, strict=True
    ):
        expected_fields = [
            ("symbol", symbol),
            ("price", price),
            ("timestamp", timestamp.isoformat()),
        ]
        assert list(json.loads(row[1]).items()) == expected_fields
        assert (row[0], *row[2:]) == (tick_id, symbol, price, timestamp.isoformat())


def test_dead_letters_preserve_raw_bytes(spark, dirty_dir, tmp_path):
    decode(read_table(spark, dirty_dir, "tick_messages"), str(tmp_path))
    invalid_messages_sql = (
        f"SELECT message_id, arrived_at, value FROM {PARSED_MESSAGES} WHERE NOT ok"
    )
    assert (
        assert_matches_sql(
            read_snapshot(spark, tmp_path), invalid_messages_sql, dirty_dir
        )
        > 0
    )


def test_ticker_lines_match_single_process_replay(spark, data_dir):
    prices_by_symbol = defaultdict(list)
    backfill_rows = collect_sorted_rows(tick_last10_backfill(spark, data_dir))
    for (tick_id, symbol, price, timestamp), row in zip(
        load_complete_ticks(data_dir), backfill_rows, strict=True
    ):
        prices_by_symbol[symbol].append(price)
        recent_prices = prices_by_symbol[symbol][-10:]
        assert row[:5] == (
            tick_id,
            symbol,
            price,
            len(recent_prices),
            pytest.approx(fmean(recent_prices), abs=1e-9),
        )
        prefix = f"[{timestamp.isoformat()}] {symbol}: price={price:.2f} rolling_avg({len(recent_prices)} ticks)="
        assert row[5] in {
            f"{prefix}{fmean(recent_prices) + epsilon:.2f}" for epsilon in (-1e-9, 1e-9)
        }
