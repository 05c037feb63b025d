"""End-to-end tests for CLI commands and their exit codes."""

import re
from pathlib import Path

import pytest

from quotemill.catalog import QUERIES
from quotemill.cli import OTHER_STREAMS, TABLE_STREAMS, main
from quotemill.operators.indicators import with_indicators
from quotemill.plans.gold import GOLD_TABLE, create_gold_table
from quotemill.plans.models import MART
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.jdbc import Database, JdbcTable
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.quotes import INGESTED_QUOTES
from quotemill.streaming.sliding import LIVE_MEANS
from tests.builders import (
    at,
    make_bar,
    day,
    make_df,
    make_message,
    make_payload,
    make_raw_quote,
    write_tables,
)
from tests.comparing import collect_sorted_rows

JDBC_URL = "jdbc:derby:memory:cli;create=true"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces @ with a temporary directory containing small input tables."""
    body = make_payload((day(0), make_raw_quote("10")), (day(1), make_raw_quote("11")))
    tables = {
        "quote_responses": [(1, "a", at(0), 200, body), (2, "B", at(0), 503, None)],
        "price_corrections": [(*make_bar("A", 0, None), 1, at(0))],
        "price_ticks": [(1, "A", 10.0, at(1)), (2, "A", 20.0, at(11))],
    }
    write_tables(tmp_path, tables)
    return lambda command: main(command.replace("@", str(tmp_path)).split())


def test_pipeline_stages_run_individually(spark, run, tmp_path, capsys):
    assert run("load --lake @/lake --warehouse @/warehouse") == 1
    assert (
        run(
            "land --input @/quote_responses.parquet --landing @/landing --lake @/lake --strict"
        )
        == 1
    )
    for command in (
        "land --input @/quote_responses.parquet --landing @/landing --lake @/lake",
        "bronze --landing @/landing --lake @/lake --strict",
        "silver --lake @/lake",
        "gold --lake @/lake",
        "load --gold @/lake/gold --warehouse @/warehouse",
        "load --lake @/lake --warehouse @/warehouse --policy changed",
        "load --lake @/lake --warehouse @/warehouse --policy all",
        "check --warehouse @/warehouse",
        "compact @/warehouse",
        "gold --lake @/lake",
        "unused @/warehouse",
        "unused @/lake/gold",
    ):
        assert run(command) == 0
    unused_dirs = [
        re.search(r"part=\d+|snapshot-\d+", line)[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert unused_dirs == ["part=2026", "part=2026", "snapshot-1"]
    warehouse = FolderTable(spark, str(tmp_path / "warehouse"), GOLD_TABLE)
    assert collect_sorted_rows(warehouse.read(), "date", "daily_return_pct") == [
        (day(0), None),
        (day(1), 10.0),
    ]


def test_failed_quality_check_fails_daily_run_without_rolling_back_load(spark, run):
    target_options = f"--lake @/lake --warehouse daily_prices --jdbc-url {JDBC_URL}"
    assert run(f"restate --input @/price_corrections.parquet {target_options}") == 0
    assert (
        run(
            f"daily --input @/quote_responses.parquet --landing @/landing {target_options}"
        )
        == 1
    )
    warehouse = JdbcTable(spark, Database(JDBC_URL), "daily_prices", GOLD_TABLE)
    assert collect_sorted_rows(warehouse.read(), "date", "close") == [
        (day(0), None),
        (day(1), 11.0),
    ]

    assert run(f"check --warehouse daily_prices --jdbc-url {JDBC_URL}") == 1
    mart_df = spark.read.jdbc(JDBC_URL, MART.view)
    assert (mart_df.columns, mart_df.count()) == (MART.columns, 2)


def test_replay_and_daily_run_from_landed_files_table_succeed(run):
    assert (
        run(
            "replay --input @/quote_responses.parquet --lake @/lake --warehouse @/warehouse"
        )
        == 0
    )
    assert (
        run(
            "daily --landing @/landed_files.parquet --lake @/lake --warehouse @/warehouse"
        )
        == 0
    )


@pytest.mark.parametrize("job", [*TABLE_STREAMS, *OTHER_STREAMS])
def test_compaction_preserves_streaming_output(spark, run, tmp_path, job):
    create_gold_table(
        make_df(spark, "stored_prices", [make_bar("A", 0, 10.0)]),
        str(tmp_path / "warehouse"),
    )
    options = "--topic @/topic --output @/output --checkpoint @/checkpoint --rejects @/rejects --warehouse @/warehouse"
    for ticks in (
        [make_message(0, "A", 20, 1), make_message(1, "A", 21, 100)],
        [make_message(2, "A", 5, 2), make_message(3, "A", 6, 111)],
    ):
        FolderTopic(str(tmp_path / "topic")).publish(
            make_df(spark, "tick_messages", ticks)
        )
        assert run(f"stream {job} {options} --start earliest --once") == 0
    table = FolderTable.open(spark, str(tmp_path / "output"))
    rows_before = collect_sorted_rows(table.read())
    assert run("compact @/output") == 0
    assert collect_sorted_rows(table.read()) == rows_before != []
    assert len(table.read().inputFiles()) == table.n_files() == 1


def test_load_changed_recomputes_indicators_using_stored_history(spark, run, tmp_path):
    quotes = [make_bar("A", day_offset, 100.0 + day_offset) for day_offset in range(80)]
    warehouse = create_gold_table(
        make_df(spark, "stored_prices", quotes), str(tmp_path / "warehouse")
    )
    for batch_name, expected_version in (("same", 1), ("corrected", 2)):
        with_indicators(make_df(spark, "stored_prices", quotes[30:40])).write.parquet(
            str(tmp_path / batch_name)
        )
        assert (
            run(f"load --gold @/{batch_name} --warehouse @/warehouse --policy changed")
            == 0
        )
        assert warehouse.version().number == expected_version
        assert collect_sorted_rows(warehouse.read()) == collect_sorted_rows(
            with_indicators(make_df(spark, "stored_prices", quotes))
        )
        quotes[38] = make_bar("A", 38, 50.0)


def test_stream_and_backfill_write_same_results_to_jdbc(spark, run):
    target_options = f"--output live_means --jdbc-url {JDBC_URL}"
    live_table = JdbcTable(spark, Database(JDBC_URL), "live_means", LIVE_MEANS)
    run("publish --input @/price_ticks.parquet --topic @/topic")
    for command in (
        f"stream sliding-means --topic @/topic --checkpoint @/state --rejects @/bad --start earliest --once {target_options}",
        f"refill --input @/price_ticks.parquet {target_options}",
    ):
        assert run(command) == 0
        assert [row[3] for row in collect_sorted_rows(live_table.read())] == [
            10.0,
            15.0,
            15.0,
            20.0,
        ]


def test_follow_command_ingests_responses_into_quote_table(spark, run, tmp_path):
    options = "--input @/quote_responses.parquet --output @/quotes --checkpoint @/checkpoint --rejects @/rejects"
    assert run(f"follow quote_responses {options} --once") == 0
    assert (
        FolderTable(spark, str(tmp_path / "quotes"), INGESTED_QUOTES).read().count()
        == 2
    )


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` in", guide, re.MULTILINE)) == sorted(QUERIES)


def test_query_command_prints_or_saves_results(spark, run, tmp_path, capsys):
    assert run("query fetch_run_report --data @") == 0
    assert "failed" in capsys.readouterr().out
    assert run("query fetch_run_report --data @ --save @/report") == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2
