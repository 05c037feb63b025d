"""Test FolderTable and JdbcTable. JDBC tests use an in-memory Derby database embedded in the Spark JVM."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill.errors import BadInputError, ConcurrentWriteError, MissingDataError
from quotemill.sources import files, folder_table
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.jdbc import Database, JdbcTable
from quotemill.sources.tables import Batch, Partitioning
from quotemill.streaming.quotes import CORRECTED_QUOTES
from quotemill.streaming.sliding import LIVE_LOG, LIVE_MEANS
from tests.builders import at, make_bar, day, make_df, inject_first_attempt_failures
from tests.comparing import get_physical_plan, collect_sorted_rows

LAST_WRITE_WINS = replace(CORRECTED_QUOTES, newest_by=None)


@pytest.fixture(params=["folder", "database"])
def open_table(request, spark, tmp_path):
    """Return a factory that opens a new handle to the same table on each call."""
    if request.param == "folder":
        return lambda spec=LAST_WRITE_WINS: FolderTable(
            spark, str(tmp_path / "a table"), spec
        )
    database = Database("jdbc:derby:memory:tests;create=true", connections=2)
    table_name = f"t{uuid.uuid4().hex}"
    return lambda spec=LAST_WRITE_WINS: JdbcTable(spark, database, table_name, spec)


def make_quotes_df(spark, *rows):
    """Build a quotes DataFrame from (symbol, day offset, close, correction ID) tuples."""
    return make_df(
        spark, CORRECTED_QUOTES.schema, [(*make_bar(*row[:3]), row[3]) for row in rows]
    )


def read_closes(table):
    return [
        row[2] for row in collect_sorted_rows(table.read(), "symbol", "date", "close")
    ]


def test_upsert_replaces_matching_keys_and_preserves_other_rows(spark, open_table):
    assert read_closes(open_table()) == []
    assert (
        open_table().upsert(
            make_quotes_df(
                spark, ("A", 0, 1.0, None), ("A", 200, 2.0, None), ("B", 0, 3.0, None)
            )
        )
        == 3
    )
    updates_df = make_quotes_df(spark, ("A", 0, None, None), ("a", 0, 4.0, None))
    for _ in range(2):
        assert open_table().upsert(updates_df) == 2
        assert read_closes(open_table()) == [None, 2.0, 3.0, 4.0]
    assert open_table().count() == 4
    high_water_marks = collect_sorted_rows(open_table().maximum("date", per="symbol"))
    assert high_water_marks == [("A", day(200), 2), ("B", day(0), 1), ("a", day(0), 1)]


def test_older_version_does_not_overwrite_newer_version(spark, open_table):
    table = open_table(CORRECTED_QUOTES)
    table.append(
        make_quotes_df(spark, ("A", 0, 1.0, 5), ("B", 0, 2.0, 5), ("C", 0, 3.0, None))
    )
    table.upsert(
        make_quotes_df(spark, ("A", 0, 7.0, 4), ("B", 0, 8.0, 6), ("C", 0, 9.0, 1))
    )
    assert read_closes(table) == [1.0, 8.0, 9.0]


def test_replayed_batch_is_ignored(spark, open_table):
    assert (
        open_table().append(
            make_quotes_df(spark, ("A", 0, 1.0, None)), Batch("stream", 0)
        )
        == 1
    )
    assert (
        open_table().upsert(
            make_quotes_df(spark, ("A", 0, 2.0, None)), Batch("stream", 1)
        )
        == 1
    )
    assert (
        open_table().append(
            make_quotes_df(spark, ("A", 0, 1.0, None)), Batch("stream", 0)
        )
        == 0
    )
    assert (
        open_table().upsert(
            make_quotes_df(spark, ("A", 0, 3.0, None)), Batch("stream", 1)
        )
        == 0
    )
    assert read_closes(open_table()) == [2.0]

    assert (
        open_table().upsert(
            make_quotes_df(spark, ("A", 0, 4.0, None)), Batch("another stream", 0)
        )
        == 1
    )
    assert read_closes(open_table()) == [4.0]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.append(make_quotes_df(spark, ("A", 0, 1.0, None)))
    updates_df = make_quotes_df(
        spark, *[("A", day_offset, 5.0, None) for day_offset in range(50)]
    ).repartition(4)
    failing_df = updates_df.withColumn(
        "close", F.when(F.col("date") == day(49), F.raise_error("lost")).otherwise(5.0)
    )
    for write in (table.upsert, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert read_closes(open_table()) == [1.0]


def test_retried_tasks_write_and_count_rows_exactly_once(spark, open_table):
    df = make_quotes_df(
        spark, *[("A", i * 100, float(i), None) for i in range(12)]
    ).repartition(2)
    assert open_table().append(inject_first_attempt_failures(df)) == 12
    assert read_closes(open_table()) == list(range(12))


def test_view_reflects_later_writes(spark, open_table):
    view = open_table().view_name()
    open_table().upsert(make_quotes_df(spark, ("A", 0, 1.0, None)))
    assert spark.table(view).count() == 1


def test_log_table_keeps_duplicate_rows(spark, open_table):
    rows = [("A", 1.0, at(0))] * 3
    assert open_table(LIVE_LOG).append(make_df(spark, LIVE_LOG.schema, rows)) == 3
    assert collect_sorted_rows(open_table(LIVE_LOG).read()) == rows


def test_jdbc_table_quarantines_row_with_oversized_symbol(spark):
    database = Database("jdbc:derby:memory:tests;create=true")
    table = JdbcTable(spark, database, "long_symbols", LIVE_LOG)
    df = make_df(spark, LIVE_LOG.schema, [("A", 1.0, at(0)), ("Ö" * 5_000, 2.0, at(0))])
    assert [table.append(df, Batch("stream", 0)) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(table.read(), "symbol") == [("A",)]
    [(rejected,)] = collect_sorted_rows(
        spark.read.jdbc(database.url, "long_symbols_rejected")
    )
    assert "Ö" * 5_000 in rejected


@pytest.mark.parametrize(
    "change",
    [{"schema": LIVE_MEANS.schema}, {"key": []}, {"partitioning": Partitioning()}],
)
def test_folder_table_persists_spec_and_rejects_mismatch(spark, tmp_path, change):
    with pytest.raises(MissingDataError):
        FolderTable.open(spark, str(tmp_path))
    FolderTable(spark, str(tmp_path), CORRECTED_QUOTES).append(
        make_quotes_df(spark, ("A", 0, 1.0, None))
    )
    assert FolderTable.open(spark, str(tmp_path)).spec == CORRECTED_QUOTES
    with pytest.raises(BadInputError):
        FolderTable(spark, str(tmp_path), replace(CORRECTED_QUOTES, **change)).compact()


def test_timestamps_round_trip(spark, open_table):
    rows = [("A", at(0.000001), 1, 2.0), ("A", at(7_200), 3, 4.0)]
    open_table(LIVE_MEANS).upsert(make_df(spark, LIVE_MEANS.schema, rows))
    assert collect_sorted_rows(open_table(LIVE_MEANS).read()) == rows


def test_upsert_rewrites_no_files_and_compaction_rewrites_only_changed_partitions(
    spark, tmp_path
):
    table = FolderTable(spark, str(tmp_path), LAST_WRITE_WINS)
    table.append(
        make_quotes_df(
            spark, ("A", 0, 1.0, None), ("A", 400, 2.0, None), ("A", 401, 3.0, None)
        )
    )
    initial_snapshot_df = table.read()
    table.upsert(make_quotes_df(spark, ("A", 400, 7.0, None), ("A", 800, 8.0, None)))
    assert (table.unused_folders(), read_closes(table)) == ([], [1.0, 7.0, 3.0, 8.0])

    table.compact()
    assert [Path(folder).parent.name for folder in table.unused_folders()] == [
        "part=2027"
    ] * 2
    assert read_closes(table) == [1.0, 7.0, 3.0, 8.0]
    assert "Exchange" not in get_physical_plan(table.read())
    assert collect_sorted_rows(initial_snapshot_df, "close") == [(1.0,), (2.0,), (3.0,)]


@pytest.mark.parametrize(
    ("write", "expected"),
    [("upsert", [6.0]), ("append", [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])],
)
def test_auto_compaction_preserves_committed_batch_ids(
    spark, tmp_path, monkeypatch, write, expected
):
    monkeypatch.setattr(folder_table, "WRITES_PER_COMPACTION", 4)
    table = FolderTable(spark, str(tmp_path), LAST_WRITE_WINS)
    for batch_id in [*range(7), 6]:
        getattr(table, write)(
            make_quotes_df(spark, ("A", 0, float(batch_id), None)),
            Batch("stream", batch_id),
        )
    assert read_closes(table) == expected
    assert len(table.read().inputFiles()) <= 2


def test_writer_removes_only_its_own_superseded_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_table, "GRACE_SECONDS", 0)
    FolderTable(spark, str(tmp_path), LAST_WRITE_WINS).append(
        make_quotes_df(spark, ("A", 0, 0.0, None))
    )
    [previous_run_dir] = (tmp_path / "part=2026").iterdir()
    table = FolderTable(spark, str(tmp_path), LAST_WRITE_WINS)
    for close in (1.0, 2.0, 3.0, 4.0):
        previous_snapshot_df = table.read()
        table.replace(make_quotes_df(spark, ("A", 0, close, None)))
    assert (read_closes(table), collect_sorted_rows(previous_snapshot_df, "close")) == (
        [4.0],
        [(3.0,)],
    )
    assert (
        previous_run_dir.exists() and len(list((tmp_path / "part=2026").iterdir())) == 3
    )


def test_slower_concurrent_writer_fails_to_commit(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        FolderTable(spark, str(tmp_path), CORRECTED_QUOTES) for _ in range(2)
    )

    def inject_concurrent_commit(*args):
        monkeypatch.undo()
        fast_writer.append(make_quotes_df(spark, ("A", 0, 1.0, None)))
        files.create_json(*args)

    monkeypatch.setattr(files, "create_json", inject_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(make_quotes_df(spark, ("A", 0, 2.0, None)))
    assert read_closes(slow_writer) == [1.0]
