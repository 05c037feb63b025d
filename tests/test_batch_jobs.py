"""Tests for batch job output files, reports and input validation. Results are checked against SQL elsewhere."""

import json
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill.errors import BadInputError
from quotemill.operators.indicators import with_indicators
from quotemill.plans import catch_up, daily_run, models
from quotemill.plans.bronze import SYMBOL_LIST, bad_quotes, build_bronze
from quotemill.plans.crosscheck_sql import CATCH_UP_SQL
from quotemill.plans.daily_run import DailyRun, Lake
from quotemill.plans.export import export_sorted
from quotemill.plans.gold import create_gold_table, append_gold_increment, restate_gold
from quotemill.plans.ingest import IngestReport, land_responses
from quotemill.plans.silver import (
    build_silver,
    read_silver_quotes,
    read_stored_quotes,
    to_silver,
)
from quotemill.plans.warehouse import (
    QUOTE_TABLE,
    LoadReport,
    load_changed,
    load_newer,
    merge_all,
    create_warehouse,
)
from quotemill.quality.incoming import find_missing_returns
from quotemill.schemas import GOLD_SCHEMA, QUOTE_SCHEMA
from quotemill.sources.datasets import (
    LayerReport,
    get_current_snapshot,
    read_dataset,
    read_table,
)
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.landing import read_landing_folder
from tests.builders import at, make_bar, day, make_df, make_payload, make_raw_quote
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    read_snapshot,
    table_to_tuples,
)

VALID_PAYLOAD = make_payload(
    (day(1), make_raw_quote("11")), (day(0), make_raw_quote("10"))
)


def gold(spark, *bars):
    return with_indicators(make_df(spark, QUOTE_SCHEMA, bars))


def read_rows_in_file_order(spark, dataset_path: Path, *columns: str) -> list[tuple]:
    paths = sorted(
        Path(get_current_snapshot(spark, str(dataset_path))).glob("*.parquet")
    )
    return [
        row
        for path in paths
        for row in table_to_tuples(pq.read_table(path).select(columns))
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_gold_table(
        make_df(spark, QUOTE_SCHEMA, [make_bar("A", 0, 10.0), make_bar("A", 1, 11.0)]),
        str(tmp_path / "warehouse"),
    )


def test_landing_overwrites_files_only_with_accepted_responses(spark, tmp_path):
    landing_path = tmp_path / "landing"
    audit_path = str(tmp_path / "audit")
    first_batch = [
        (1, "A", at(0), 200, make_payload()),
        (2, "B", at(0), 200, make_payload()),
    ]
    second_batch = [
        (3, "a", at(1), 200, VALID_PAYLOAD),
        (4, "B", at(1), 500, VALID_PAYLOAD),
        (5, "B", at(2), 200, "{}"),
    ]
    for responses in (first_batch, second_batch):
        land_responses(
            make_df(spark, "quote_responses", responses), str(landing_path), audit_path
        )

    contents = {path.name: path.read_text() for path in landing_path.iterdir()}
    assert contents == {
        "a_daily_raw.json": VALID_PAYLOAD,
        "b_daily_raw.json": make_payload(),
    }
    assert collect_sorted_rows(
        read_snapshot(spark, f"{audit_path}/rejected_responses"),
        "response_id",
        "symbol",
        "body",
        "verdict",
    ) == [
        (4, "B", VALID_PAYLOAD, "http_error"),
        (5, "B", "{}", "bad_payload"),
    ]


def test_strict_landing_fails_before_writing_files(spark, tmp_path):
    responses_df = make_df(
        spark,
        "quote_responses",
        [(1, "A", at(0), 200, VALID_PAYLOAD), (2, "B", at(0), None, None)],
    )
    with pytest.raises(BadInputError):
        land_responses(
            responses_df,
            str(tmp_path / "landing"),
            str(tmp_path / "audit"),
            strict=True,
        )
    assert not (tmp_path / "landing").exists()


def test_unsafe_symbols_round_trip_without_path_traversal(spark, tmp_path):
    symbols = [
        "../up",
        "/root",
        "",
        ".x",
        "a:b",
        "a*[b]",
        "50%",
        "%2f",
        "a+b c",
        "Ö.İ",
        "L/" * 300,
        "é" * 200,
    ]
    body = '{"Time Series (Daily)": {}, "Note": "größer"}'
    responses_df = make_df(
        spark,
        "quote_responses",
        [(n, symbol, at(0), 200, body) for n, symbol in enumerate(symbols)],
    )
    landing_path = str(tmp_path / "only this" / "landing")
    assert land_responses(
        responses_df, landing_path, str(tmp_path / "audit")
    ) == IngestReport(len(symbols), 0)

    receipts_df = read_snapshot(spark, tmp_path / "audit" / "receipts")
    file_names = [f"{symbol.lower()}_daily_raw.json" for symbol in symbols]
    assert_rows(
        receipts_df.select("file_name", "size_bytes"),
        [(name, len(body.encode())) for name in file_names],
    )
    assert_rows(
        read_landing_folder(spark, landing_path), [(name, body) for name in file_names]
    )
    assert [path.name for path in (tmp_path / "only this").iterdir()] == ["landing"]


def test_bronze_sorts_output_and_quarantines_invalid_records(spark, tmp_path):
    landed_files = [
        ("b_daily_raw.json", VALID_PAYLOAD),
        (
            "a_daily_raw.json",
            make_payload((day(1), make_raw_quote()), (day(0), make_raw_quote("n/a"))),
        ),
        ("c_daily_raw.json", "{"),
        ("d_weekly_raw.json", "{"),
    ]
    bronze_path = tmp_path / "bronze"
    quarantine_path = str(tmp_path / "quarantine")
    assert build_bronze(
        make_df(spark, "landed_files", landed_files), str(bronze_path), quarantine_path
    ) == LayerReport(5, 3, 2)
    assert collect_sorted_rows(
        read_snapshot(spark, quarantine_path), "symbol", "reason"
    ) == [("A", "bad_close"), ("C", "not_json")]
    assert read_rows_in_file_order(spark, bronze_path / SYMBOL_LIST, "symbol") == [
        ("A",),
        ("B",),
    ]

    with pytest.raises(BadInputError):
        build_bronze(
            make_df(spark, "landed_files", landed_files[1:]),
            str(bronze_path),
            quarantine_path,
            strict=True,
        )
    assert read_rows_in_file_order(spark, bronze_path, "symbol", "date") == [
        ("A", day(1)),
        ("B", day(0)),
        ("B", day(1)),
    ]


def test_silver_row_counts_reconcile_and_transform_is_idempotent(
    spark, dirty_dir, tmp_path
):
    bronze_df = read_table(spark, dirty_dir, "bronze_prices")
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    report = build_silver(bronze_df, silver_path, quarantine_path)
    silver_df = read_dataset(spark, silver_path, QUOTE_SCHEMA)
    n_quarantined = sum(
        row[0]
        for row in collect_sorted_rows(read_snapshot(spark, quarantine_path), "copies")
    )
    assert report == LayerReport(bronze_df.count(), silver_df.count(), n_quarantined)
    assert collect_sorted_rows(to_silver(silver_df)) == collect_sorted_rows(silver_df)


def test_silver_casts_strings_and_nulls_invalid_values(spark):
    schema = ", ".join(f"{name} string" for name in QUOTE_SCHEMA.names)
    bronze_df = make_df(
        spark,
        schema,
        [("A", "2026-01-01", "1", "x", "NaN", "2.5", "7"), ("A", "soon", *"11111")],
    )
    assert collect_sorted_rows(to_silver(bronze_df)) == [
        ("A", day(0), 1.0, None, None, 2.5, 7)
    ]


def test_load_newer_skips_corrections_and_is_idempotent(spark, warehouse, tmp_path):
    incoming_df = gold(
        spark,
        make_bar("A", 0, 10.0),
        make_bar("A", 1, 99.0),
        make_bar("A", 2, nan),
        make_bar("B", 0, 5.0),
    )
    assert load_newer(warehouse, incoming_df) == LoadReport(
        loaded=2, skipped=2, table_rows=4
    )
    assert [
        row[2]
        for row in collect_sorted_rows(warehouse.read(), "symbol", "date", "close")
    ] == [10.0, 11.0, None, 5.0]

    paths_before = sorted(tmp_path.rglob("*"))
    assert load_newer(warehouse, incoming_df) == LoadReport(
        loaded=0, skipped=4, table_rows=4
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("extra", [make_bar("B", 0, 2.0), make_bar(None, 0, 2.0)])
def test_merge_rejects_duplicate_or_null_keys(spark, warehouse, extra):
    with pytest.raises(BadInputError):
        merge_all(warehouse, gold(spark, make_bar("B", 0, 1.0), extra))
    assert warehouse.read().count() == 2


def test_load_changed_is_idempotent(spark, dirty_dir, tmp_path):
    table = FolderTable(spark, str(tmp_path), QUOTE_TABLE)
    table.append(read_table(spark, dirty_dir, "stored_prices"))
    assert not load_changed(table, read_silver_quotes(spark, dirty_dir)).isEmpty()
    assert load_changed(table, read_silver_quotes(spark, dirty_dir)).isEmpty()


def test_incremental_and_restated_gold_matches_full_recomputation(
    spark, dirty_dir, tmp_path
):
    table = create_gold_table(
        read_stored_quotes(spark, dirty_dir), str(tmp_path / "gold")
    )
    assert not append_gold_increment(
        table, read_silver_quotes(spark, dirty_dir)
    ).isEmpty()
    assert append_gold_increment(table, read_silver_quotes(spark, dirty_dir)).isEmpty()

    corrections_df = read_table(spark, dirty_dir, "price_corrections")
    quarantine_path = str(tmp_path / "quarantine")
    restate_gold(table, corrections_df, quarantine_path)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        with_indicators(table.read().select(*QUOTE_SCHEMA.names))
    )
    assert (
        read_snapshot(spark, quarantine_path).count()
        == corrections_df.filter("symbol IS NULL OR date IS NULL").count()
        > 0
    )


def test_silver_and_gold_log_schema_and_ten_row_preview(spark, tmp_path, caplog):
    bronze_df = make_df(
        spark,
        QUOTE_SCHEMA,
        [make_bar("A", day_offset, 1.0) for day_offset in range(15)],
    )
    with caplog.at_level("INFO", "quotemill"):
        build_silver(bronze_df, f"{tmp_path}/silver", f"{tmp_path}/quarantine")
        Lake(spark, str(tmp_path)).build_gold()
    previews = [
        message.splitlines() for message in caplog.messages if "struct<" in message
    ]
    assert [lines[0] for lines in previews] == [
        f"Silver: {QUOTE_SCHEMA.simpleString()}",
        f"Gold: {GOLD_SCHEMA.simpleString()}",
    ]
    assert [[line[:12] for line in lines[1:]] for lines in previews] == [
        ["A | 2026-01-"] * 10
    ] * 2


def test_flags_non_null_return_on_first_day(spark):
    truncated_df = gold(spark, make_bar("A", 0, 1.0), make_bar("A", 1, 2.0)).filter(
        "previous_close IS NOT NULL"
    )
    assert collect_sorted_rows(find_missing_returns(truncated_df)) == [
        ("A", day(1), None, "return_on_first_day")
    ]


def test_models_reflect_warehouse_updates_and_report_all_failed_tests(spark, warehouse):
    models.publish_models(spark, warehouse)
    assert models.failed_tests(spark) == []

    warehouse.append(gold(spark, make_bar("A", 1, 5.0, None)))
    assert [spark.table(model.view).count() for model in models.MODELS] == [3, 3, 3]
    assert sorted(models.failed_tests(spark)) == [
        "not_null(volume) on staging",
        "unique(symbol,date) on fact",
        "unique(symbol,date) on staging",
    ]


def test_models_are_visible_and_reflect_writes_across_sessions(spark, warehouse):
    publisher_session, loader_session, dashboard_session = (
        spark.newSession() for _ in range(3)
    )
    models.publish_models(
        publisher_session, FolderTable.open(publisher_session, warehouse.path)
    )
    assert [dashboard_session.table(model.view).count() for model in models.MODELS] == [
        2,
        2,
        2,
    ]

    table = FolderTable.open(loader_session, warehouse.path)
    for close in (7.0, 8.0):
        table.upsert(
            gold(loader_session, make_bar("A", 1, close), make_bar("NEW", 0, close))
        )
        assert collect_sorted_rows(
            dashboard_session.table(models.FACT.view)
        ) == collect_sorted_rows(table.read())
    table.compact()
    assert [
        session.table(model.view).count()
        for session in (loader_session, dashboard_session)
        for model in models.MODELS
    ] == [3] * 6


def test_rejects_double_encoded_json_quote(spark):
    quote_json = json.dumps(make_raw_quote())
    body = make_payload(
        (day(0), quote_json),
        (day(1), make_raw_quote()),
        (day(2), make_raw_quote('1"5')),
    )
    files = [
        ("a_daily_raw.json", body),
        ("b_daily_raw.json", body.replace('\\"', "\\u0022")),
    ]
    rejected_rows = collect_sorted_rows(
        bad_quotes(make_df(spark, "landed_files", files)),
        "date_key",
        "bad_field",
        "raw_text",
    )
    assert (
        rejected_rows
        == [(str(day(0)), "open", None)] * 2 + [(str(day(2)), "close", '1"5')] * 2
    )


def test_daily_run_attempts_stage_three_times_and_resumes_from_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    attempts = []

    def failing_stage(*args):
        attempts.append(args)
        raise OSError("storage is away")

    landed_df = make_df(spark, "landed_files", [("b_daily_raw.json", VALID_PAYLOAD)])
    run = DailyRun(Lake(spark, str(tmp_path / "lake")), warehouse, "monday")
    monkeypatch.setattr(daily_run, "build_gold", failing_stage)
    with pytest.raises(OSError, match="away"):
        run.execute(landed_df)
    assert (len(attempts), warehouse.read().count()) == (3, 2)

    monkeypatch.undo()
    monkeypatch.setattr(daily_run, "build_bronze", failing_stage)
    monkeypatch.setattr(daily_run, "build_silver", failing_stage)
    result = run.execute(landed_df)
    assert (len(attempts), result.passed, result.mart.count()) == (3, True, 4)
    assert result.stages["load"] == {"loaded": 2, "skipped": 0, "table_rows": 4}


@pytest.mark.parametrize("stops_after_loading", [False, True])
def test_catch_up_resumes_without_loading_duplicates(
    spark, dirty_dir, tmp_path, monkeypatch, stops_after_loading
):
    warehouse = create_warehouse(spark, dirty_dir)
    responses_df = read_table(spark, dirty_dir, "quote_responses")
    n_stored = warehouse.read().count()
    original_write = catch_up.write_checked

    def failing_write(table, rows, all_new):
        if stops_after_loading:
            original_write(table, rows, all_new)
        raise OSError("stopped")

    catch_up.catch_up(
        responses_df.filter("fetched_at < '2026-04-03T00:00:00Z'"),
        warehouse,
        str(tmp_path),
    )
    monkeypatch.setattr(catch_up, "write_checked", failing_write)
    with pytest.raises(OSError, match="stopped"):
        catch_up.catch_up(responses_df, warehouse, str(tmp_path))
    monkeypatch.undo()

    n_loaded = assert_matches_sql(
        catch_up.catch_up(responses_df, warehouse, str(tmp_path)),
        CATCH_UP_SQL,
        dirty_dir,
    )
    assert warehouse.read().count() == n_stored + n_loaded


def test_exported_files_are_globally_sorted_by_position(spark, sample_dir, tmp_path):
    n_rows = export_sorted(read_silver_quotes(spark, sample_dir), str(tmp_path)).count()
    assert len(list(tmp_path.glob("*/*.parquet"))) > 1
    assert read_rows_in_file_order(spark, tmp_path, "position") == [
        (position,) for position in range(1, n_rows + 1)
    ]
