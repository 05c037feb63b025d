"""Compare every query that has reference SQL against DuckDB on sample, dirty and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from quotemill.analytics import crosscheck_sql as analytics
from quotemill.catalog import QUERIES
from quotemill.learning import crosscheck_sql as learning
from quotemill.plans import crosscheck_sql as plans
from quotemill.quality import crosscheck_sql as quality
from quotemill.streaming import crosscheck_sql as streaming
from quotemill.ticks import crosscheck_sql as ticks
from tests.builders import lower_skew_thresholds
from tests.comparing import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    "daily_batch_run": plans.MART_AFTER_DAILY_RUN_SQL,
    "land_quote_responses": plans.LANDED_RESPONSES_SQL,
    "raw_to_bronze": plans.BRONZE_SQL,
    "bronze_to_silver": plans.SILVER_SQL,
    "silver_to_gold": plans.GOLD_SQL,
    "warehouse_incremental_load": plans.INCREMENTAL_LOAD_SQL,
    "warehouse_models": plans.MART_SQL,
    "warehouse_model_tests": plans.MODEL_TESTS_SQL,
    "fetch_run_report": plans.FETCH_RUN_REPORT_SQL,
    "landed_file_audit": plans.LANDED_FILE_AUDIT_SQL,
    "rejected_quotes": plans.REJECTED_QUOTES_SQL,
    "incremental_load_plan": plans.INCREMENTAL_LOAD_PLAN_SQL,
    "warehouse_upsert": plans.UPSERT_SQL,
    "warehouse_load_changed": plans.CHANGE_SET_SQL,
    "gold_incremental": plans.GOLD_INCREMENT_SQL,
    "gold_restatement": plans.GOLD_RESTATEMENT_SQL,
    "daily_runs_replay": plans.CATCH_UP_SQL,
    "quote_revision_history": plans.REVISION_HISTORY_SQL,
    "sorted_price_export": plans.SORTED_EXPORT_SQL,
    "landed_symbols": plans.LANDED_SYMBOLS_SQL,
    "silver_quarantine": plans.SILVER_QUARANTINE_SQL,
    "gold_preview": plans.GOLD_PREVIEW_SQL,
    "warehouse_high_water_marks": plans.HIGH_WATER_MARKS_SQL,
    "warehouse_fact": plans.WAREHOUSE_SQL,
    "layer_counts": quality.LAYER_COUNTS_SQL,
    "bronze_column_profile": quality.COLUMN_PROFILE_SQL,
    "bronze_duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "first_return_rule_check": quality.MISSING_RETURNS_SQL,
    "bar_sanity_violations": quality.IMPOSSIBLE_BARS_SQL,
    "symbol_freshness": quality.FRESHNESS_SQL,
    "missing_day_gaps": quality.MISSING_DAY_GAPS_SQL,
    "frozen_price_runs": quality.FROZEN_RUNS_SQL,
    "refetch_plan": quality.FETCH_SIZES_SQL,
    "warehouse_reconciliation": quality.RECONCILIATION_SQL,
    "forward_filled_closes": analytics.FORWARD_FILLED_CLOSES_SQL,
    "period_bars": analytics.PERIOD_BARS_SQL,
    "split_adjusted_prices": analytics.SPLIT_ADJUSTED_SQL,
    "symbol_performance": analytics.SYMBOL_PERFORMANCE_SQL,
    "daily_top_movers": analytics.TOP_MOVERS_SQL,
    "market_breadth_index": analytics.MARKET_BREADTH_SQL,
    "volume_spikes": analytics.VOLUME_SPIKES_SQL,
    "drawdown_episodes": analytics.DRAWDOWN_EPISODES_SQL,
    "range_52_weeks": analytics.RANGE_52_WEEKS_SQL,
    "moving_avg_crossovers": analytics.CROSSOVERS_SQL,
    "crossover_backtest": analytics.BACKTEST_SQL,
    "smoothed_indicators": analytics.SMOOTHED_INDICATORS_SQL,
    "rolling_market_beta": analytics.MARKET_BETA_SQL,
    "volatility_decile_returns": analytics.DECILE_RETURNS_SQL,
    "correlated_pairs": analytics.CORRELATED_PAIRS_SQL,
    "correlation_clusters": analytics.CORRELATION_CLUSTERS_SQL,
    "clipped_volatility": analytics.CLIPPED_VOLATILITY_SQL,
    "tick_parse": ticks.PARSED_MESSAGES_SQL,
    "tick_sliding_avg_backfill": ticks.SLIDING_MEANS_SQL,
    "late_tick_audit": ticks.LATENESS_SQL,
    "watermark_options": ticks.WATERMARK_OPTIONS_SQL,
    "dead_letter_reasons": ticks.DEAD_LETTER_REASONS_SQL,
    "ticks_to_daily_gold": ticks.DAILY_GOLD_SQL,
    "tick_daily_reconciliation": ticks.DAILY_RECONCILIATION_SQL,
    "ticks_with_daily_context": ticks.DAILY_CONTEXT_SQL,
    "tick_time_weighted_avg": ticks.TIME_WEIGHTED_MEANS_SQL,
    "tick_realized_volatility": ticks.REALIZED_VOLATILITY_SQL,
    "tick_bad_prints": ticks.PRICE_OUTLIERS_SQL,
    "stream_sliding_avg": streaming.LIVE_MEANS_SQL,
    "stream_sliding_avg_restarts": streaming.LIVE_MEANS_AFTER_RESTARTS_SQL,
    "stream_last10_avg": streaming.RECENT_MEANS_SQL,
    "stream_tick_archive": streaming.TICK_ARCHIVE_SQL,
    "stream_minute_bars": streaming.MINUTE_BARS_SQL,
    "stream_latest_price": streaming.QUOTE_BOARD_SQL,
    "stream_price_alerts": streaming.PRICE_ALERTS_SQL,
    "stream_tick_vs_average": streaming.TICKS_WITH_MEANS_SQL,
    "stream_feed_sessions": streaming.FEED_SESSIONS_SQL,
    "stream_feed_health": streaming.FEED_HEALTH_SQL,
    "stream_quote_ingest": streaming.INGESTED_QUOTES_SQL,
    "stream_corrections_merge": streaming.CORRECTED_QUOTES_SQL,
    "stream_late_ticks": streaming.DROPPED_TICKS_SQL,
    "late_window_repair": streaming.REPAIRED_WINDOWS_SQL,
    "stream_intraday_mart": streaming.INTRADAY_MART_SQL,
    "mart_dashboard_refresh": plans.LATEST_MART_ROWS_SQL,
    "volume_models_per_symbol": learning.VOLUME_MODELS_SQL,
}


def check_on_rows(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir) > 0


def check_on_no_rows(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    else:
        assert result_df.collect() == []


def run_checks(request, check, data_dir_fixture):
    """Run the check for each selected test that uses the calling fixture and return futures keyed by query name.

    Four checks run concurrently because on tables this small, query planning dominates and uses only one core.
    """
    spark = request.getfixturevalue("spark")
    data_dir = request.getfixturevalue(data_dir_fixture)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    # Start the callback server up front: PySpark starts it lazily with the first stream, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark.newSession(), name, data_dir)
            for name in query_names
        }


@pytest.fixture(scope="module")
def sample_checks(request):
    return run_checks(request, check_on_rows, "sample_dir")


@pytest.fixture(scope="module")
def dirty_checks(request):
    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_skew_thresholds(monkeypatch)
        return run_checks(request, check_on_rows, "dirty_dir")


@pytest.fixture(scope="module")
def empty_checks(request):
    return run_checks(request, check_on_no_rows, "empty_dir")


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_dirty_data_with_hot_keys(dirty_checks, name):
    dirty_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_checks, name):
    empty_checks[name].result()
