"""Physical plan tests for the shuffles, scans and parsing that determine query cost on large tables."""

import re

import pytest

from quotemill.catalog import QUERIES
from quotemill.operators import skew
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.plans.bronze import flatten_files
from quotemill.session import using_settings
from quotemill.sources.datasets import read_table
from tests.comparing import get_physical_plan

EXPECTED_SHUFFLES = {
    "bar_sanity_violations": 0,
    "warehouse_fact": 1,
    "crossover_backtest": 1,
    "drawdown_episodes": 1,
    "frozen_price_runs": 1,
    "moving_avg_crossovers": 1,
    "range_52_weeks": 1,
    "smoothed_indicators": 1,
    "split_adjusted_prices": 1,
    "tick_bad_prints": 1,
    "tick_last10_backfill": 1,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_windows_share_one_shuffle(spark, sample_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange ")
        == EXPECTED_SHUFFLES[name]
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(QUERIES["range_52_weeks"](spark, sample_dir))
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in plan
    assert "GreaterThan(close,0.0)" in plan


def test_symbol_filter_is_pushed_down_through_views_and_windows(spark, sample_dir):
    assert "EqualTo(symbol,A)" in get_physical_plan(
        QUERIES["warehouse_fact"](spark, sample_dir).filter("symbol = 'A'")
    )


@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [(skew.MAX_BROADCAST_BYTES, False), (1_000, True)]
)
def test_ticks_are_shuffled_only_when_lookup_exceeds_broadcast_limit(
    spark, sample_dir, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(QUERIES["ticks_with_daily_context"](spark, sample_dir))
    assert ("hashpartitioning" in plan, "_salt" in plan) == (is_shuffled, is_shuffled)


def test_top_movers_uses_partial_window_group_limit(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES["daily_top_movers"](spark, sample_dir)),
    )


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    assert (
        get_physical_plan(
            extract_valid_ticks(read_table(spark, sample_dir, "tick_messages"))
        ).count("from_json")
        == 1
    )


def test_regular_payloads_need_only_validation_and_one_typed_parse(spark, sample_dir):
    plan = get_physical_plan(
        flatten_files(read_table(spark, sample_dir, "landed_files"))
    )
    fast_path_plan = plan.rpartition("isnull(_regular")[2]
    assert fast_path_plan.count("from_json") == 1


def test_upsert_classification_uses_two_joins(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["warehouse_upsert"](spark, sample_dir)).count("Join ")
        == 2
    )
