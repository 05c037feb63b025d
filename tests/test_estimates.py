"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quotemill.analytics import risk
from quotemill.analytics.crosscheck_sql import RETURNS_SUBQUERY
from quotemill.session import using_settings
from quotemill.sources.datasets import read_table
from quotemill.streaming.busiest import stream_busiest_symbols_approx
from quotemill.ticks import sketches
from quotemill.ticks.charts import downsample_for_charts
from quotemill.ticks.crosscheck_sql import COMPLETE_TICKS, MESSAGE_TICKS, POSITIVE_TICKS
from tests.comparing import collect_sorted_rows, run_sql, table_to_tuples


def assert_quantiles(sorted_values, count, estimates, quantiles, relative_error):
    assert count == len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (relative_error * count + 1)
            <= quantile * count
            <= max_rank + (relative_error * count + 1)
        )


def make_hot_symbol_ticks(spark, count):
    """Build ticks for one symbol within one hour, priced 0 to `count` - 1, across many partitions."""
    return spark.range(count, numPartitions=40).selectExpr(
        "id AS tick_id",
        "'HOT' AS symbol",
        "double(id) AS price",
        "timestamp_micros(id) AS tick_timestamp",
    )


def test_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT coalesce(month, 'all'), list(return_pct ORDER BY return_pct)
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM {RETURNS_SUBQUERY}) GROUP BY ROLLUP (month)"""
    returns = dict(table_to_tuples(run_sql(sql, data_dir)))
    for period, count, *estimates in collect_sorted_rows(
        risk.return_quantiles_approx(spark, data_dir)
    ):
        assert_quantiles(returns.pop(period), count, estimates, risk.QUANTILES, 0.001)
    assert not returns


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT symbol, date, list(price ORDER BY price) FROM {COMPLETE_TICKS} GROUP BY 1, 2"
    prices = {row[:2]: row[2] for row in table_to_tuples(run_sql(sql, data_dir))}
    for symbol, date, count, *estimates in collect_sorted_rows(
        sketches.tick_price_quantiles_approx(spark, data_dir)
    ):
        assert_quantiles(
            prices.pop((symbol, date)), count, estimates, sketches.QUANTILES, 0.005
        )
    assert not prices


def test_price_quantiles_stay_within_bound_after_merging_many_sketches(spark):
    [(_, _, count, *estimates)] = collect_sorted_rows(
        sketches.estimate_price_quantiles(make_hot_symbol_ticks(spark, 400_000))
    )
    assert_quantiles(range(400_000), count, estimates, sketches.QUANTILES, 0.005)


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, tick_timestamp, price))
        FROM (
            SELECT *, unnest([strftime(tick_timestamp, '%Y-%m-%dT%H'), CAST(date AS VARCHAR), 'all']) AS period
            FROM {COMPLETE_TICKS})
        GROUP BY period ORDER BY period"""
    estimates = collect_sorted_rows(
        sketches.feed_distinct_counts_approx(spark, data_dir)
    )
    for actual, expected in zip(
        estimates, table_to_tuples(run_sql(sql, data_dir)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    ticks = make_hot_symbol_ticks(spark, 100_000)
    inputs = [
        ticks.coalesce(1),
        ticks.orderBy(F.desc("tick_id")).coalesce(1),
        ticks.unionByName(ticks),
    ]
    counts = {
        collect_sorted_rows(
            sketches.estimate_distinct_counts(sketches.build_hourly_sketches(df))
        )[0][2:]
        for df in inputs
    }
    assert list(counts) == [(1, pytest.approx(100_000, rel=0.05))]


def test_heavy_hitters_are_reported_with_counts_within_tolerance(spark, data_dir):
    counts = dict(
        table_to_tuples(
            run_sql(
                f"SELECT symbol, count(*) FROM {MESSAGE_TICKS} GROUP BY 1", data_dir
            )
        )
    )
    total = sum(counts.values())
    heavy_hitters = collect_sorted_rows(stream_busiest_symbols_approx(spark, data_dir))
    assert {symbol for symbol, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for symbol, estimate, total_ticks in heavy_hitters:
        assert counts[symbol] >= 0.004 * total
        assert (estimate, total_ticks) == (
            pytest.approx(counts[symbol], abs=0.001 * total),
            total,
        )


def downsample_sequentially(ticks):
    """Downsample one day's (tick_id, price) pairs sequentially and return the retained IDs."""
    retained_ids, last_retained_price = [], 0.0
    for tick_id, price in ticks:
        if (
            tick_id in (ticks[0][0], ticks[-1][0])
            or abs(price - last_retained_price) > 0.005 * last_retained_price + 1e-9
        ):
            retained_ids.append((tick_id,))
            last_retained_price = price
    return retained_ids


@pytest.mark.parametrize("batch_rows", ["10000", "37"])
def test_downsampling_matches_sequential_reference(spark, data_dir, batch_rows):
    sql = f"SELECT symbol, date, tick_id, price FROM {POSITIVE_TICKS} ORDER BY symbol, date, tick_timestamp, tick_id"
    symbol_days = groupby(
        table_to_tuples(run_sql(sql, data_dir)), key=lambda row: row[:2]
    )
    expected = [
        id_row
        for _, ticks in symbol_days
        for id_row in downsample_sequentially([row[2:] for row in ticks])
    ]
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert collect_sorted_rows(
            downsample_for_charts(read_table(spark, data_dir, "price_ticks")), "tick_id"
        ) == sorted(expected)


@pytest.mark.parametrize(
    "price",
    ["100", "100 + id / 50000", "if(id = 0, 100, 99.6 + 0.8 * (id % 2))"],
    ids=["flat", "drift", "bounce"],
)
def test_downsampling_million_tick_day_matches_sequential_reference(spark, price):
    ticks = make_hot_symbol_ticks(spark, 1_000_000).withColumn("id", F.col("tick_id"))
    ticks = ticks.withColumn("price", F.expr(price).cast("double"))
    sorted_ticks = table_to_tuples(
        ticks.orderBy("tick_timestamp", "tick_id").select("tick_id", "price").toArrow()
    )
    assert collect_sorted_rows(downsample_for_charts(ticks), "tick_id") == sorted(
        downsample_sequentially(sorted_ticks)
    )
