"""Audits of warehouse quotes: invalid values, stale prices, symbol freshness and trading day gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null, is_positive_price
from quotemill.functions.payloads import file_name_to_symbol
from quotemill.operators.history import (
    symbol_date_window,
    filter_valid_closes,
    cumulative_window,
    build_trading_calendar,
)
from quotemill.schemas import PRICE_COLUMNS, QUOTE_KEY
from quotemill.sources.datasets import read_table, read_tables

MIN_STALE_DAYS = 5

# Number of trading days in the quote service's compact response. A full response contains the entire history.
COMPACT_FETCH_DAYS = 100


def find_invalid_bars(quotes_df: DataFrame) -> DataFrame:
    """Return one row per quote and violated rule. Only finite prices are compared, and nulls are not violations."""
    open_price, high, low, close = map(finite_or_null, PRICE_COLUMNS)
    rules = {
        "bad_price": F.greatest(*[~is_positive_price(name) for name in PRICE_COLUMNS]),
        "high_below_low": high < low,
        "open_outside_range": (open_price < low) | (open_price > high),
        "close_outside_range": (close < low) | (close > high),
        "negative_volume": F.col("volume") < 0,
    }
    violations = F.array(
        *[F.when(condition, rule) for rule, condition in rules.items()]
    )
    return quotes_df.select(*QUOTE_KEY, F.explode(violations).alias("rule")).filter(
        F.isnotnull("rule")
    )


def check_freshness(
    watchlist_df: DataFrame, stored_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Return each watchlist symbol's latest stored date, its lag in trading days, and whether it has a landed file."""
    calendar_df = build_trading_calendar(stored_df).withColumnsRenamed(
        {"date": "last_date", "later_days": "days_behind"}
    )
    latest_df = (
        stored_df.groupBy("symbol")
        .agg(F.max("date").alias("last_date"))
        .join(F.broadcast(calendar_df), "last_date")
    )
    has_file_df = landed_df.select(
        file_name_to_symbol(F.col("file_name")).alias("symbol"),
        F.lit(True).alias("has_file"),
    ).distinct()
    status = (
        F.when(F.isnull("last_date"), "missing")
        .when(F.col("days_behind") == 0, "current")
        .otherwise("stale")
    )
    return (
        watchlist_df.select(F.upper("symbol").alias("symbol"))
        .distinct()
        .join(latest_df, "symbol", "left")
        .join(has_file_df, "symbol", "left")
        .select(
            "symbol",
            "last_date",
            "days_behind",
            status.alias("status"),
            F.isnotnull("has_file").alias("has_file"),
        )
    )


def find_trading_day_gaps(stored_df: DataFrame) -> DataFrame:
    """Find ranges of missing trading days within each symbol's history. Gaps silently widen moving average windows.

    Gaps are detected as jumps in `day_number` between consecutive rows, which avoids generating the missing dates.
    """
    date_window = Window.orderBy("date")
    calendar_df = build_trading_calendar(stored_df).withColumns(
        {
            "day_before": F.lag("date").over(date_window),
            "day_after": F.lead("date").over(date_window),
        }
    )
    return (
        stored_df.join(F.broadcast(calendar_df), "date")
        .select(
            "symbol",
            F.lag("day_after").over(symbol_date_window()).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_number") - F.lag("day_number").over(symbol_date_window()) - 1)
            .cast("long")
            .alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def find_stale_price_runs(
    quotes_df: DataFrame, min_days: int = MIN_STALE_DAYS
) -> DataFrame:
    """Find runs of unchanged closes with zero volume. They suggest halts or stalled feeds and understate volatility."""
    is_zero_volume = F.col("volume").eqNullSafe(0)
    continues_run = (
        F.lag(F.when(is_zero_volume, F.col("close")))
        .over(symbol_date_window())
        .eqNullSafe(F.col("close"))
    )
    return (
        filter_valid_closes(quotes_df)
        .withColumn("start", F.when(~continues_run, F.col("date")))
        .filter(is_zero_volume)
        .withColumn("first_date", F.max("start").over(cumulative_window()))
        .groupBy("symbol", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.max("close").alias("close"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def plan_fetch_sizes(watchlist_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Choose a fetch size per watchlist symbol: "compact" if that covers all its missing days, otherwise "full".

    A missing day is any trading day since the symbol's first stored date that has no valid close. Symbols with no
    stored rows need the full history.
    """
    n_expected = F.max("later_days") + 1
    has_valid_close = is_positive_price("close")
    n_old_expected = F.greatest(n_expected - COMPACT_FETCH_DAYS, F.lit(0))
    is_old = F.col("later_days") >= COMPACT_FETCH_DAYS
    missing_counts_df = (
        stored_df.join(F.broadcast(build_trading_calendar(stored_df)), "date")
        .groupBy("symbol")
        .agg(
            (n_expected - F.count_if(has_valid_close)).alias("missing_days"),
            (n_old_expected - F.count_if(has_valid_close & is_old)).alias(
                "beyond_compact"
            ),
        )
    )
    symbols_df = watchlist_df.select(F.upper("symbol").alias("symbol")).distinct()
    fetch_size = F.when(F.col("beyond_compact") == 0, "compact").otherwise("full")
    return symbols_df.join(missing_counts_df, "symbol", "left").withColumn(
        "fetch_size", fetch_size
    )


def bar_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quotes that fail the OHLCV sanity checks."""
    return find_invalid_bars(read_table(spark, data_dir, "stored_prices"))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each watchlist symbol's data lags and whether it has a landed file."""
    return check_freshness(
        *read_tables(spark, data_dir, "watch_symbols", "stored_prices", "landed_files")
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each symbol's stored history."""
    return find_trading_day_gaps(read_table(spark, data_dir, "stored_prices"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a trading week in which a stored symbol has an unchanged close and zero volume."""
    return find_stale_price_runs(read_table(spark, data_dir, "stored_prices"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine how much history the next fetch must request for each watchlist symbol."""
    return plan_fetch_sizes(
        *read_tables(spark, data_dir, "watch_symbols", "stored_prices")
    )
