"""Aggregate ticks into daily bars, reconcile them against daily quotes, and enrich them with prior quotes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite, is_positive_price, percent_change
from quotemill.operators.history import trailing_window, filter_valid_closes
from quotemill.operators.indicators import LONG_WINDOW_ROWS, with_indicators
from quotemill.operators.skew import Lookup
from quotemill.sources.datasets import read_table, read_tables, write_and_reload
from quotemill.ticks.selection import (
    SYMBOL_DAY,
    filter_complete_ticks,
    first_price,
    last_price,
    filter_positive_ticks,
)
from quotemill.workspace import allocate_scratch_dir


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one OHLCV bar per symbol and UTC day. Ticks have no trade size, so `volume` is the tick count."""
    return (
        filter_positive_ticks(ticks)
        .groupBy(*SYMBOL_DAY)
        .agg(
            first_price().alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            last_price().alias("close"),
            F.count("*").alias("volume"),
        )
    )


def reconcile_with_quotes(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count ticks outside the quoted range and compare the last tick price to the close, per symbol and day."""
    ticks = filter_complete_ticks(ticks)
    matched_quotes = quotes.join(
        ticks.select(*SYMBOL_DAY).distinct(), SYMBOL_DAY, "left_semi"
    )
    quote_lookup = Lookup(
        matched_quotes.select(
            *SYMBOL_DAY, "low", "high", "close", F.lit(True).alias("is_quoted")
        ),
        SYMBOL_DAY,
    )
    price = F.col("price")
    has_range = is_finite("low") & is_finite("high")
    is_out_of_range = F.when(
        has_range, (price < F.col("low")) | (price > F.col("high"))
    )
    valid_close = F.max(F.when(is_positive_price("close"), F.col("close")))
    return (
        quote_lookup.joined_to(ticks, spread_by="tick_id")
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("n_ticks"),
            last_price().alias("last_price"),
            (F.count("is_quoted") > 0).alias("has_quote"),
            F.sum(is_out_of_range.cast("long")).alias("n_outside"),
            percent_change(valid_close, last_price()).alias("close_gap_pct"),
        )
    )


def with_daily_context(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Enrich each tick with the latest close and 20-day mean available before its day.

    The as-of lookup runs once per symbol and day, by unioning those days with the quotes and forward-filling.
    The ticks then need only an equi-join.
    """
    ticks = filter_complete_ticks(ticks)
    prior_quote = F.struct(
        F.col("date").alias("prior_date"),
        F.col("close").alias("prior_close"),
        F.avg("close").over(trailing_window(LONG_WINDOW_ROWS)).alias("prior_avg_20"),
    )
    # Sort each tick day before the quote of the same date to avoid look-ahead bias.
    as_of_window = (
        Window.partitionBy("symbol")
        .orderBy("date", "is_quote")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_context = (
        filter_valid_closes(quotes)
        .select(*SYMBOL_DAY, prior_quote.alias("known"), F.lit(True).alias("is_quote"))
        .unionByName(
            ticks.select(*SYMBOL_DAY, F.lit(False).alias("is_quote")).distinct(),
            allowMissingColumns=True,
        )
        .withColumn("known", F.last("known", ignorenulls=True).over(as_of_window))
        .filter(~F.col("is_quote"))
        .select(*SYMBOL_DAY, "known.*")
    )
    joined = Lookup(daily_context, SYMBOL_DAY).joined_to(ticks, spread_by="tick_id")
    change_pct = percent_change("prior_close", "price").alias("change_pct")
    return joined.select(
        "tick_id",
        "symbol",
        "price",
        "prior_date",
        "prior_close",
        "prior_avg_20",
        change_pct,
    )


def ticks_to_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily bars of the stored ticks, with the gold indicators, and return them."""
    bars = build_daily_bars(read_table(spark, data_dir, "price_ticks"))
    return write_and_reload(
        with_indicators(bars), allocate_scratch_dir(spark, "tick-gold")
    )


def tick_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tick feed against the daily quotes, reporting out-of-range prices and the gap to the close."""
    return reconcile_with_quotes(
        *read_tables(spark, data_dir, "price_ticks", "stored_prices")
    )


def ticks_with_daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored tick with the daily quote data available before its day."""
    return with_daily_context(
        *read_tables(spark, data_dir, "price_ticks", "stored_prices")
    )
