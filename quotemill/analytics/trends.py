"""Trends within a symbol's history: drawdowns, moving-average signals and exponentially smoothed indicators."""

from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE, percent_change
from quotemill.operators.history import (
    symbol_date_window,
    trailing_window,
    map_histories,
    filter_valid_closes,
    cumulative_window,
    repartition_by_symbol,
    with_returns,
)
from quotemill.operators.indicators import LONG_WINDOW_ROWS, SHORT_WINDOW_ROWS
from quotemill.schemas import DATE, DOUBLE, STRING, build_schema
from quotemill.sources.datasets import read_table

FAST_WINDOWS = (3, 7, 10)
SLOW_WINDOWS = (20, 50, 100)

SMOOTHED_INDICATORS_SCHEMA = build_schema(
    symbol=STRING,
    date=DATE,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    rsi_14=DOUBLE,
)


def find_drawdowns(quotes: DataFrame) -> DataFrame:
    """Find every run of closes below the running peak, with its trough, depth and recovery date."""
    is_peak = F.col("close") == F.col("peak_close")
    trough = F.min(F.struct("close", "date"))
    return (
        filter_valid_closes(quotes)
        .withColumns(
            {
                "peak_close": F.max("close").over(cumulative_window()),
                "next_date": F.lead("date").over(symbol_date_window()),
            }
        )
        .withColumn(
            "peak_date", F.max(F.when(is_peak, F.col("date"))).over(cumulative_window())
        )
        .where(~is_peak)
        .groupBy("symbol", "peak_date")
        .agg(
            trough["date"].alias("trough_date"),
            F.max_by("next_date", "date").alias("recovery_date"),
            F.count("*").alias("n_days"),
            percent_change(F.max("peak_close"), trough["close"]).alias("depth_pct"),
        )
    )


def find_crossovers(quotes: DataFrame) -> DataFrame:
    """Find days on which the 7-row and 20-row moving averages of the close cross. A tie alone is not a crossover."""
    moving_avgs = {
        f"moving_avg_{size}": F.avg("close").over(trailing_window(size))
        for size in (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS)
    }
    spread = F.col("moving_avg_7") - F.col("moving_avg_20")
    direction = F.when(spread > TOLERANCE, "up").when(spread < -TOLERANCE, "down")
    return (
        filter_valid_closes(quotes)
        .withColumns({**moving_avgs, "row": F.row_number().over(symbol_date_window())})
        .withColumn("direction", direction)
        .where((F.col("row") >= LONG_WINDOW_ROWS) & F.isnotnull("direction"))
        .withColumn("side_before", F.lag("direction").over(symbol_date_window()))
        .where(F.col("direction") != F.col("side_before"))
        .select("symbol", "date", "direction", "close", *moving_avgs)
    )


def backtest(
    quotes: DataFrame,
    fast_windows: Sequence[int] = FAST_WINDOWS,
    slow_windows: Sequence[int] = SLOW_WINDOWS,
) -> DataFrame:
    """Backtest holding only while the fast moving average is above the slow one, for each symbol and window pair.

    Averages end on the previous day to avoid look-ahead bias. The whole parameter grid shares one shuffle and one
    sort: signals are stored in an array column and exploded only for the final aggregation.
    """
    grid = list(product(fast_windows, slow_windows))
    moving_avgs = {
        f"mean_{n}": F.avg("close").over(symbol_date_window().rowsBetween(-n, -1))
        for n in {*fast_windows, *slow_windows}
    }
    signals = F.array(
        *[F.expr(f"row > {s} AND mean_{f} - mean_{s} > {TOLERANCE}") for f, s in grid]
    )
    window_sizes = [
        F.lit([f for f, _ in grid]).alias("fast"),
        F.lit([s for _, s in grid]).alias("slow"),
    ]
    is_held = F.col("held")
    growth = F.col("close") / F.col("previous_close")
    return (
        with_returns(repartition_by_symbol(quotes))
        .withColumns({**moving_avgs, "row": F.row_number().over(symbol_date_window())})
        .withColumn("held", signals)
        .withColumn("held_before", F.lag(is_held).over(symbol_date_window()))
        .select(
            "symbol",
            "row",
            growth.alias("growth"),
            F.inline(F.arrays_zip(*window_sizes, "held", "held_before")),
        )
        .where(F.col("row") > F.col("slow"))
        .groupBy("symbol", "fast", "slow")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_held).alias("days_held"),
            F.count_if(is_held & ~F.col("held_before")).alias("n_trades"),
            F.product(F.when(is_held, F.col("growth")).otherwise(1.0)).alias(
                "strategy_growth"
            ),
            F.product("growth").alias("hold_growth"),
        )
    )


def compute_smoothed_indicators(quotes: DataFrame) -> DataFrame:
    """Compute EMAs, MACD with its signal line, and RSI, each recursively over the symbol's full history."""
    return map_histories(
        filter_valid_closes(quotes).select("symbol", "date", "close"),
        _smooth_histories,
        SMOOTHED_INDICATORS_SCHEMA,
    )


def _smooth_histories(histories: pd.DataFrame) -> pd.DataFrame:
    symbol_codes = pd.factorize(histories["symbol"])[0]
    close = histories["close"]

    def compute_ema(values: pd.Series, alpha: float) -> pd.Series:
        return (
            values.groupby(symbol_codes)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .droplevel(0)
        )

    ema_12 = compute_ema(close, 2 / 13)
    ema_26 = compute_ema(close, 2 / 27)
    change = close.groupby(symbol_codes).diff()
    avg_gain = compute_ema(change.clip(lower=0), 1 / 14)
    avg_loss = compute_ema((-change).clip(lower=0), 1 / 14)
    return histories[["symbol", "date"]].assign(
        ema_12=ema_12,
        ema_26=ema_26,
        macd=ema_12 - ema_26,
        macd_signal=compute_ema(ema_12 - ema_26, 2 / 10),
        rsi_14=100 * avg_gain / (avg_gain + avg_loss),
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every drawdown of each stored symbol."""
    return find_drawdowns(read_table(spark, data_dir, "stored_prices"))


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 7-day and 20-day moving averages in the stored quotes."""
    return find_crossovers(read_table(spark, data_dir, "stored_prices"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average strategies on every stored symbol against buy-and-hold."""
    return backtest(read_table(spark, data_dir, "stored_prices"))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD and RSI for each stored close."""
    return compute_smoothed_indicators(read_table(spark, data_dir, "stored_prices"))
