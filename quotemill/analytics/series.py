"""Daily time series transforms: forward fill, resampling, 52-week ranges and volume spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive_price,
    percent_change,
)
from quotemill.operators.history import (
    symbol_date_window,
    filter_valid_closes,
    cumulative_window,
    repartition_by_symbol,
    build_trading_calendar,
)
from quotemill.sources.datasets import read_table

PERIODS = ("week", "month", "year")
DAYS_IN_52_WEEKS = 52 * 7
BASELINE_ROWS = 20
SPIKE_FACTOR = 3


def forward_fill_closes(quotes: DataFrame) -> DataFrame:
    """Forward-fill every trading day from a symbol's first valid close to its last row, reporting each close's age.

    Each stored row is exploded into the days up to the next row, which avoids a cross join with the calendar.
    """
    calendar = F.broadcast(build_trading_calendar(quotes))
    valid_close = F.when(
        is_positive_price("close"), F.struct("close", "date", "day_number")
    )
    last_covered = F.coalesce(
        F.lead("day_number").over(symbol_date_window()) - 1, "day_number"
    )
    return (
        quotes.join(calendar, "date")
        .withColumns(
            {
                "source": F.last(valid_close, ignorenulls=True).over(
                    cumulative_window()
                ),
                "last_covered": last_covered,
            }
        )
        .filter(F.isnotnull("source"))
        .select(
            "symbol",
            "source",
            F.explode(F.sequence("day_number", "last_covered")).alias("day_number"),
        )
        .join(calendar, "day_number")
        .select(
            "symbol",
            "date",
            F.col("source.close").alias("close"),
            F.col("source.date").alias("source_date"),
            (F.col("day_number") - F.col("source.day_number")).alias("age_days"),
        )
    )


def resample_bars(quotes: DataFrame) -> DataFrame:
    """Resample quotes into weekly, monthly and yearly OHLCV bars, each with its return since the previous bar."""
    period_starts = [
        F.struct(
            F.lit(unit).alias("period"), F.trunc("date", unit).alias("period_start")
        )
        for unit in PERIODS
    ]
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol", "period").orderBy("period_start")
    )
    return (
        filter_valid_closes(quotes)
        .select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("open", F.when(is_finite("open"), F.col("date"))).alias("open"),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            F.max_by("close", "date").alias("close"),
            F.try_sum("volume").alias("volume"),
        )
        .withColumn("return_pct", percent_change(previous_close, "close"))
    )


def with_52_week_range(quotes: DataFrame) -> DataFrame:
    """Return each close with its trailing 364-calendar-day high and low, position in that range, and new-high flag."""
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - DAYS_IN_52_WEEKS, -1)
    )
    close = F.col("close")
    high = F.greatest("earlier_high", "close")
    low = F.least("earlier_low", "close")
    return (
        filter_valid_closes(repartition_by_symbol(quotes))
        .withColumns(
            {
                "earlier_high": F.max(close).over(lookback_window),
                "earlier_low": F.min(close).over(lookback_window),
            }
        )
        .select(
            "symbol",
            "date",
            "close",
            high.alias("high_52w"),
            low.alias("low_52w"),
            F.try_divide(close - low, high - low).alias("range_position"),
            F.coalesce(close > F.col("earlier_high"), F.lit(False)).alias("new_high"),
        )
    )


def find_volume_spikes(quotes: DataFrame) -> DataFrame:
    """Find days with more than three times the mean volume of the preceding 20 rows. Prices are ignored."""
    baseline_window = symbol_date_window().rowsBetween(-BASELINE_ROWS, -1)
    volume = F.col("volume").cast("double")
    total = F.col("total")
    baseline = total / BASELINE_ROWS
    return (
        quotes.filter(F.col("volume") >= 0)
        .withColumns(
            {
                "total": F.sum(volume).over(baseline_window),
                "row": F.row_number().over(symbol_date_window()),
            }
        )
        # Compare whole numbers, because rounding error in the mean could misclassify a volume exactly at the threshold.
        .filter(
            (F.col("row") > BASELINE_ROWS)
            & (total > 0)
            & (volume * BASELINE_ROWS > total * SPIKE_FACTOR)
        )
        .select(
            "symbol",
            "date",
            "volume",
            baseline.alias("baseline"),
            (volume / baseline).alias("ratio"),
        )
    )


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each stored symbol's close over every trading day of its history."""
    return forward_fill_closes(read_table(spark, data_dir, "stored_prices"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the stored quotes up into weekly, monthly and yearly bars."""
    return resample_bars(read_table(spark, data_dir, "stored_prices"))


def range_52_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 52-week high and low for each stored close."""
    return with_52_week_range(read_table(spark, data_dir, "stored_prices"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high trading volume in the stored quotes."""
    return find_volume_spikes(read_table(spark, data_dir, "stored_prices"))
