"""Intraday tick analytics per symbol and UTC day, ordered by timestamp and then tick ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    periods_since_epoch,
)
from quotemill.operators.ordered import with_trailing_window_columns
from quotemill.operators.parsing import with_pushdown_barrier
from quotemill.sources.datasets import read_table
from quotemill.ticks.selection import (
    SYMBOL_DAY,
    TIME_ORDER,
    filter_complete_ticks,
    last_price,
    filter_positive_ticks,
)

VOLATILITY_BUCKET = 5 * SECONDS_PER_MINUTE

MEDIAN_WINDOW_TICKS = 10
MIN_MEDIAN_TICKS = 3
OUTLIER_THRESHOLD = 0.1


def _with_previous_tick(ticks: DataFrame) -> DataFrame:
    return with_trailing_window_columns(
        filter_positive_ticks(ticks),
        SYMBOL_DAY,
        TIME_ORDER,
        1,
        lambda window: {
            "previous_price": F.lag("price").over(window),
            "previous_time": F.lag("tick_timestamp").over(window),
        },
    )


def compute_time_weighted_means(ticks: DataFrame) -> DataFrame:
    """Compute hourly time-weighted average prices (TWAP), weighting each by the time until the day's next tick."""
    micros_per_hour = SECONDS_PER_HOUR * MICROS_PER_SECOND
    hour_start = F.col("hour") * micros_per_hour
    interval_start = F.greatest(F.unix_micros("previous_time"), hour_start)
    interval_end = F.least(
        F.unix_micros("tick_timestamp"), hour_start + micros_per_hour
    )
    overlapping_hours = F.sequence(
        periods_since_epoch("previous_time", SECONDS_PER_HOUR),
        periods_since_epoch("tick_timestamp", SECONDS_PER_HOUR),
    )
    return (
        _with_previous_tick(ticks)
        .withColumn("hour", F.explode(overlapping_hours))
        .withColumn("held", interval_end - interval_start)
        .filter(F.col("held") > 0)
        .groupBy("symbol", F.timestamp_micros(hour_start).alias("hour_start"))
        .agg(
            (F.sum("held") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(F.col("previous_price") * F.col("held")) / F.sum("held")).alias(
                "weighted_avg"
            ),
        )
    )


def compute_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility, in percent, from tick-to-tick and five-minute log returns."""
    # A day has at most 288 buckets, so this second window is small for every symbol.
    previous_close = F.lag("close").over(
        Window.partitionBy(*SYMBOL_DAY).orderBy("bucket")
    )
    return (
        _with_previous_tick(ticks)
        .groupBy(
            *SYMBOL_DAY,
            periods_since_epoch("tick_timestamp", VOLATILITY_BUCKET).alias("bucket")
        )
        .agg(
            F.count("*").alias("n_ticks"),
            F.sum(F.log(F.col("price") / F.col("previous_price")) ** 2).alias(
                "tick_squares"
            ),
            last_price().alias("close"),
        )
        .withColumn("bucket_square", F.log(F.col("close") / previous_close) ** 2)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            F.count("*").alias("n_buckets"),
            (100 * F.sqrt(F.sum("tick_squares"))).alias("tick_volatility"),
            (100 * F.sqrt(F.sum("bucket_square"))).alias("bucket_volatility"),
        )
    )


def find_price_outliers(ticks: DataFrame) -> DataFrame:
    """Return ticks deviating over 10% from the median of the previous three to ten ticks, if that median is positive."""
    ticks_with_history = with_trailing_window_columns(
        filter_complete_ticks(ticks),
        SYMBOL_DAY,
        TIME_ORDER,
        MEDIAN_WINDOW_TICKS,
        lambda window: {
            "before": F.collect_list("price").over(
                window.rowsBetween(-MEDIAN_WINDOW_TICKS, -1)
            )
        },
    )
    n_prices = F.size("before")
    median = F.col("median_price")
    lower, upper = (
        F.get("ordered", F.shiftright(doubled_index, 1))
        for doubled_index in (n_prices - 1, n_prices)
    )
    return (
        with_pushdown_barrier(
            ticks_with_history.filter(n_prices >= MIN_MEDIAN_TICKS),
            ordered=F.sort_array("before"),
        )
        .withColumn("median_price", (lower + upper) / 2)
        .filter(
            (median > 0)
            & (F.abs(F.col("price") - median) > OUTLIER_THRESHOLD * median + TOLERANCE)
        )
        .select("tick_id", "symbol", "tick_timestamp", "price", "median_price")
    )


def tick_time_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted mean prices, so that bursts of ticks do not outweigh quiet periods."""
    return compute_time_weighted_means(read_table(spark, data_dir, "price_ticks"))


def tick_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday realized volatility per symbol and day."""
    return compute_realized_volatility(read_table(spark, data_dir, "price_ticks"))


def tick_bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad prints (price outliers) among the stored ticks."""
    return find_price_outliers(read_table(spark, data_dir, "price_ticks"))
