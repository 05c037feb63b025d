"""Approximate aggregations using mergeable sketches, so a skewed symbol or hour does not overload a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import (
    SECONDS_PER_HOUR,
    floor_timestamp,
    format_iso_timestamp,
    to_utc_date,
)
from quotemill.sources.datasets import read_table, write_and_reload
from quotemill.ticks.selection import SYMBOL_DAY, filter_complete_ticks
from quotemill.workspace import allocate_scratch_dir

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the tick count divided by this value.
QUANTILE_ACCURACY = 1_000

# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day."""
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_complete_ticks(ticks)
        .groupBy(*SYMBOL_DAY)
        .agg(F.count("*").alias("n_ticks"), *quantile_cols)
    )


def build_hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Build hourly tick counts and HyperLogLog sketches of the distinct symbols and distinct ticks."""
    tick_hash = F.xxhash64("symbol", "tick_timestamp", "price")
    return (
        filter_complete_ticks(ticks)
        .groupBy(
            floor_timestamp("tick_timestamp", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_ticks"),
            # Hash symbols first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbols"),
            F.hll_sketch_agg(tick_hash, HLL_LG_CONFIG_K).alias("ticks"),
        )
    )


def estimate_distinct_counts(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per hour, per day and overall (period "all") using only the hourly sketches."""
    hour = F.substring_index(format_iso_timestamp("hour_start"), ":", 1)
    day = to_utc_date("hour_start").cast("string")
    periods = F.array(hour, day, F.lit("all"))
    return (
        hourly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            _estimate_union_cardinality("symbols").alias("n_symbols"),
            _estimate_union_cardinality("ticks").alias("n_distinct_ticks"),
        )
    )


def _estimate_union_cardinality(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on input order; a union with itself makes it order-independent.
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def tick_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every symbol's daily median tick price and percentile band, which are robust to outliers."""
    return estimate_price_quantiles(read_table(spark, data_dir, "price_ticks"))


def feed_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches of the ticks and use them to estimate distinct symbol and tick counts."""
    hourly_sketches = build_hourly_sketches(read_table(spark, data_dir, "price_ticks"))
    return estimate_distinct_counts(
        write_and_reload(
            hourly_sketches, allocate_scratch_dir(spark, "hourly-summaries")
        )
    )
