"""Shared tick filters and sort order for the batch jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite
from quotemill.functions.times import to_utc_date

SYMBOL_DAY = ["symbol", "date"]
TIME_ORDER = ["tick_timestamp", "tick_id"]


def is_complete() -> Column:
    """Return a predicate for whether a tick has a symbol, a timestamp and a finite price. Never evaluates to null."""
    return (
        F.isnotnull("symbol")
        & F.isnotnull("tick_timestamp")
        & F.isnotnull("price")
        & is_finite("price")
    )


def filter_complete_ticks(ticks: DataFrame) -> DataFrame:
    """Return complete ticks with their UTC day as `date`. Duplicates and non-positive prices are retained."""
    return ticks.filter(is_complete()).withColumn("date", to_utc_date("tick_timestamp"))


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return complete ticks with a positive price."""
    return filter_complete_ticks(ticks).filter(F.col("price") > 0)


def first_price() -> Column:
    """Return an aggregate expression for the price of the earliest tick."""
    return F.min_by("price", F.struct(*TIME_ORDER))


def last_price() -> Column:
    """Return an aggregate expression for the price of the latest tick."""
    return F.max_by("price", F.struct(*TIME_ORDER))
