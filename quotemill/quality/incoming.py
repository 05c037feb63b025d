"""Audits of incoming quotes before they are loaded into the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite
from quotemill.operators.history import symbol_date_window
from quotemill.operators.indicators import with_indicators
from quotemill.plans.silver import normalize_date, read_silver_quotes
from quotemill.schemas import PRICE_COLUMNS, QUOTE_KEY, QUOTE_SCHEMA
from quotemill.sources.datasets import read_table

REQUIRED_COLUMNS = ["symbol", "date", "close", "volume"]


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Return one row per column with its null, non-finite and exact distinct counts.

    Each column is scanned separately and pre-aggregated by value, so a dominant value does not cause skew.
    """
    normalized_df = bronze_df.withColumn("date", normalize_date(bronze_df))

    def profile_column(name: str) -> DataFrame:
        is_null = F.isnull(name)
        is_non_finite = (
            ~is_null & ~is_finite(name) if name in PRICE_COLUMNS else F.lit(False)
        )
        return (
            normalized_df.groupBy(name)
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                _count_rows_where(F.lit(True)).alias("n_rows"),
                _count_rows_where(is_null).alias("n_null"),
                _count_rows_where(is_non_finite).alias("n_not_finite"),
                F.count_if(~is_null & ~is_non_finite).alias("n_distinct"),
            )
        )

    is_complete = F.col("n_null") + F.col("n_not_finite") == 0
    report_df = reduce(DataFrame.unionByName, map(profile_column, QUOTE_SCHEMA.names))
    return report_df.withColumn(
        "passed", is_complete | ~F.col("column_name").isin(REQUIRED_COLUMNS)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def find_duplicate_keys(bronze_df: DataFrame) -> DataFrame:
    """Return the (symbol, date) keys with multiple rows. `n_versions` is 1 when the rows are exact duplicates."""
    versions_df = (
        bronze_df.withColumn("date", normalize_date(bronze_df))
        .groupBy(*QUOTE_SCHEMA.names)
        .count()
    )
    counts_df = versions_df.groupBy(*QUOTE_KEY).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return counts_df.filter(F.col("n_rows") > 1)


def find_missing_returns(gold_df: DataFrame) -> DataFrame:
    """Report violations, with causes, of the rule that the daily return is null on a symbol's first day and no other.

    A non-null return on the first day is reported as "return_on_first_day"; this never occurs in freshly built gold.
    """
    is_first_day = F.isnull("previous_date")
    is_return_null = F.isnull("daily_return_pct")
    cause = (
        F.when(is_first_day, "return_on_first_day")
        .when(F.isnull("close"), "no_close")
        .when(F.isnull("previous_close"), "no_previous_close")
        .otherwise("zero_previous_close")
    )
    lagged_df = gold_df.withColumn(
        "previous_date", F.lag("date").over(symbol_date_window())
    )
    return lagged_df.filter(is_first_day != is_return_null).select(
        *QUOTE_KEY, "previous_date", cause.alias("cause")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and distinct values in every bronze column."""
    return profile_columns(read_table(spark, data_dir, "bronze_prices"))


def bronze_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, date) keys in bronze that would break a keyed load."""
    return find_duplicate_keys(read_table(spark, data_dir, "bronze_prices"))


def first_return_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of every null daily return in gold after a symbol's first day."""
    return find_missing_returns(with_indicators(read_silver_quotes(spark, data_dir)))
