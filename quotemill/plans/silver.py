"""Silver layer: quotes cast to the declared schema and deduplicated by symbol and date."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null
from quotemill.functions.times import to_utc_date
from quotemill.operators.skew import get_max_row_per_key
from quotemill.schemas import PRICE_COLUMNS, QUOTE_KEY, QUOTE_SCHEMA, TIMESTAMP
from quotemill.sources.datasets import (
    LayerReport,
    observe_row_count,
    log_preview,
    read_dataset,
    read_table,
    replace_dataset,
)
from quotemill.workspace import allocate_scratch_dir

log = logging.getLogger(__name__)

# Keep the most complete row among duplicates: volume only increases as a trading day is finalized.
DEDUP_ORDER_COLUMNS = ["volume", "close", "open", "high", "low"]


def normalize_date(quotes: DataFrame) -> Column:
    """Return the `date` column cast to a date, whether it holds dates, timestamps or strings."""
    return (
        to_utc_date("date")
        if quotes.schema["date"].dataType == TIMESTAMP
        else F.col("date").try_cast("date")
    )


def conform(quotes: DataFrame) -> DataFrame:
    """Cast to the quote schema, truncating timestamps to dates. Uncastable values, NaN and infinities become null."""
    return quotes.withColumns(
        {
            "symbol": F.col("symbol").cast("string"),
            "date": normalize_date(quotes),
            **{
                name: finite_or_null(F.col(name).try_cast("double"))
                for name in PRICE_COLUMNS
            },
            "volume": F.col("volume").try_cast("long"),
        }
    )


def has_key() -> Column:
    """Return a predicate that is true when both symbol and date are non-null."""
    return F.isnotnull("symbol") & F.isnotnull("date")


def to_silver(bronze: DataFrame, *extra_keys: str) -> DataFrame:
    """Conform rows, drop null keys and deduplicate by symbol and date. Pass `extra_keys` to deduplicate per load."""
    return get_max_row_per_key(
        conform(bronze).filter(has_key()),
        [*extra_keys, *QUOTE_KEY],
        DEDUP_ORDER_COLUMNS,
    )


def get_rejected_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return bronze rows excluded from `silver`, with a `reason`. Identical rows are grouped and counted in `copies`.

    The difference uses an aggregation instead of a join, so keys with many duplicates do not cause skew.
    """
    conformed = conform(bronze).select(*QUOTE_SCHEMA.names, F.lit(1).alias("copies"))
    return (
        conformed.unionByName(silver.withColumn("copies", F.lit(-1)))
        .groupBy(*QUOTE_SCHEMA.names)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
        .withColumn("reason", F.when(has_key(), "surplus").otherwise("no_key"))
    )


def build_silver(
    bronze: DataFrame, silver_path: str, quarantine_path: str
) -> LayerReport:
    """Overwrite the silver and quarantine datasets. Silver rows plus quarantined `copies` equal the input row count."""
    observed, observation = observe_row_count(bronze)
    n_written = replace_dataset(to_silver(observed), silver_path)
    # Spark optimizes the observation away when the plan produces no rows.
    n_read = observation.get["rows"] if n_written else bronze.count()
    silver = read_dataset(bronze.sparkSession, silver_path, QUOTE_SCHEMA)
    # When no rows were rejected, the constant filter lets Spark skip the comparison.
    replace_dataset(
        get_rejected_rows(bronze, silver).filter(F.lit(n_written < n_read)),
        quarantine_path,
    )
    log.info("Silver keeps %d of %d rows", n_written, n_read)
    log_preview("Silver", silver)
    return LayerReport(n_read, n_written, n_read - n_written)


def read_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze input table and transform it to silver without writing the result."""
    return to_silver(read_table(spark, data_dir, "bronze_prices"))


def read_stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored quotes and conform them to the quote schema. They are already unique by symbol and date."""
    return conform(read_table(spark, data_dir, "stored_prices"))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver dataset from bronze, with one row per symbol and date as indicators and loads require."""
    scratch_dir = allocate_scratch_dir(spark, "silver")
    build_silver(
        read_table(spark, data_dir, "bronze_prices"),
        f"{scratch_dir}/silver",
        f"{scratch_dir}/quarantine",
    )
    return read_dataset(spark, f"{scratch_dir}/silver", QUOTE_SCHEMA)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows excluded from silver, with the rejection reason."""
    bronze = read_table(spark, data_dir, "bronze_prices")
    return get_rejected_rows(bronze, to_silver(bronze))
