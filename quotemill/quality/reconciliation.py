"""Reconciliation across layers: where rows are dropped, and how the source and warehouse differ."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.plans.bronze import flatten_files, good_quotes
from quotemill.plans.silver import read_silver_quotes, read_stored_quotes
from quotemill.plans.warehouse import is_after_high_water_mark
from quotemill.schemas import QUOTE_KEY, QUOTE_VALUE_COLUMNS
from quotemill.sources.datasets import read_table


def count_layers(bronze_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each layer's expected row count, symbol count and date range for a daily run on keyed bronze rows.

    Silver and gold have one row per bronze key, so this counts keys instead of building the layers.
    """
    keys_df = bronze_df.groupBy(*QUOTE_KEY).agg(F.count("*").alias("copies"))
    history_df = stored_df.groupBy("symbol").agg(
        F.count("*").alias("n_stored"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    date = F.col("date")
    loaded_date = F.when(is_after_high_water_mark(), date)
    skipped_date = F.when(~is_after_high_water_mark(), date)
    stats = {
        "bronze": _layer_stats_struct(F.sum("copies"), F.min(date), F.max(date)),
        "silver": _aggregate_layer_stats(date),
        "gold": _aggregate_layer_stats(date),
        "loaded": _aggregate_layer_stats(loaded_date),
        "skipped": _aggregate_layer_stats(skipped_date),
        "warehouse": _layer_stats_struct(
            F.coalesce(F.max("n_stored"), F.lit(0)) + F.count(loaded_date),
            F.least(F.min("min_date"), F.min(loaded_date)),
            F.greatest(F.max("max_date"), F.max(loaded_date)),
        ),
    }
    per_symbol_df = (
        keys_df.join(history_df, "symbol", "full")
        .groupBy("symbol")
        .agg(*[s.alias(n) for n, s in stats.items()])
    )
    totals = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.coalesce(F.sum(f"{layer}.n_rows"), F.lit(0)).alias("n_rows"),
            F.count_if(F.col(f"{layer}.n_rows") > 0).alias("n_symbols"),
            F.min(f"{layer}.first_date").alias("first_date"),
            F.max(f"{layer}.last_date").alias("last_date"),
        )
        for layer in stats
    ]
    return per_symbol_df.agg(F.array(*totals).alias("layers")).select(
        F.inline("layers")
    )


def _layer_stats_struct(
    n_rows: Column, first_date: Column, last_date: Column
) -> Column:
    return F.struct(
        n_rows.alias("n_rows"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
    )


def _aggregate_layer_stats(date: Column) -> Column:
    return _layer_stats_struct(F.count(date), F.min(date), F.max(date))


def reconcile(silver_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count each symbol's days by source-to-warehouse match status. A high-water-mark load picks up only `n_new`."""
    source_df = silver_df.select(
        *QUOTE_KEY, F.struct(*QUOTE_VALUE_COLUMNS).alias("source")
    )
    target_df = stored_df.select(
        *QUOTE_KEY, F.struct(*QUOTE_VALUE_COLUMNS).alias("target")
    )
    is_source_only = F.isnull("target")
    high_water_mark = F.max(F.when(~is_source_only, F.col("date"))).over(
        Window.partitionBy("symbol")
    )
    return (
        source_df.join(target_df, QUOTE_KEY, "full")
        .withColumn("max_date", high_water_mark)
        .groupBy("symbol")
        .agg(
            F.count_if(F.col("source") == F.col("target")).alias("n_same"),
            F.count_if(F.col("source") != F.col("target")).alias("n_changed"),
            F.count_if(is_source_only & ~is_after_high_water_mark()).alias(
                "n_backfill"
            ),
            F.count_if(is_source_only & is_after_high_water_mark()).alias("n_new"),
            F.count_if(F.isnull("source")).alias("n_stored_only"),
        )
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and symbols at every layer of a daily run on the landed files."""
    bronze_df = good_quotes(flatten_files(read_table(spark, data_dir, "landed_files")))
    return count_layers(bronze_df, read_table(spark, data_dir, "stored_prices"))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the stored quotes per symbol to count the rows a high-water-mark load misses."""
    return reconcile(
        read_silver_quotes(spark, data_dir), read_stored_quotes(spark, data_dir)
    )
