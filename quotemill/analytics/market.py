"""Cross-sectional reports: rankings, top movers, market breadth and deciles.

The number of symbols per date or month is unbounded, so no report sorts a whole date or month in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import percent_change, round_half_up
from quotemill.operators.history import compute_returns, with_returns
from quotemill.operators.ordered import with_row_number, with_preceding_aggregate
from quotemill.operators.skew import salted_join
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize

# Round to this many decimals before ranking so floating-point error does not affect the order.
RANK_DECIMALS = 6
N_TOP_MOVERS = 10
MIN_MONTHLY_RETURNS = 10


def summarize_symbols(quotes: DataFrame) -> DataFrame:
    """Return each symbol's full-history statistics and its rank by total return. Ties share a rank."""
    stats = (
        with_returns(quotes)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            percent_change(F.min_by("close", "date"), F.max_by("close", "date")).alias(
                "total_return_pct"
            ),
            F.stddev_samp("return_pct").alias("volatility"),
            F.max("return_pct").alias("best_return"),
            F.min("return_pct").alias("worst_return"),
            F.median("volume").alias("median_volume"),
        )
    )
    summary = materialize(stats, "summary").withColumn(
        "loss", -round_half_up("total_return_pct", RANK_DECIMALS)
    )
    offsets = with_preceding_aggregate(
        summary.groupBy("loss").count(), [], ["loss"], "n_ahead", F.sum, F.col("count")
    )
    ranked = salted_join(summary, offsets, ["loss"], spread_by="symbol")
    return ranked.select(
        *stats.columns, (F.coalesce("n_ahead", F.lit(0)) + 1).alias("return_rank")
    )


def find_top_movers(quotes: DataFrame, top_n: int = N_TOP_MOVERS) -> DataFrame:
    """Return each day's top gainers and losers. Each task keeps only its local top N before the shuffle by date."""
    return_pct = F.col("return_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.desc("magnitude"), "symbol"
    )
    return (
        compute_returns(quotes)
        .filter(return_pct != 0)
        .withColumn("side", F.when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("magnitude", round_half_up(F.abs(return_pct), RANK_DECIMALS))
        .select(
            "date",
            "side",
            F.row_number().over(rank_window).alias("position"),
            "symbol",
            "close",
            "return_pct",
        )
        .filter(F.col("position") <= top_n)
    )


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts, mean and exact median returns, and an equal-weight index."""
    returns = materialize(
        compute_returns(quotes).select("date", "return_pct", "symbol"), "returns"
    )
    return_pct = F.col("return_pct")
    # One row per trading day: small enough to broadcast and to use in a single-partition window.
    daily_stats = returns.groupBy("date").agg(
        F.count("*").alias("n_returns"),
        F.count_if(return_pct > 0).alias("advancers"),
        F.count_if(return_pct < 0).alias("decliners"),
        F.count_if(return_pct == 0).alias("unchanged"),
        F.avg(return_pct).alias("mean_return"),
    )
    is_median_row = F.abs(2 * F.col("position") - 1 - F.col("n_returns")) <= 1
    cumulative_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_row_number(returns, ["date"], ["return_pct", "symbol"])
        .join(F.broadcast(daily_stats), "date")
        .filter(is_median_row)
        .groupBy("date", "advancers", "decliners", "unchanged", "mean_return")
        .agg(F.avg(return_pct).alias("median_return"))
        .withColumn(
            "advance_decline_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(cumulative_window),
        )
        .withColumn(
            "index_level",
            100 * F.product(1 + F.col("mean_return") / 100).over(cumulative_window),
        )
    )


def compute_decile_returns(quotes: DataFrame) -> DataFrame:
    """Group each month's symbols into volatility deciles and compute each decile's mean next-month return."""
    month_window = Window.partitionBy("symbol").orderBy("month")
    has_next_month = F.lead("month").over(month_window) == F.add_months("month", 1)
    next_return = F.when(
        has_next_month,
        percent_change("last_close", F.lead("last_close").over(month_window)),
    )
    monthly_stats = materialize(
        with_returns(quotes)
        .groupBy("symbol", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("return_pct").alias("n_returns"),
            F.stddev_samp("return_pct").alias("volatility"),
            F.max_by("close", "date").alias("last_close"),
        )
        .withColumns(
            {
                "next_return": next_return,
                "rounded": round_half_up("volatility", RANK_DECIMALS),
            }
        )
        .filter(F.col("n_returns") >= MIN_MONTHLY_RETURNS),
        "monthly",
    )
    # One row per calendar month, so it is safe to broadcast.
    symbols_per_month = F.broadcast(
        monthly_stats.groupBy("month").agg(F.count("*").alias("n_members"))
    )
    return (
        with_row_number(monthly_stats, ["month"], ["rounded", "symbol"])
        .join(symbols_per_month, "month")
        .groupBy(
            "month",
            F.expr("int(1 + 10 * (position - 1) div n_members)").alias("decile"),
        )
        .agg(
            F.count("*").alias("n_symbols"),
            F.avg("volatility").alias("mean_volatility"),
            F.count("next_return").alias("n_followed"),
            F.avg("next_return").alias("next_return_pct"),
        )
    )


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and rank the performance of each symbol in `stored_prices`."""
    return summarize_symbols(read_table(spark, data_dir, "stored_prices"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day in `stored_prices`."""
    return find_top_movers(read_table(spark, data_dir, "stored_prices"))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth from `stored_prices` and compound the mean returns into an index."""
    return compute_market_breadth(read_table(spark, data_dir, "stored_prices"))


def volatility_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for each month's volatility deciles from `stored_prices`."""
    return compute_decile_returns(read_table(spark, data_dir, "stored_prices"))
