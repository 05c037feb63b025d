"""Risk measures: market beta, sigma-clipped volatility and return quantiles."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.operators.history import (
    symbol_date_window,
    trailing_window,
    map_histories,
    filter_valid_closes,
    iter_return_series,
    compute_returns,
    repartition_by_symbol,
)
from quotemill.schemas import DOUBLE, INT, LONG, STRING, build_schema
from quotemill.sources.datasets import read_table

BETA_WINDOW_ROWS = 60

CLIP_STDDEVS = 3
MIN_RETURNS_TO_CLIP = 20
CLIPPED_VOLATILITY_SCHEMA = build_schema(
    symbol=STRING,
    n_returns=LONG,
    n_kept=LONG,
    n_rounds=INT,
    raw_volatility=DOUBLE,
    clipped_volatility=DOUBLE,
)

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the number of returns divided by this value.
QUANTILE_ACCURACY = 4_000


def compute_market_beta(quotes: DataFrame) -> DataFrame:
    """Compute rolling beta and correlation of each symbol's last 60 returns against the equal-weighted market return."""
    returns = compute_returns(repartition_by_symbol(quotes))
    # One row per trading day. Broadcasting it keeps the returns partitioned and sorted for the next window.
    market_returns = F.broadcast(
        returns.groupBy("date").agg(F.avg("return_pct").alias("market_return"))
    )
    beta_window = trailing_window(BETA_WINDOW_ROWS)
    moments = {
        "row": F.row_number().over(symbol_date_window()),
        "covariance": F.covar_pop("return_pct", "market_return").over(beta_window),
        "own_variance": F.var_pop("return_pct").over(beta_window),
        "market_variance": F.var_pop("market_return").over(beta_window),
    }
    return (
        returns.join(market_returns, "date")
        .withColumns(moments)
        .where(F.col("row") >= BETA_WINDOW_ROWS)
        .select(
            "symbol",
            "date",
            "market_return",
            F.try_divide("covariance", "market_variance").alias("beta"),
            F.try_divide(
                "covariance", F.sqrt("own_variance") * F.sqrt("market_variance")
            ).alias("correlation"),
        )
    )


def clip_outliers(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's volatility before and after iteratively removing returns beyond three standard deviations.

    Symbols are independent, so each is iterated within its task and the job needs only one shuffle.
    """
    return map_histories(
        filter_valid_closes(quotes).select("symbol", "date", "close"),
        _clip_histories,
        CLIPPED_VOLATILITY_SCHEMA,
    )


def _clip_histories(histories: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for symbol, returns in iter_return_series(histories, MIN_RETURNS_TO_CLIP):
        inliers, n_rounds = returns, 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > CLIP_STDDEVS * inliers.std(ddof=1) + TOLERANCE
        ).any():
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        rows.append(
            (
                symbol,
                len(returns),
                len(inliers),
                n_rounds,
                returns.std(ddof=1),
                inliers.std(ddof=1),
            )
        )
    return pd.DataFrame(rows, columns=CLIPPED_VOLATILITY_SCHEMA.names)


def estimate_return_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate quantiles of all symbols' returns, per month and overall (period "all"), using mergeable sketches."""
    estimates = F.percentile_approx(
        "return_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_returns(quotes)
        .select(F.trunc("date", "month").alias("month"), "return_pct")
        .rollup("month")
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimates"))
        .where(F.col("n_returns") > 0)
        .select(
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
            "n_returns",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling market beta of each stored symbol."""
    return compute_market_beta(read_table(spark, data_dir, "stored_prices"))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored symbol's volatility, excluding outliers such as splits and bad quotes."""
    return clip_outliers(read_table(spark, data_dir, "stored_prices"))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of the stored returns, as a market-wide value at risk."""
    return estimate_return_quantiles(read_table(spark, data_dir, "stored_prices"))
