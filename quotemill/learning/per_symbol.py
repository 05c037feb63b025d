"""Small models fitted independently for each symbol. Each job requires a single shuffle by symbol."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.history import (
    symbol_date_window,
    map_histories,
    filter_valid_closes,
    iter_return_series,
)
from quotemill.schemas import DOUBLE, LONG, STRING, build_schema
from quotemill.sources.datasets import read_table, write_and_reload
from quotemill.workspace import allocate_scratch_dir

MIN_VOLUME_PAIRS = 20

MIN_GARCH_RETURNS = 100
GRID_STEPS = 50
GARCH_MODEL_SCHEMA = build_schema(
    symbol=STRING,
    n_returns=LONG,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility=DOUBLE,
)


def fit_volume_models(quotes: DataFrame) -> DataFrame:
    """Fit an AR(1) model to each symbol's daily log volume and forecast its next volume."""
    slope = F.regr_slope("y", "x")
    intercept = F.regr_intercept("y", "x")
    full_history_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    return (
        quotes.where(F.col("volume") > 0)
        .select("symbol", "date", F.log("volume").alias("y"))
        .withColumn("x", F.lag("y").over(symbol_date_window()))
        .where(F.isnotnull("x"))
        # Compute residuals per row, since sums of squares suffer catastrophic cancellation on a near-perfect fit.
        .withColumns(
            {
                "slope": slope.over(full_history_window),
                "intercept": intercept.over(full_history_window),
            }
        )
        .groupBy("symbol", "intercept", "slope")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sqrt(F.avg(residual**2)).alias("rmse"),
            F.max_by("y", "date").alias("last_y"),
        )
        .where((F.col("n_pairs") >= MIN_VOLUME_PAIRS) & F.isnotnull("slope"))
        .withColumn(
            "next_volume", F.exp(F.col("intercept") + F.col("slope") * F.col("last_y"))
        )
        .select("symbol", "n_pairs", "intercept", "slope", "rmse", "next_volume")
    )


def fit_garch_models(quotes: DataFrame) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting to each symbol with at least 100 returns that are not all equal.

    Stock splits and flat periods give the likelihood multiple local maxima, so alpha and beta are chosen by an
    exhaustive grid search (step 0.02) rather than a local optimizer.
    """
    return map_histories(
        filter_valid_closes(quotes).select("symbol", "date", "close"),
        _fit_histories,
        GARCH_MODEL_SCHEMA,
    )


def _fit_histories(histories: pd.DataFrame) -> pd.DataFrame:
    rows = [
        (symbol, len(returns), *_fit_garch(returns))
        for symbol, returns in iter_return_series(histories, MIN_GARCH_RETURNS)
        if returns.min() < returns.max()
    ]
    return pd.DataFrame(rows, columns=GARCH_MODEL_SCHEMA.names)


def _fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Return the best-fitting alpha and beta, their log-likelihood, and the one-step-ahead volatility forecast."""
    squared_residuals = (returns - returns.mean()) ** 2
    long_run_variance = squared_residuals.mean()
    grid = np.arange(GRID_STEPS) / GRID_STEPS

    # Each conditional variance is long_run_variance + alpha * excess, where excess depends only on beta. The
    # recursion therefore runs once for all betas, and each alpha is evaluated with a vectorized operation.
    excess = np.zeros((len(squared_residuals) + 1, GRID_STEPS))
    for day, shock in enumerate(squared_residuals - long_run_variance):
        excess[day + 1] = shock + grid * excess[day]
    in_sample_excess = np.ascontiguousarray(excess[:-1].T)
    next_excess = excess[-1]

    log_likelihood = np.full((GRID_STEPS, GRID_STEPS), -np.inf)
    for step, alpha in enumerate(grid):
        variances = long_run_variance + alpha * in_sample_excess[: GRID_STEPS - step]
        log_likelihood[step, : GRID_STEPS - step] = -0.5 * (
            np.log(variances) + squared_residuals / variances
        ).sum(axis=1)
    alpha_idx, beta_idx = np.unravel_index(
        log_likelihood.argmax(), log_likelihood.shape
    )
    return (
        grid[alpha_idx],
        grid[beta_idx],
        log_likelihood[alpha_idx, beta_idx],
        np.sqrt(long_run_variance + grid[alpha_idx] * next_excess[beta_idx]),
    )


def volume_models_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an AR(1) log-volume model for each stored symbol, and forecast its next day's volume."""
    return write_and_reload(
        fit_volume_models(read_table(spark, data_dir, "stored_prices")),
        allocate_scratch_dir(spark, "volume-models"),
    )


def garch_models_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a GARCH(1,1) model for each stored symbol, and forecast its next day's volatility."""
    return write_and_reload(
        fit_garch_models(read_table(spark, data_dir, "stored_prices")),
        allocate_scratch_dir(spark, "garch-models"),
    )
