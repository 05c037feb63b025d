"""Anomaly scores that prioritize likely data errors and unadjusted splits for review.

The model summarizes each symbol's return, range and volume by median and interquartile range (IQR), which are
robust to the errors being detected. It then estimates the feature correlations across all symbols: a large move
on heavy volume suggests news, while the same move without volume is suspect. A quote's score is its Mahalanobis
distance from the symbol's baseline, in standard deviations.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.analytics.splits import with_split_ratio
from quotemill.functions.numbers import is_positive_price
from quotemill.operators.history import symbol_date_window
from quotemill.schemas import DOUBLE, PRICE_COLUMNS, STRING, build_schema
from quotemill.sources import files
from quotemill.sources.datasets import read_dataset, read_table, write_and_reload
from quotemill.workspace import materialize, allocate_scratch_dir

FEATURES = ["return", "range", "volume"]
SYMBOL_STATS_SCHEMA = build_schema(
    symbol=STRING,
    **{f"{name}_{stat}": DOUBLE for name in FEATURES for stat in ("centre", "spread")},
)

# The IQR of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Prior weight, in days, for shrinking a symbol's spread toward the market's. Stabilizes short or flat histories.
PRIOR_DAYS = 20
MIN_SPREAD = 1e-3
MAX_INLIER_Z_SCORE = 4

REVIEW_THRESHOLD = 6.0
INVALID_SCORE = 100.0


def build_bar_features(quotes: DataFrame) -> DataFrame:
    """Compute each quote's three log-scale features (null for invalid inputs), `split_ratio` and `is_valid` flag."""
    close = F.when(is_positive_price("close"), F.col("close"))
    low, high = F.col("low"), F.col("high")
    has_valid_range = is_positive_price(low) & is_positive_price(high) & (low <= high)
    checks = [
        has_valid_range,
        F.col("volume") >= 0,
        *[F.col(name).between(low, high) for name in PRICE_COLUMNS],
    ]
    return with_split_ratio(quotes).select(
        "symbol",
        "date",
        F.log(close / F.lag(close).over(symbol_date_window())).alias("return"),
        F.when(has_valid_range, F.log(F.log(high / low) + MIN_SPREAD)).alias("range"),
        F.when(F.col("volume") >= 0, F.log1p("volume")).alias("volume"),
        "split_ratio",
        F.least(*[F.coalesce(check, F.lit(False)) for check in checks]).alias(
            "is_valid"
        ),
    )


def fit_anomaly_model(features: DataFrame, model_path: str) -> None:
    """Fit per-symbol statistics and the features' inverse correlation matrix, and save them to a new folder."""
    quartiles = [F.percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in FEATURES]
    symbol_quartiles = materialize(
        features.groupBy("symbol").agg(
            F.count_if("is_valid").alias("n_days"), *quartiles
        ),
        "quartiles",
    )
    spreads = [(F.col(name)[2] - F.col(name)[0]) / IQR_PER_STDDEV for name in FEATURES]
    market_spreads = symbol_quartiles.agg(
        *[F.percentile_approx(spread, 0.5) for spread in spreads]
    ).first()
    symbol_weight = F.col("n_days") / (F.col("n_days") + PRIOR_DAYS)
    stat_columns = {}
    for name, spread, market_spread in zip(
        FEATURES, spreads, market_spreads, strict=True
    ):
        stat_columns[f"{name}_centre"] = F.col(name)[1]
        stat_columns[f"{name}_spread"] = symbol_weight * spread + (
            1 - symbol_weight
        ) * max(market_spread or 0.0, MIN_SPREAD)
    symbol_stats = write_and_reload(
        symbol_quartiles.withColumns(stat_columns).select(*SYMBOL_STATS_SCHEMA.names),
        f"{model_path}/norms",
    )

    is_inlier = F.col("is_valid") & (
        F.greatest(*map(F.abs, FEATURES)) < MAX_INLIER_Z_SCORE
    )
    inliers = _standardize_features(features, symbol_stats).filter(is_inlier)
    correlations = [
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        for a, b in combinations(FEATURES, 2)
    ]
    upper_triangle = np.zeros((len(FEATURES), len(FEATURES)))
    upper_triangle[np.triu_indices_from(upper_triangle, 1)] = [
        value or 0.0 for value in inliers.agg(*correlations).first()
    ]
    # Shrink the correlations slightly to keep the matrix invertible.
    precision = np.linalg.inv(
        np.eye(len(FEATURES)) + 0.95 * (upper_triangle + upper_triangle.T)
    )
    files.create_json(
        features.sparkSession, f"{model_path}/precision.json", precision.tolist()
    )


def score_bars(features: DataFrame, model_path: str) -> DataFrame:
    """Return each quote's `score`, the feature with the largest absolute z-score, and a `verdict`.

    "invalid" quotes have missing or impossible values. A "likely_split" is an outlier that `analytics.splits`
    recognizes as a split. Other high scores are labeled "outlier", and the rest "normal".
    """
    spark = features.sparkSession
    symbol_stats = read_dataset(spark, f"{model_path}/norms", SYMBOL_STATS_SCHEMA)
    precision = files.read_json(spark, f"{model_path}/precision.json")
    terms = [
        f"{precision[i][j]!r}D * `{a}` * `{b}`"
        for i, a in enumerate(FEATURES)
        for j, b in enumerate(FEATURES)
    ]
    distance = F.sqrt(F.expr(" + ".join(terms)))
    main_feature = F.greatest(
        *[
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in FEATURES
        ]
    )
    verdict = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("score") < REVIEW_THRESHOLD, "normal")
        .when(F.isnotnull("split_ratio"), "likely_split")
        .otherwise("outlier")
    )
    return (
        _standardize_features(features, symbol_stats)
        .withColumn(
            "score", distance + F.when(F.col("is_valid"), 0.0).otherwise(INVALID_SCORE)
        )
        .select(
            "symbol",
            "date",
            "score",
            main_feature["name"].alias("main_feature"),
            verdict.alias("verdict"),
        )
    )


def _standardize_features(features: DataFrame, symbol_stats: DataFrame) -> DataFrame:
    """Convert features to robust per-symbol z-scores, using 0 where the feature or its statistics are missing."""
    z_scores = {
        name: (F.col(name) - F.col(f"{name}_centre")) / F.col(f"{name}_spread")
        for name in FEATURES
    }
    return (
        features.join(symbol_stats, "symbol", "left")
        .withColumns(z_scores)
        .fillna(0.0, FEATURES)
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly model to the stored quotes and score each quote for review."""
    features = materialize(
        build_bar_features(read_table(spark, data_dir, "stored_prices")), "bar-features"
    )
    model_path = allocate_scratch_dir(spark, "anomaly-model")
    fit_anomaly_model(features, model_path)
    return score_bars(features, model_path)
