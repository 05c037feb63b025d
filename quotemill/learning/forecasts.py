"""Forecasting models pooled across all symbols, with the table's last 60 days held out as the test set."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.history import (
    symbol_date_window,
    trailing_window,
    compute_returns,
)
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

TEST_DAYS = 60

N_DIRECTION_LAGS = 5
# Clip probabilities to [epsilon, 1 - epsilon], since stock splits or bad prices can produce extreme features.
PROBABILITY_EPSILON = 1e-9

FORECAST_HORIZON = 5
VOLATILITY_WINDOWS = (5, 20)


def get_training_cutoff(quotes: DataFrame) -> Column:
    """Return the last date that may be used for training, for both features and labels."""
    max_epoch_day = quotes.agg(F.max(F.unix_date("date"))).first()[0]
    return F.date_from_unix_date(F.lit(max_epoch_day).cast("int") - TEST_DAYS)


def build_direction_examples(quotes: DataFrame) -> DataFrame:
    """Build examples with the last five returns as `inputs`, starting with the current one.

    The `went_up` label indicates whether the next close was higher, and is known on `label_date`.
    """
    return (
        compute_returns(quotes)
        .select(
            "symbol",
            "date",
            F.array(
                *[
                    F.lag("return_pct", lag).over(symbol_date_window())
                    for lag in range(N_DIRECTION_LAGS)
                ]
            ).alias("inputs"),
            (F.lead("close").over(symbol_date_window()) > F.col("close")).alias(
                "went_up"
            ),
            F.lead("date").over(symbol_date_window()).alias("label_date"),
        )
        .filter(F.isnotnull(F.element_at("inputs", -1)) & F.isnotnull("label_date"))
    )


def predict_direction(quotes: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic regression, save it to a new path, and score the test set with the reloaded model."""
    examples = materialize(build_direction_examples(quotes), "examples").withColumn(
        "features", array_to_vector("inputs")
    )
    is_training = F.col("label_date") <= get_training_cutoff(quotes)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("probability", F.lit(0.5))
    else:
        LogisticRegression().fit(
            train_df.withColumn("label", F.col("went_up").cast("double"))
        ).save(model_path)
        up_probability = F.least(
            F.greatest(vector_to_array("probability")[1], F.lit(PROBABILITY_EPSILON)),
            F.lit(1 - PROBABILITY_EPSILON),
        )
        scored_df = (
            LogisticRegressionModel.load(model_path)
            .transform(test_df)
            .withColumn("probability", up_probability)
        )

    went_up = F.col("went_up")
    probability = F.col("probability")
    log_loss = -F.avg(F.log(F.when(went_up, probability).otherwise(1 - probability)))
    accuracy = F.avg(((probability > 0.5) == went_up).cast("double"))
    log.info(
        "Direction model: test log loss %s, accuracy %s",
        *scored_df.agg(log_loss, accuracy).first()
    )
    return scored_df.select("symbol", "date", "went_up", "probability")


def build_volatility_examples(quotes: DataFrame) -> DataFrame:
    """Build examples with the standard deviations of the last 5 and 20 returns as `inputs`.

    The `actual` label is the standard deviation of the next five returns.
    """
    return (
        compute_returns(quotes)
        .select(
            "symbol",
            "date",
            F.row_number().over(symbol_date_window()).alias("n_returns"),
            F.array(
                *[
                    F.stddev_samp("return_pct").over(trailing_window(length))
                    for length in VOLATILITY_WINDOWS
                ]
            ).alias("inputs"),
            F.stddev_samp("return_pct")
            .over(symbol_date_window().rowsBetween(1, FORECAST_HORIZON))
            .alias("actual"),
            F.lead("date", FORECAST_HORIZON)
            .over(symbol_date_window())
            .alias("label_date"),
        )
        .filter(
            (F.col("n_returns") >= max(VOLATILITY_WINDOWS)) & F.isnotnull("label_date")
        )
    )


def forecast_volatility(quotes: DataFrame, model_path: str) -> DataFrame:
    """Fit a linear regression, save it to a new path, and score examples after the cutoff with the reloaded model."""
    examples = materialize(build_volatility_examples(quotes), "examples").withColumn(
        "features", array_to_vector("inputs")
    )
    cutoff = get_training_cutoff(quotes)
    train_df = examples.filter(F.col("label_date") <= cutoff)
    test_df = examples.filter(F.col("date") > cutoff)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("forecast", F.lit(None).cast("double"))
    else:
        LinearRegression(labelCol="actual", solver="normal").fit(train_df).save(
            model_path
        )
        predictions = LinearRegressionModel.load(model_path).transform(test_df)
        scored_df = predictions.withColumn(
            "forecast", F.greatest("prediction", F.lit(0.0))
        )

    rmse = scored_df.agg(
        F.sqrt(F.avg((F.col("forecast") - F.col("actual")) ** 2))
    ).first()[0]
    log.info("Volatility model: root mean squared test error %s", rmse)
    return scored_df.select("symbol", "date", "actual", "forecast")


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from five stored returns whether the next close rises."""
    return predict_direction(
        read_table(spark, data_dir, "stored_prices"),
        allocate_scratch_dir(spark, "direction-model"),
    )


def volatility_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stored symbol's volatility over its next five days."""
    return forecast_volatility(
        read_table(spark, data_dir, "stored_prices"),
        allocate_scratch_dir(spark, "volatility-model"),
    )
