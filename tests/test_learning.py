"""Tests for the models using NumPy reference fits and holdout data."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.analytics.crosscheck_sql import RETURNS_SUBQUERY
from quotemill.learning import anomalies, forecasts, per_symbol, segments
from quotemill.sources.datasets import read_table
from tests.builders import day, make_df, make_price_history, write_tables
from tests.comparing import assert_rows, collect_sorted_rows, run_sql, table_to_tuples


def load_return_histories(data_dir):
    """Load each symbol's dates and returns in chronological order."""
    sql = f"""
        SELECT symbol, list(date ORDER BY date), list(return_pct ORDER BY date)
        FROM {RETURNS_SUBQUERY} GROUP BY 1 ORDER BY 1"""
    return [
        (symbol, dates, np.array(returns))
        for symbol, dates, returns in table_to_tuples(run_sql(sql, data_dir))
    ]


def get_cutoff_date(data_dir):
    return table_to_tuples(run_sql("SELECT max(date) FROM stored_prices", data_dir))[0][
        0
    ] - timedelta(days=60)


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_direction_model_log_loss_is_comparable_to_newton_baseline(spark, data_dir):
    examples = [
        (
            (symbol, dates[i]),
            [1, *returns[i - 4 : i + 1]],
            returns[i + 1] > 0,
            dates[i + 1],
        )
        for symbol, dates, returns in load_return_histories(data_dir)
        for i in range(4, len(returns) - 1)
    ]
    keys, x, y, label_dates = (
        np.array(column) for column in zip(*examples, strict=True)
    )
    train = label_dates <= get_cutoff_date(data_dir)
    weights = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[train] @ weights))
        weights += np.linalg.solve(
            x[train].T * (p * (1 - p)) @ x[train], x[train].T @ (y[train] - p)
        )

    rows = collect_sorted_rows(forecasts.next_day_direction_model(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, label) for key, label in zip(keys[~train], y[~train], strict=True)
    ]
    baseline = log_loss(y[~train], 1 / (1 + np.exp(-x[~train] @ weights)))
    assert log_loss(y[~train], np.array([row[3] for row in rows])) <= baseline + 0.003


def test_volatility_model_error_is_comparable_to_least_squares_baseline(
    spark, data_dir
):
    def trailing_std(returns, end_index, window_size):
        return returns[end_index + 1 - window_size : end_index + 1].std(ddof=1)

    examples = [
        (
            symbol,
            dates[i],
            [1, trailing_std(r, i, 5), trailing_std(r, i, 20)],
            trailing_std(r, i + 5, 5),
            dates[i + 5],
        )
        for symbol, dates, r in load_return_histories(data_dir)
        for i in range(19, len(r) - 5)
    ]
    symbols, dates, x, y, label_dates = (
        np.array(column) for column in zip(*examples, strict=True)
    )
    train = label_dates <= get_cutoff_date(data_dir)
    test = dates > get_cutoff_date(data_dir)
    baseline = x[test] @ np.linalg.lstsq(x[train], y[train])[0]

    forecast_df = forecasts.volatility_forecast_model(spark, data_dir)
    assert_rows(
        forecast_df.drop("forecast"),
        zip(symbols[test], dates[test], y[test], strict=True),
    )
    predicted = np.array([row[3] for row in collect_sorted_rows(forecast_df)])
    assert predicted.min() >= 0
    assert np.linalg.norm(predicted - y[test]) <= 1.02 * np.linalg.norm(
        baseline - y[test]
    )


@pytest.mark.parametrize(
    "predict", [forecasts.predict_direction, forecasts.forecast_volatility]
)
def test_data_after_cutoff_does_not_leak_into_training(
    spark, dirty_dir, tmp_path, predict
):
    quotes = read_table(spark, dirty_dir, "stored_prices")
    is_other_symbol_holdout = (F.col("date") > get_cutoff_date(dirty_dir)) & (
        F.col("symbol") != "HOT"
    )
    perturbed_df = quotes.withColumn(
        "close",
        F.when(is_other_symbol_holdout, F.dayofmonth("date")).otherwise(F.col("close")),
    )
    before = predict(quotes, str(tmp_path / "before"))
    after = predict(perturbed_df, str(tmp_path / "after"))
    assert_rows(
        after.filter("symbol = 'HOT'"),
        collect_sorted_rows(before.filter("symbol = 'HOT'")),
    )


def test_forecasts_without_training_examples(spark, tmp_path):
    recent_quotes = make_df(
        spark, "stored_prices", make_price_history("A", [1, -1] * 15)
    )
    assert set(
        collect_sorted_rows(
            forecasts.predict_direction(recent_quotes, str(tmp_path / "a")),
            "probability",
        )
    ) == {(0.5,)}
    assert set(
        collect_sorted_rows(
            forecasts.forecast_volatility(recent_quotes, str(tmp_path / "b")),
            "forecast",
        )
    ) == {(None,)}


def test_forecasts_with_constant_prices(spark, tmp_path):
    flat_quotes = make_df(spark, "stored_prices", make_price_history("A", [0] * 120))
    assert all(
        0 < p < 0.01
        for (p,) in collect_sorted_rows(
            forecasts.predict_direction(flat_quotes, str(tmp_path / "a")), "probability"
        )
    )
    assert set(
        collect_sorted_rows(
            forecasts.forecast_volatility(flat_quotes, str(tmp_path / "b")), "forecast"
        )
    ) == {(0.0,)}


def compute_reference_garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and next-step volatility for scalar or array parameters."""
    residuals = returns - returns.mean()
    long_run_variance = variance = (residuals**2).mean()
    log_likelihood = 0
    for residual in residuals:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + residual**2 / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * residual**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_reach_grid_search_max_likelihood(spark, data_dir):
    grid = np.array([(a, b) for a in range(50) for b in range(50 - a)]).T / 50
    eligible = [
        (s, r)
        for s, _, r in load_return_histories(data_dir)
        if len(r) >= 100 and r.min() < r.max()
    ]
    fits = collect_sorted_rows(per_symbol.garch_models_per_symbol(spark, data_dir))
    for (symbol, returns), (fit_symbol, n_returns, alpha, beta, *results) in zip(
        eligible, fits, strict=True
    ):
        assert (fit_symbol, n_returns) == (symbol, len(returns))
        assert min(alpha, beta) >= 0 and alpha + beta < 1
        assert results == pytest.approx(
            compute_reference_garch(returns, alpha, beta), rel=1e-9
        )
        assert results[0] >= compute_reference_garch(returns, *grid)[0].max() - 0.01


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def kmeans_cost(points, rng):
    centroids = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(50):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == index].mean(axis=0) for index in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_good_segments(segments_df):
    rows = np.array(
        collect_sorted_rows(segments_df, "segment", "log_volatility", "log_volume")
    )
    labels = rows[:, 0] - 1
    points = rows[:, 1:] / rows[:, 1:].std(axis=0)
    centroids = np.array([points[labels == index].mean(axis=0) for index in range(4)])
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= 1.1 * min(
        kmeans_cost(points, rng) for _ in range(20)
    )


def test_risk_segments_are_comparable_to_kmeans_baseline(spark, data_dir):
    segments_df = segments.symbol_risk_segments(spark, data_dir)
    expected = [
        (s, np.log(r.std(ddof=1)))
        for s, _, r in load_return_histories(data_dir)
        if len(r) >= 20 and r.std() > 0
    ]
    assert_rows(segments_df.select("symbol", "log_volatility"), expected)
    assert_good_segments(segments_df)


def make_features_df(spark, points):
    rows = [(str(index), float(x), float(y)) for index, (x, y) in enumerate(points)]
    return make_df(
        spark, "symbol string, log_volatility double, log_volume double", rows
    )


def test_segmentation_with_more_symbols_than_grid_cells(spark, tmp_path):
    features = make_features_df(
        spark, np.random.default_rng(1).standard_normal((8_000, 2))
    )
    assert_good_segments(
        segments.segment_symbols(features, str(tmp_path / "model.json"))
    )
    assert len(json.loads((tmp_path / "model.json").read_text())["segment_means"]) == 4


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0, 5), (1e-4, 5), (2e-4, 5), (9, 5)], [1, 2, 3, 4]),
        ([(0.1, 0.7)] * 3 + [(0.3, 0.2)] * 3, [1, 1, 1, 2, 2, 2]),
        ([(1, 1)], [1]),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, tmp_path, points, expected):
    segments_df = segments.segment_symbols(
        make_features_df(spark, points), str(tmp_path / "model.json")
    )
    assert [
        segment for _, segment in collect_sorted_rows(segments_df, "symbol", "segment")
    ] == expected


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = np.random.default_rng(6)
    quotes = []
    for index in range(10):
        closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.005 * (index + 1), 150)))
        volumes = rng.lognormal(8 + index, 0.3, 150).astype(int)
        if index == 0:
            closes[70:] /= 2
        if index == 1:
            closes[40] *= 10
        if index == 2:
            volumes[90] *= 1_000
        if index == 3:
            volumes[20] = -1
        for offset, (close, volume) in enumerate(
            zip(closes.tolist(), volumes.tolist(), strict=True)
        ):
            spread = rng.lognormal(-4.5, 0.3)
            quotes.append(
                (
                    f"S{index}",
                    day(offset),
                    close,
                    close * (1 + spread),
                    close * (1 - spread),
                    close,
                    volume,
                )
            )

    scores = anomalies.bar_anomaly_scores(
        spark, write_tables(tmp_path, {"stored_prices": quotes})
    )
    assert collect_sorted_rows(
        scores.filter("verdict != 'normal'"), "symbol", "date", "verdict"
    ) == [
        ("S0", day(70), "likely_split"),
        ("S1", day(40), "outlier"),
        ("S1", day(41), "outlier"),
        ("S2", day(90), "outlier"),
        ("S3", day(20), "invalid"),
    ]


def test_every_stored_quote_gets_a_finite_anomaly_score(spark, data_dir):
    rows = collect_sorted_rows(
        anomalies.bar_anomaly_scores(spark, data_dir), "symbol", "date", "score"
    )
    assert [row[:2] for row in rows] == collect_sorted_rows(
        read_table(spark, data_dir, "stored_prices"), "symbol", "date"
    )
    assert np.isfinite([row[2] for row in rows]).all()
