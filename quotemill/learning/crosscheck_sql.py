"""DuckDB reference query for the volume model, the only model with a closed-form solution. Used only in tests."""

VOLUME_MODELS_SQL = """
WITH pairs AS (
    SELECT symbol, date, ln(volume) AS y, lag(ln(volume)) OVER (PARTITION BY symbol ORDER BY date) AS x
    FROM stored_prices WHERE volume > 0 QUALIFY x IS NOT NULL),
fits AS (
    SELECT symbol, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs GROUP BY symbol HAVING count(*) >= 20 AND min(x) < max(x))
SELECT symbol, count(*) AS n_pairs, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    exp(intercept + slope * arg_max(y, date)) AS next_volume
FROM pairs JOIN fits USING (symbol) GROUP BY symbol, intercept, slope"""
