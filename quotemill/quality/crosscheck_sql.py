"""DuckDB reference queries for cross-checking audit results. Used only in tests."""

from quotemill.plans.crosscheck_sql import (
    GOLD,
    LANDED_BRONZE,
    FILES_WITH_SYMBOL,
    SAME_VALUES,
    SILVER,
    STORED,
    build_gold_sql,
    newer_than_stored_sql,
    build_silver_sql,
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER (NOT {is_finite}) AS n_not_finite, count(DISTINCT {value}) FILTER ({is_finite}) AS n_distinct,
        n_null + n_not_finite = 0 OR '{name}' IN ('open', 'high', 'low') AS passed
    FROM bronze_prices"""
    for name, value, is_finite in [
        ("symbol", "symbol", "true"),
        ("date", "CAST(date AS DATE)", "true"),
        *[
            (price, price, f"isfinite({price})")
            for price in ("open", "high", "low", "close")
        ],
        ("volume", "volume", "true"),
    ]
)

DUPLICATE_KEYS_SQL = """
SELECT symbol, CAST(date AS DATE) AS date, count(*) AS n_rows,
    count(DISTINCT (open, high, low, close, volume)) AS n_versions
FROM bronze_prices GROUP BY 1, 2 HAVING count(*) > 1"""

MISSING_RETURNS_SQL = f"""
SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date,
    CASE WHEN close IS NULL THEN 'no_close' WHEN previous_close IS NULL THEN 'no_previous_close'
         ELSE 'zero_previous_close' END AS cause
FROM {GOLD} QUALIFY previous_date IS NOT NULL AND daily_return_pct IS NULL"""

IMPOSSIBLE_BARS_SQL = f"""
WITH stored AS {STORED}
SELECT symbol, date, 'bad_price' AS rule FROM stored_prices
    WHERE len([p FOR p IN [open, high, low, close] IF p <= 0 OR NOT isfinite(p)]) > 0
UNION ALL SELECT symbol, date, 'high_below_low' FROM stored WHERE high < low
UNION ALL SELECT symbol, date, 'open_outside_range' FROM stored WHERE open < low OR open > high
UNION ALL SELECT symbol, date, 'close_outside_range' FROM stored WHERE close < low OR close > high
UNION ALL SELECT symbol, date, 'negative_volume' FROM stored WHERE volume < 0"""

FRESHNESS_SQL = f"""
WITH watched AS (
    SELECT symbol, (SELECT max(date) FROM stored_prices s WHERE s.symbol = w.symbol) AS last_date
    FROM (SELECT DISTINCT upper(symbol) AS symbol FROM watch_symbols) w),
lagged AS (
    SELECT *, CASE WHEN last_date IS NOT NULL
        THEN (SELECT count(DISTINCT date) FROM stored_prices WHERE date > last_date) END AS days_behind
    FROM watched)
SELECT *, CASE WHEN last_date IS NULL THEN 'missing' WHEN days_behind = 0 THEN 'current' ELSE 'stale' END AS status,
    EXISTS (FROM {FILES_WITH_SYMBOL} f WHERE f.symbol = lagged.symbol) AS has_file
FROM lagged"""

MISSING_DAY_GAPS_SQL = """
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM stored_prices)),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stored_prices GROUP BY symbol),
missing AS (
    SELECT symbol, date, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM spans JOIN days ON date BETWEEN first_date AND last_date ANTI JOIN stored_prices USING (symbol, date))
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days FROM missing GROUP BY symbol, run"""

FROZEN_RUNS_SQL = """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
        - row_number() OVER (PARTITION BY symbol, close, volume ORDER BY date) AS run
    FROM stored_prices WHERE isfinite(close) AND close > 0)
WHERE volume = 0 GROUP BY symbol, close, run HAVING count(*) >= 5"""

FETCH_SIZES_SQL = """
WITH days AS (SELECT date, rank() OVER (ORDER BY date DESC) AS age FROM (SELECT DISTINCT date FROM stored_prices)),
expected AS (
    FROM (SELECT symbol, min(date) AS first_date FROM stored_prices GROUP BY symbol) JOIN days ON date >= first_date),
lacking AS (
    SELECT symbol, count(*) FILTER (close IS NULL) AS missing_days,
        count(*) FILTER (close IS NULL AND age > 100) AS beyond_compact
    FROM expected LEFT JOIN (FROM stored_prices WHERE isfinite(close) AND close > 0) USING (symbol, date)
    GROUP BY symbol)
SELECT *, CASE WHEN beyond_compact = 0 THEN 'compact' ELSE 'full' END AS fetch_size
FROM (SELECT DISTINCT upper(symbol) AS symbol FROM watch_symbols) LEFT JOIN lacking USING (symbol)"""

LAYER_COUNTS_SQL = f"""
WITH bronze AS MATERIALIZED {LANDED_BRONZE}, silver AS {build_silver_sql("bronze")}, gold AS {build_gold_sql("silver")},
loaded AS {newer_than_stored_sql("gold")},
skipped AS (FROM gold ANTI JOIN loaded USING (symbol, date)),
warehouse AS (SELECT symbol, date FROM stored_prices UNION ALL SELECT symbol, date FROM loaded)
""" + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
        min(date) AS first_date, max(date) AS last_date
    FROM {layer}"""
    for layer in ("bronze", "silver", "gold", "loaded", "skipped", "warehouse")
)

RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT coalesce(n.symbol, o.symbol) AS symbol,
        CASE WHEN n.symbol IS NULL THEN 'stored_only'
             WHEN o.symbol IS NOT NULL THEN CASE WHEN {SAME_VALUES} THEN 'same' ELSE 'changed' END
             WHEN n.date < (SELECT max(date) FROM stored_prices s WHERE s.symbol = n.symbol) THEN 'backfill'
             ELSE 'new' END AS kind
    FROM {SILVER} n FULL JOIN {STORED} o ON n.symbol = o.symbol AND n.date = o.date)
SELECT symbol, count(*) FILTER (kind = 'same') AS n_same, count(*) FILTER (kind = 'changed') AS n_changed,
    count(*) FILTER (kind = 'backfill') AS n_backfill, count(*) FILTER (kind = 'new') AS n_new,
    count(*) FILTER (kind = 'stored_only') AS n_stored_only
FROM compared GROUP BY symbol"""
