"""DuckDB reference queries for validating the exact reports on stored quotes. Used only in tests."""

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY date"

PRICES_SUBQUERY = f"""(
    SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS n, lag(close) OVER ({SYMBOL_WINDOW}) AS previous_close,
        (close - previous_close) / previous_close * 100 AS return_pct
    FROM stored_prices WHERE isfinite(close) AND close > 0)"""
RETURNS_SUBQUERY = f"(FROM {PRICES_SUBQUERY} WHERE n > 1)"

FORWARD_FILLED_CLOSES_SQL = f"""
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM stored_prices)),
wanted AS (
    SELECT symbol, date, day
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stored_prices GROUP BY symbol)
    JOIN days ON date BETWEEN first_date AND last_date),
known AS (FROM {PRICES_SUBQUERY} JOIN days USING (date))
SELECT w.symbol, w.date, k.close, k.date AS source_date, CAST(w.day - k.day AS INTEGER) AS age_days
FROM wanted w ASOF JOIN known k ON w.symbol = k.symbol AND w.date >= k.date"""

PERIOD_BARS_SQL = f"""
WITH bars AS (
    SELECT symbol, period, CAST(date_trunc(period, date) AS DATE) AS period_start, count(*) AS n_days,
        first(open ORDER BY date) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
        min(low) FILTER (isfinite(low)) AS low, last(close ORDER BY date) AS close,
        TRY_CAST(sum(volume) AS BIGINT) AS volume
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM {PRICES_SUBQUERY}) GROUP BY 1, 2, 3)
SELECT *, (close / lag(close) OVER (PARTITION BY symbol, period ORDER BY period_start) - 1) * 100 AS return_pct
FROM bars"""

RANGE_52_WEEKS_SQL = f"""
SELECT symbol, date, close, max(close) OVER frame AS high_52w, min(close) OVER frame AS low_52w,
    (close - low_52w) / nullif(high_52w - low_52w, 0) AS range_position,
    coalesce(close > max(close) OVER earlier, false) AS new_high
FROM {PRICES_SUBQUERY}
WINDOW frame AS ({SYMBOL_WINDOW} RANGE INTERVAL 363 DAYS PRECEDING),
    earlier AS ({SYMBOL_WINDOW} RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

VOLUME_SPIKES_SQL = f"""
SELECT symbol, date, volume, avg(volume) OVER earlier AS baseline, volume / baseline AS ratio
FROM stored_prices WHERE volume >= 0
WINDOW earlier AS ({SYMBOL_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND baseline > 0 AND 20 * CAST(volume AS HUGEINT) > 3 * sum(volume) OVER earlier"""

SPLIT_ADJUSTED_SQL = f"""
WITH moves AS (
    SELECT *, ln(lag(close) OVER ({SYMBOL_WINDOW}) / close) AS fall FROM {PRICES_SUBQUERY}),
lasting AS (
    FROM moves
    QUALIFY abs(fall) > 2 * abs(coalesce(lag(fall) OVER ({SYMBOL_WINDOW}), 0))
        AND abs(fall) > 2 * abs(lead(fall) OVER ({SYMBOL_WINDOW}))),
splits AS (
    SELECT symbol, date, pow(ratio, sign(fall)) AS ratio
    FROM (SELECT *, unnest([1.5, 2, 2.5, 3, 4, 5, 8, 10, 20]) AS ratio FROM lasting)
    WHERE abs(abs(fall) - ln(ratio)) < if(ratio % 1 = 0, 0.1, 0.03))
SELECT symbol, date, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
    volume * factor AS volume, factor AS split_factor
FROM (
    SELECT *, (SELECT coalesce(product(ratio), 1) FROM splits s WHERE s.symbol = q.symbol AND s.date > q.date) AS factor
    FROM stored_prices q)"""

DRAWDOWN_EPISODES_SQL = f"""
WITH priced AS {PRICES_SUBQUERY},
peaks AS (
    SELECT symbol, date AS peak_date, close AS peak_close, lead(date) OVER ({SYMBOL_WINDOW}) AS recovery_date
    FROM (FROM priced QUALIFY close >= max(close) OVER ({SYMBOL_WINDOW})))
SELECT p.symbol, peak_date, first(date ORDER BY close, date) AS trough_date, recovery_date, count(*) AS n_days,
    (min(close) / peak_close - 1) * 100 AS depth_pct
FROM peaks p JOIN priced q ON p.symbol = q.symbol AND date > peak_date AND date < coalesce(recovery_date, 'infinity')
GROUP BY p.symbol, peak_date, recovery_date, peak_close"""

CROSSOVERS_SQL = f"""
WITH means AS (
    SELECT *, avg(close) OVER ({SYMBOL_WINDOW} ROWS 6 PRECEDING) AS moving_avg_7,
        avg(close) OVER ({SYMBOL_WINDOW} ROWS 19 PRECEDING) AS moving_avg_20
    FROM {PRICES_SUBQUERY})
SELECT symbol, date, CASE WHEN moving_avg_7 > moving_avg_20 THEN 'up' ELSE 'down' END AS direction,
    close, moving_avg_7, moving_avg_20
FROM means WHERE n >= 20 AND abs(moving_avg_7 - moving_avg_20) > 1e-9
QUALIFY direction <> lag(direction) OVER ({SYMBOL_WINDOW})"""

BACKTEST_SQL = f"WITH priced AS MATERIALIZED {PRICES_SUBQUERY} " + " UNION ALL ".join(
    f"""
    SELECT symbol, {fast} AS fast, {slow} AS slow, count(*) AS n_days, count(*) FILTER (held) AS days_held,
        count(*) FILTER (held AND NOT held_before) AS n_trades,
        coalesce(product(close / previous_close) FILTER (held), 1) AS strategy_growth,
        arg_max(close, date) / arg_min(previous_close, date) AS hold_growth
    FROM (
        SELECT *, lag(held, 1, false) OVER ({SYMBOL_WINDOW}) AS held_before
        FROM (
            SELECT *, avg(close) OVER ({SYMBOL_WINDOW} ROWS BETWEEN {fast} PRECEDING AND 1 PRECEDING)
                - avg(close) OVER ({SYMBOL_WINDOW} ROWS BETWEEN {slow} PRECEDING AND 1 PRECEDING) > 1e-9 AS held
            FROM priced QUALIFY n > {slow}))
    GROUP BY symbol""" for fast in (3, 7, 10) for slow in (20, 50, 100)
)

SMOOTHED_INDICATORS_SQL = f"""
WITH RECURSIVE priced AS MATERIALIZED {PRICES_SUBQUERY},
smoothed(symbol, date, n, fast, slow, signal, gain, loss) AS (
    SELECT symbol, date, n, close, close, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM priced WHERE n = 1
    UNION ALL
    SELECT p.symbol, p.date, p.n,
        fast + 2 / 13 * (close - fast) AS next_fast,
        slow + 2 / 27 * (close - slow) AS next_slow,
        signal + 2 / 10 * (next_fast - next_slow - signal),
        coalesce(gain + (greatest(close - previous_close, 0) - gain) / 14, greatest(close - previous_close, 0)),
        coalesce(loss + (greatest(previous_close - close, 0) - loss) / 14, greatest(previous_close - close, 0))
    FROM smoothed s JOIN priced p ON p.symbol = s.symbol AND p.n = s.n + 1)
SELECT symbol, date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed"""

SYMBOL_PERFORMANCE_SQL = f"""
SELECT *, rank() OVER (ORDER BY round(total_return_pct, 6) DESC) AS return_rank
FROM (
    SELECT symbol, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
        (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS total_return_pct,
        stddev_samp(return_pct) AS volatility, max(return_pct) AS best_return, min(return_pct) AS worst_return,
        median(volume) AS median_volume
    FROM {PRICES_SUBQUERY} GROUP BY symbol)"""

TOP_MOVERS_SQL = f"""
SELECT date, CASE WHEN return_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    CAST(row_number() OVER (PARTITION BY date, side ORDER BY abs(round(return_pct, 6)) DESC, symbol) AS INTEGER)
        AS position,
    symbol, close, return_pct
FROM {RETURNS_SUBQUERY} WHERE close <> previous_close QUALIFY position <= 10"""

MARKET_BREADTH_SQL = f"""
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY date) AS BIGINT) AS advance_decline_line,
    100 * product(1 + mean_return / 100) OVER (ORDER BY date) AS index_level
FROM (
    SELECT date, count(*) FILTER (close > previous_close) AS advancers,
        count(*) FILTER (close < previous_close) AS decliners, count(*) FILTER (close = previous_close) AS unchanged,
        avg(return_pct) AS mean_return, median(return_pct) AS median_return
    FROM {RETURNS_SUBQUERY} GROUP BY date)"""

DECILE_RETURNS_SQL = f"""
WITH monthly AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, count(return_pct) AS n_returns,
        stddev_samp(return_pct) AS volatility, arg_max(close, date) AS last_close
    FROM {PRICES_SUBQUERY} GROUP BY 1, 2),
ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY round(volatility, 6), symbol) - 1)
        // count(*) OVER (PARTITION BY month) AS decile
    FROM monthly WHERE n_returns >= 10)
SELECT r.month, CAST(decile AS INTEGER) AS decile, count(*) AS n_symbols, avg(r.volatility) AS mean_volatility,
    count(f.symbol) AS n_followed, avg((f.last_close / r.last_close - 1) * 100) AS next_return_pct
FROM ranked r LEFT JOIN monthly f ON f.symbol = r.symbol AND f.month = r.month + INTERVAL 1 MONTH
GROUP BY 1, 2"""

MARKET_BETA_SQL = f"""
SELECT symbol, date, market_return,
    CASE WHEN min(market_return) OVER frame < max(market_return) OVER frame
        THEN regr_slope(return_pct, market_return) OVER frame END AS beta,
    CASE WHEN beta IS NOT NULL AND min(return_pct) OVER frame < max(return_pct) OVER frame
        THEN corr(return_pct, market_return) OVER frame END AS correlation
FROM (SELECT *, avg(return_pct) OVER (PARTITION BY date) AS market_return FROM {RETURNS_SUBQUERY})
WINDOW frame AS ({SYMBOL_WINDOW} ROWS 59 PRECEDING) QUALIFY n > 60"""

CLIPPED_VOLATILITY_SQL = f"""
WITH RECURSIVE clipping(symbol, kept, n_rounds) AS (
    SELECT symbol, list(return_pct), 0 FROM {RETURNS_SUBQUERY} GROUP BY symbol HAVING count(*) >= 20
    UNION ALL
    SELECT symbol, remaining, n_rounds + 1
    FROM (
        SELECT *, [r FOR r IN kept IF abs(r - centre) <= 3 * spread + 1e-9] AS remaining
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM clipping))
    WHERE len(remaining) < len(kept))
SELECT symbol, max(len(kept)) AS n_returns, min(len(kept)) AS n_kept, max(n_rounds) AS n_rounds,
    arg_min(list_stddev_samp(kept), n_rounds) AS raw_volatility,
    arg_max(list_stddev_samp(kept), n_rounds) AS clipped_volatility
FROM clipping GROUP BY symbol"""

CORRELATED_PAIRS_SQL = f"""
SELECT CAST(date_trunc('quarter', a.date) AS DATE) AS quarter, a.symbol AS symbol_a, b.symbol AS symbol_b,
    count(*) AS n_days, corr(a.return_pct, b.return_pct) AS correlation
FROM {RETURNS_SUBQUERY} a JOIN {RETURNS_SUBQUERY} b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING n_days >= 40 AND correlation >= 0.9
    AND min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)"""

CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS_SQL}),
links AS (SELECT quarter, unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other FROM pairs),
reached(quarter, symbol, other) AS (
    FROM links
    UNION SELECT r.quarter, r.symbol, l.other
    FROM reached r JOIN links l ON l.quarter = r.quarter AND l.symbol = r.other)
SELECT quarter, symbol, min(other) AS cluster, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.quarter = r.quarter AND l.symbol = r.symbol) AS n_links
FROM reached r GROUP BY quarter, symbol"""
