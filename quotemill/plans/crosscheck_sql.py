"""DuckDB reference queries for the daily batch jobs, run against the input tables registered as views.

The library never runs them. They are written independently of the Spark plans, and the tests compare the results.
"""

QUOTE_COLUMNS = "symbol, date, open, high, low, close, volume"
MART_COLUMNS = """symbol, date, close, daily_return_pct, moving_avg_7, moving_avg_20, rolling_volatility_20,
    volume, volume_avg_20, price_change"""
SERIES_PATH = """'$."Time Series (Daily)"'"""


def finite_or_null_sql(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values in the column with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def build_silver_sql(source: str, key_prefix: str = "") -> str:
    """Build the silver subquery. `key_prefix` is empty, or a column plus a comma to deduplicate each load separately."""
    prices = ", ".join(
        f"{finite_or_null_sql(name)} AS {name}"
        for name in ("open", "high", "low", "close")
    )
    return f"""(
    SELECT * FROM (SELECT {key_prefix} symbol, CAST(date AS DATE) AS date, {prices}, volume FROM {source})
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key_prefix} symbol, date
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST))"""


def build_gold_sql(source: str, key_prefix: str = "") -> str:
    """Build a subquery that adds the seven indicator columns to deduplicated quotes."""
    window_spec = f"PARTITION BY {key_prefix} symbol ORDER BY date"
    return f"""(
    SELECT *,
        round(close - previous_close, 4) AS price_change,
        round((close - previous_close) / nullif(previous_close, 0) * 100, 4) AS daily_return_pct,
        round(avg(close) OVER last_7, 4) AS moving_avg_7,
        round(avg(close) OVER last_20, 4) AS moving_avg_20,
        round(stddev_samp((close - previous_close) / nullif(previous_close, 0) * 100) OVER last_20, 4)
            AS rolling_volatility_20,
        round(avg(volume) OVER last_20, 2) AS volume_avg_20
    FROM (SELECT *, lag(close) OVER ({window_spec}) AS previous_close FROM {source})
    WINDOW last_7 AS ({window_spec} ROWS 6 PRECEDING), last_20 AS ({window_spec} ROWS 19 PRECEDING))"""


def build_quotes_sql(source: str, id_column: str) -> str:
    """Build a subquery that explodes `body` into one row per date key. `id_column` must be unique in `source`."""
    number_pattern = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
    fields = ("open", "high", "low", "close", "volume")
    raw_columns = ", ".join(
        f"""entry.value ->> '$."{i}. {name}"' AS raw_{name}"""
        for i, name in enumerate(fields, 1)
    )
    prices = ", ".join(
        f"CASE WHEN regexp_full_match(raw_{name}, {number_pattern})"
        f" THEN {finite_or_null_sql(f'TRY_CAST(raw_{name} AS DOUBLE)')} END AS {name}"
        for name in fields[:4]
    )
    bad_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in ("date", *fields)
    )
    raw_text_cases = " ".join(
        f"WHEN {name} IS NULL THEN raw_{name}" for name in ("date", *fields)
    )
    return rf"""(
    SELECT *, CASE {bad_field_cases} END AS bad_field, CASE {raw_text_cases} END AS raw_text
    FROM (
        SELECT *, {prices},
            CASE WHEN regexp_full_match(raw_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(raw_date AS DATE) END AS date,
            CASE WHEN regexp_full_match(raw_volume, '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(raw_volume AS BIGINT) END AS volume
        FROM (
            SELECT payload.* EXCLUDE (series), entry.key AS raw_date, {raw_columns}
            FROM (
                SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body -> {SERIES_PATH} END AS series
                FROM {source}
            ) payload, json_each(CASE WHEN json_type(series) = 'OBJECT' THEN series END) entry
            QUALIFY 1 = row_number() OVER (PARTITION BY {id_column}, entry.key ORDER BY entry.id DESC))))"""


def newer_than_stored_sql(source: str) -> str:
    """Build a subquery for rows dated after their symbol's high-water mark, including all rows of new symbols."""
    return f"""(
    SELECT * FROM {source} incoming
    WHERE coalesce(date > (SELECT max(date) FROM stored_prices s WHERE s.symbol = incoming.symbol), true))"""


FILES_WITH_SYMBOL = """(
    SELECT *, CASE WHEN ends_with(file_name, '_daily_raw.json') THEN upper(left(file_name, -15)) END AS symbol
    FROM landed_files)"""
LANDED_QUOTES = build_quotes_sql(
    f"(FROM {FILES_WITH_SYMBOL} WHERE symbol IS NOT NULL)", "file_name"
)
LANDED_BRONZE = f"(SELECT {QUOTE_COLUMNS} FROM {LANDED_QUOTES} WHERE bad_field IS NULL)"

CLASSIFIED_RESPONSES = f"""(
    SELECT *, CAST(fetched_at AS DATE) AS run_date,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_payload'
             WHEN json_exists(body, {SERIES_PATH}) THEN 'accepted'
             ELSE 'bad_payload' END AS verdict
    FROM quote_responses)"""
ACCEPTED_RESPONSES = f"(SELECT * REPLACE (upper(symbol) AS symbol) FROM {CLASSIFIED_RESPONSES} WHERE verdict = 'accepted')"
RESPONSE_QUOTES = f"(FROM {build_quotes_sql(ACCEPTED_RESPONSES, 'response_id')} WHERE bad_field IS NULL)"

LATEST_CORRECTIONS = """(
    FROM price_corrections WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol, date ORDER BY correction_id DESC))"""

SILVER = build_silver_sql("bronze_prices")
GOLD = build_gold_sql(SILVER)
STORED = build_silver_sql("stored_prices")
WAREHOUSE = build_gold_sql(STORED)

LANDED_RESPONSES_SQL = f"""
SELECT lower(symbol) || '_daily_raw.json' AS file_name, response_id, fetched_at, strlen(body) AS size_bytes
FROM {CLASSIFIED_RESPONSES} WHERE verdict = 'accepted'
QUALIFY 1 = row_number() OVER (PARTITION BY lower(symbol) ORDER BY response_id DESC)"""

FETCH_RUN_REPORT_SQL = f"""
SELECT run_date, upper(symbol) AS symbol, count(*) AS attempts,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'http_error') AS http_errors,
    count(*) FILTER (verdict = 'bad_payload') AS bad_payloads,
    CASE WHEN accepted = 0 THEN 'failed' WHEN arg_min(verdict, response_id) = 'accepted' THEN 'ok'
         ELSE 'recovered' END AS outcome
FROM {CLASSIFIED_RESPONSES} GROUP BY 1, 2"""

BRONZE_SQL = f"SELECT * FROM {LANDED_BRONZE}"

LANDED_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM {LANDED_BRONZE} ORDER BY symbol"

LANDED_FILE_AUDIT_SQL = f"""
SELECT file_name, symbol,
    CASE WHEN symbol IS NULL THEN 'ignored'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN json_type(body, {SERIES_PATH}) = 'OBJECT' THEN 'ok'
         ELSE 'no_series' END AS status,
    coalesce(good, 0) AS good_quotes, coalesce(bad, 0) AS bad_quotes, first_date, last_date
FROM {FILES_WITH_SYMBOL} LEFT JOIN (
    SELECT file_name, count(*) - count(bad_field) AS good, count(bad_field) AS bad,
        min(date) FILTER (bad_field IS NULL) AS first_date, max(date) FILTER (bad_field IS NULL) AS last_date
    FROM {LANDED_QUOTES} GROUP BY file_name) USING (file_name)"""

REJECTED_QUOTES_SQL = f"""
SELECT file_name, raw_date AS date_key, bad_field, raw_text FROM {LANDED_QUOTES} WHERE bad_field IS NOT NULL"""

SILVER_SQL = f"SELECT * FROM {SILVER}"

SILVER_QUARANTINE_SQL = f"""
SELECT *, count(*) AS copies, CASE WHEN symbol IS NULL OR date IS NULL THEN 'no_key' ELSE 'surplus' END AS reason
FROM (
    SELECT symbol, CAST(date AS DATE) AS date, {finite_or_null_sql("open")} AS open, {finite_or_null_sql("high")} AS high,
        {finite_or_null_sql("low")} AS low, {finite_or_null_sql("close")} AS close, volume
    FROM bronze_prices
    EXCEPT ALL FROM {SILVER})
GROUP BY ALL"""

GOLD_SQL = f"SELECT * FROM {GOLD}"

GOLD_PREVIEW_SQL = f"SELECT * FROM {GOLD} ORDER BY symbol, date LIMIT 10"

GOLD_INCREMENT_SQL = f"""
WITH fresh AS {newer_than_stored_sql(SILVER)}
SELECT * FROM {build_gold_sql(f"(FROM {STORED} UNION ALL FROM fresh)")} SEMI JOIN fresh USING (symbol, date)"""

GOLD_RESTATEMENT_SQL = f"""
WITH winners AS {build_silver_sql(LATEST_CORRECTIONS)},
history AS (
    SELECT *, true AS corrected FROM winners
    UNION ALL SELECT *, false FROM {STORED} ANTI JOIN winners USING (symbol, date))
SELECT * EXCLUDE (corrected), corrected FROM {build_gold_sql("history")}
QUALIFY bool_or(corrected) OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)"""

WAREHOUSE_SQL = f"SELECT * FROM {WAREHOUSE}"

HIGH_WATER_MARKS_SQL = (
    "SELECT symbol, max(date) AS max_date FROM stored_prices GROUP BY symbol"
)

INCREMENTAL_LOAD_SQL = (
    f"SELECT * FROM {WAREHOUSE} UNION ALL FROM {newer_than_stored_sql(GOLD)}"
)

INCREMENTAL_LOAD_PLAN_SQL = f"""
SELECT symbol, max_date,
    count(date) FILTER (max_date IS NULL OR date > max_date) AS new_rows,
    count(date) FILTER (date <= max_date) AS skipped_rows,
    greatest(max(date), max_date) AS next_max_date
FROM {SILVER} FULL JOIN ({HIGH_WATER_MARKS_SQL}) USING (symbol) GROUP BY 1, 2"""

UPSERT_SQL = f"""
WITH delta AS {GOLD}
SELECT *, 'updated' AS action FROM delta SEMI JOIN stored_prices USING (symbol, date)
UNION ALL SELECT *, 'inserted' FROM delta ANTI JOIN stored_prices USING (symbol, date)
UNION ALL SELECT *, 'kept' FROM {WAREHOUSE} ANTI JOIN delta USING (symbol, date)"""

SAME_VALUES = " AND ".join(
    f"n.{c} IS NOT DISTINCT FROM o.{c}"
    for c in ("open", "high", "low", "close", "volume")
)

CHANGE_SET_SQL = f"""
SELECT n.*, CASE WHEN o.symbol IS NULL THEN 'insert' ELSE 'update' END AS action, o.close AS old_close
FROM {SILVER} n LEFT JOIN {STORED} o ON n.symbol = o.symbol AND n.date = o.date
WHERE o.symbol IS NULL OR NOT ({SAME_VALUES})"""

MART_SQL = f"SELECT {MART_COLUMNS} FROM {WAREHOUSE}"

LATEST_MART_ROWS_SQL = f"""
SELECT symbol, (SELECT count(*) FROM stored_prices s WHERE s.symbol = m.symbol) AS rows_before,
    count(*) OVER (PARTITION BY symbol) AS rows_after, * EXCLUDE (symbol)
FROM (SELECT {MART_COLUMNS} FROM ({INCREMENTAL_LOAD_SQL})) m QUALIFY date = max(date) OVER (PARTITION BY symbol)"""

MODEL_TESTS_SQL = f"""
WITH stored AS {STORED},
tests(test, column_name, failures) AS (
    SELECT 'not_null', 'symbol', count(*) - count(symbol) FROM stored
    UNION ALL SELECT 'not_null', 'date', count(*) - count(date) FROM stored
    UNION ALL SELECT 'not_null', 'close', count(*) - count(close) FROM stored
    UNION ALL SELECT 'not_null', 'volume', count(*) - count(volume) FROM stored
    UNION ALL SELECT 'unique', 'symbol,date', count(*)
        FROM (SELECT 1 FROM stored_prices GROUP BY symbol, date HAVING count(*) > 1))
SELECT 'staging' AS model, *, failures = 0 AS passed FROM tests
UNION ALL SELECT 'fact', *, failures = 0 FROM tests WHERE column_name <> 'volume'"""

MART_AFTER_DAILY_RUN_SQL = f"""
SELECT {MART_COLUMNS} FROM (FROM {WAREHOUSE} UNION ALL FROM {newer_than_stored_sql(build_gold_sql(build_silver_sql(LANDED_BRONZE)))})"""

CATCH_UP_SQL = f"""
WITH files AS (
    FROM {ACCEPTED_RESPONSES} QUALIFY 1 = row_number() OVER (PARTITION BY run_date, symbol ORDER BY response_id DESC)),
bronze AS (FROM {build_quotes_sql("files", "response_id")} WHERE bad_field IS NULL),
gold AS {build_gold_sql(build_silver_sql("bronze", "run_date,"), "run_date,")}
SELECT * EXCLUDE (run_date), run_date FROM {newer_than_stored_sql("gold")} g
WHERE NOT EXISTS (FROM gold e WHERE e.symbol = g.symbol AND e.run_date < g.run_date AND e.date >= g.date)"""

REVISION_HISTORY_SQL = f"""
SELECT {QUOTE_COLUMNS}, CAST(row_number() OVER answers AS INTEGER) AS version,
    fetched_at AS valid_from, lead(fetched_at) OVER answers AS valid_to
FROM (
    FROM {RESPONSE_QUOTES}
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
        lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, date ORDER BY response_id))
WINDOW answers AS (PARTITION BY symbol, date ORDER BY response_id)"""

SORTED_EXPORT_SQL = (
    f"SELECT row_number() OVER (ORDER BY symbol, date) AS position, * FROM {SILVER}"
)
