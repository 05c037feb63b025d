"""Serialization, parsing and display formatting of tick messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.json_text import (
    has_strict_strings,
    is_single_json_value,
    parse_json,
)
from quotemill.functions.times import format_iso_timestamp
from quotemill.schemas import DOUBLE, STRING, build_schema

# Tick message fields in serialization order, and the ticker line format.
TICK_SCHEMA = build_schema(symbol=STRING, price=DOUBLE, timestamp=STRING)
TICKER_LINE_FORMAT = "[%s] %s: price=%.2f rolling_avg(%d ticks)=%.2f"

# Canonical format: exactly the three keys in order, a symbol that needs no escaping, a price guaranteed to be
# finite, and a timestamp with no time zone on a valid date other than February 29.
SYMBOL_PATTERN = r'"[ !#-\[\]-~]*+"'
PRICE_PATTERN = r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?"
MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
TIMESTAMP_PATTERN = rf'"[1-9]\d\d\d-{MONTH_DAY_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{6}})?"'
CANONICAL_TICK_PATTERN = rf'\A\{{"symbol": ?{SYMBOL_PATTERN}, ?"price": ?{PRICE_PATTERN}, ?"timestamp": ?{TIMESTAMP_PATTERN}\}}\z'

ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
ISO_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def encode_tick(symbol: Column, price: Column, timestamp: Column) -> Column:
    """Serialize a tick as JSON."""
    return F.to_json(
        F.struct(
            symbol.alias("symbol"),
            price.alias("price"),
            format_iso_timestamp(timestamp).alias("timestamp"),
        )
    )


def is_canonical_tick(value: Column) -> Column:
    """Cheaply check for the canonical format, which nearly all valid messages and no invalid ones match. Never null."""
    return value.isNotNull() & value.cast("string").rlike(CANONICAL_TICK_PATTERN)


def parse_message(value: Column) -> Column:
    """Parse message bytes into the three tick fields. All are null unless the bytes are a single UTF-8 JSON object.

    Canonical messages take a fast path that splits on double quotes, which is cheaper than the two parser passes
    needed for strict JSON parsing. A non-string symbol is returned as its JSON text.
    """
    text = value.cast("string")

    def get_token(index: int) -> Column:
        return F.substring_index(F.substring_index(text, '"', index + 1), '"', -1)

    price = F.btrim(get_token(6), F.lit(":, ")).try_cast("double")
    fast_path_tick = F.struct(
        get_token(3).alias("symbol"),
        price.alias("price"),
        get_token(9).alias("timestamp"),
    )
    is_json = (
        F.is_valid_utf8(text) & has_strict_strings(text) & is_single_json_value(text)
    )
    parsed_tick = parse_json(F.when(is_json, text), TICK_SCHEMA)
    return F.when(is_canonical_tick(value), fast_path_tick).otherwise(parsed_tick)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds, or return null if invalid. The time zone defaults to UTC."""
    is_naive = text.rlike(ISO_TIMESTAMP_PATTERN + r"\z")
    has_timezone = text.rlike(ISO_TIMESTAMP_PATTERN + ISO_TIMEZONE_PATTERN + r"\z")
    return (
        F.when(is_naive, F.concat(text, F.lit("Z")))
        .when(has_timezone, text)
        .try_cast("timestamp")
    )


def format_ticker_line(
    time_text: Column, symbol_col: str, price_col: str, n_ticks_col: str, mean_col: str
) -> Column:
    """Format a tick and its rolling mean as a line of console output."""
    return F.format_string(
        TICKER_LINE_FORMAT, time_text, symbol_col, price_col, n_ticks_col, mean_col
    )
