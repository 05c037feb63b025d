"""Schemas, file naming and field parsing for the quote service's JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quotemill.functions.json_text import (
    has_strict_strings,
    is_single_json_value,
    parse_json,
    parse_top_level_fields,
)
from quotemill.functions.numbers import finite_or_null
from quotemill.schemas import STRING, build_schema

# JSON keys for the daily series and the quote fields, and the file name suffix for landed payloads.
SERIES_KEY = "Time Series (Daily)"
QUOTE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
FILE_SUFFIX = "_daily_raw.json"

RAW_QUOTE_SCHEMA = build_schema(**dict.fromkeys(QUOTE_FIELDS.values(), STRING))
PAYLOAD_SCHEMA = build_schema(**{SERIES_KEY: MapType(STRING, RAW_QUOTE_SCHEMA)})
UNPARSED_QUOTES_PAYLOAD_SCHEMA = build_schema(**{SERIES_KEY: MapType(STRING, STRING)})

# Casts alone would also accept "1.5d", "0x1p3", "2026-1-5", control characters or trailing text after a date.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

UNQUOTED_NUMBER_FIELD_PATTERN = (
    r'("\d\. [a-z]+"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)


def symbol_to_file_name(symbol: Column) -> Column:
    """Return the landing file name for a symbol's payload."""
    return F.concat(F.lower(symbol), F.lit(FILE_SUFFIX))


def file_name_to_symbol(file_name: Column) -> Column:
    """Extract the symbol from a landing file name, or return null if it does not end with `FILE_SUFFIX`."""
    stem = F.left(file_name, F.length(file_name) - len(FILE_SUFFIX))
    return F.when(file_name.endswith(FILE_SUFFIX), F.upper(stem))


def has_series_key(body: Column) -> Column:
    """Check for the series key, regardless of its value. Return null unless the body is one complete JSON object."""
    return F.map_contains_key(parse_top_level_fields(body), SERIES_KEY)


def stringify_numbers(body: Column) -> Column:
    """Convert numeric quote fields to JSON strings so the parser does not normalize 1.50 to 1.5."""
    return F.regexp_replace(body, UNQUOTED_NUMBER_FIELD_PATTERN, '$1"$2"')


def parse_series_strict(body: Column) -> Column:
    """Return (date string, raw quote) entries, or null unless the body is strict JSON and every quote is an object.

    Requires two parser passes. Duplicate date keys are preserved; see `deduplicate_entries`.
    """
    is_strict = has_strict_strings(body) & is_single_json_value(body)
    return F.map_entries(
        parse_json(F.when(is_strict, body), PAYLOAD_SCHEMA)[SERIES_KEY]
    )


def parse_series_lenient(body: Column) -> Column:
    """Parse a valid payload like `parse_series_strict`, but one quote at a time. Non-object quotes get null fields."""

    def parse_raw_entries(text: Column) -> Column:
        return F.map_entries(
            parse_json(text, UNPARSED_QUOTES_PAYLOAD_SCHEMA)[SERIES_KEY]
        )

    def parse_entry(entry: Column, masked_entry: Column) -> Column:
        quote = parse_json(
            F.when(masked_entry.value.contains('"'), entry.value), RAW_QUOTE_SCHEMA
        )
        return F.struct(entry.key.alias("key"), quote.alias("value"))

    # Read as text, an object is indistinguishable from a string containing one. Masking escape sequences
    # removes the double quotes from the string only.
    return F.zip_with(
        parse_raw_entries(body),
        parse_raw_entries(F.regexp_replace(body, r"\\.", "_")),
        parse_entry,
    )


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate series entries by key, keeping the last occurrence."""
    keys = entries["key"]
    # The sort is stable, so an entry is the last occurrence of its key exactly when the next key differs.
    sorted_by_key = F.array_sort(
        entries,
        lambda a, b: F.when(a.key < b.key, -1).when(a.key > b.key, 1).otherwise(0),
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry.key.eqNullSafe(
                F.get(sorted_entries, index + 1).key
            ),
        )

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.transform(F.array(sorted_by_key), keep_last_per_key)[0]
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A sign and surrounding whitespace are allowed."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point, or return null. A sign and surrounding whitespace are allowed."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
