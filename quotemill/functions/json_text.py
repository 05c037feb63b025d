"""Strict JSON parsing and validation.

By default, Spark's parser accepts single quotes and unquoted NaN, and ignores anything after the first value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Apply `from_json` with strict options. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def is_single_json_value(text: Column) -> Column:
    """Return true if the text is exactly one complete JSON value, otherwise false or null."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Wrapping the text in an array forces the parser to read past the value, so trailing content is an error.
    # Input that closes the array itself is detected because both suffixes then give the same length.
    return (wrapped_array_length(",null]") == 2) & (
        ~text.contains("]") | (wrapped_array_length("]") == 1)
    )


def has_strict_strings(text: Column) -> Column:
    """Check that all strings in the text are double-quoted and contain no unescaped control characters.

    Parsing into a struct would treat such an error as a single malformed field and continue.
    """
    return text.rlike(r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z""")


def parse_top_level_fields(text: Column) -> Column:
    """Return a map of top-level keys to raw values, or null unless the text is exactly one complete JSON object."""
    return parse_json(F.when(is_single_json_value(text), text), "map<string, string>")
