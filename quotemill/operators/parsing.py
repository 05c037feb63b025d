"""Parse raw payloads into typed quotes and raw messages into typed ticks, without shuffling or failing on bad input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import payloads
from quotemill.functions.messages import (
    is_canonical_tick,
    parse_message,
    parse_timestamp,
)
from quotemill.functions.numbers import finite_or_null
from quotemill.schemas import PRICE_COLUMNS

TICK_COLUMNS = ["message_id", "symbol", "price", "tick_timestamp"]


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would parse the
    same text once per predicate. It does not push these filters through a generator.
    """
    return rows.withColumns(columns).select(
        *rows.columns, F.inline(F.array(F.struct(*columns)))
    )


def flatten_payloads(rows: DataFrame) -> DataFrame:
    """Explode the daily series in `body` into one row per date key. Drop `body` and pass other columns through.

    `status` is the payload's parse status: "ok", "not_json" or "no_series". A payload without quotes yields one
    row with a null `date_key`. `is_good` is true when `date` and all five values were parsed. For invalid
    quotes, `bad_field` names the first field that failed to parse and `raw_text` holds its raw value.
    """
    passthrough_cols = [name for name in rows.columns if name != "body"]
    body = F.col("body")
    has_key = F.col("_has_key")
    series = F.col("_series")
    status = (
        F.when(has_key.isNull(), "not_json")
        .when(series.isNull(), "no_series")
        .otherwise("ok")
    )
    # Fall back to lenient parsing only when strict parsing fails.
    strict_series = F.col("_regular")
    parsed = with_pushdown_barrier(rows, _regular=payloads.parse_series_strict(body))
    parsed = parsed.withColumn("body", F.when(strict_series.isNull(), body))
    parsed = with_pushdown_barrier(
        parsed, _has_key=strict_series.isNotNull() | payloads.has_series_key(body)
    )
    parsed = with_pushdown_barrier(
        parsed,
        _series=F.coalesce(
            strict_series, F.when(has_key, payloads.parse_series_lenient(body))
        ),
    )
    entries = parsed.select(
        *passthrough_cols,
        status.alias("status"),
        payloads.deduplicate_entries(series).alias("_entries"),
    )
    quotes = entries.select(
        *passthrough_cols,
        "status",
        F.inline_outer("_entries").alias("date_key", "_quote"),
    )

    raw_fields = {
        "date": F.col("date_key"),
        **{name: F.col("_quote")[key] for name, key in payloads.QUOTE_FIELDS.items()},
    }
    typed_quotes = with_pushdown_barrier(
        quotes,
        date=payloads.parse_date(raw_fields["date"]),
        **{name: payloads.parse_price(raw_fields[name]) for name in PRICE_COLUMNS},
        volume=payloads.parse_volume(raw_fields["volume"]),
    )
    first_invalid_field = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in raw_fields]
    )
    bad_field = F.when(raw_fields["date"].isNotNull(), first_invalid_field)
    return (
        typed_quotes.withColumns(
            {"is_good": first_invalid_field.isNull(), "bad_field": bad_field}
        )
        .withColumn(
            "raw_text",
            F.coalesce(
                *[
                    F.when(F.col("bad_field") == name, text)
                    for name, text in raw_fields.items()
                ]
            ),
        )
        .drop("_quote")
    )


def parse_messages(messages: DataFrame, time_text: str | None = None) -> DataFrame:
    """Parse the binary `value` column into `symbol`, `price`, `tick_timestamp` and `ok`, in batch or streaming mode.

    A field that fails to parse is null and does not affect the others. `ok` is true when all three are non-null.
    If `time_text` is given, the raw timestamp string is added under that column name.
    """
    parsed = with_pushdown_barrier(
        messages.withColumn("_fields", parse_message(F.col("value"))),
        symbol=F.col("_fields.symbol"),
        price=finite_or_null("_fields.price"),
        tick_timestamp=parse_timestamp(F.col("_fields.timestamp")),
        **({time_text: F.col("_fields.timestamp")} if time_text else {}),
    )
    is_valid = (
        F.isnotnull("symbol") & F.isnotnull("price") & F.isnotnull("tick_timestamp")
    )
    return parsed.withColumn("ok", is_valid).drop("_fields")


def extract_valid_ticks(messages: DataFrame) -> DataFrame:
    """Return the valid messages as typed ticks."""
    return parse_messages(messages).filter("ok").select(*TICK_COLUMNS)


def extract_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw bytes unchanged. Only non-canonical messages need to be parsed."""
    non_canonical = messages.filter(~is_canonical_tick(F.col("value")))
    return parse_messages(non_canonical).filter(~F.col("ok")).select(*messages.columns)
