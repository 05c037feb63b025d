"""Explicit schemas for the input tables and daily layers. All reads use these instead of schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


QUOTE_KEY = ["symbol", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
QUOTE_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]

QUOTE_SCHEMA = build_schema(
    symbol=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)

GOLD_SCHEMA = build_schema(
    QUOTE_SCHEMA,
    previous_close=DOUBLE,
    price_change=DOUBLE,
    daily_return_pct=DOUBLE,
    moving_avg_7=DOUBLE,
    moving_avg_20=DOUBLE,
    rolling_volatility_20=DOUBLE,
    volume_avg_20=DOUBLE,
)

MESSAGE_SCHEMA = build_schema(message_id=LONG, arrived_at=TIMESTAMP, value=BINARY)
TICK_SCHEMA = build_schema(
    message_id=LONG, symbol=STRING, tick_timestamp=TIMESTAMP, price=DOUBLE
)

# Timezone-naive timestamps are UTC. Declaring them as TIMESTAMP reads them as UTC in any session time zone.
INPUT_SCHEMAS = {
    "watch_symbols": build_schema(symbol=STRING),
    "quote_responses": build_schema(
        response_id=LONG,
        symbol=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "landed_files": build_schema(file_name=STRING, body=STRING),
    "bronze_prices": build_schema(
        symbol=STRING,
        date=TIMESTAMP,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=LONG,
    ),
    "stored_prices": QUOTE_SCHEMA,
    "price_corrections": build_schema(
        QUOTE_SCHEMA, correction_id=LONG, received_at=TIMESTAMP
    ),
    "price_ticks": build_schema(
        tick_id=LONG, symbol=STRING, price=DOUBLE, tick_timestamp=TIMESTAMP
    ),
    "tick_messages": MESSAGE_SCHEMA,
}
