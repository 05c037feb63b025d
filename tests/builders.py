"""Test data builders. All symbols, prices, payloads and corrupted texts in the tests are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.operators import ordered, skew
from quotemill.schemas import INPUT_SCHEMAS

FIRST_DAY = date(2026, 1, 1)
MARKET_OPEN = datetime(2026, 4, 1, 14)
QUOTE_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after market open."""
    return MARKET_OPEN + timedelta(seconds=seconds)


def make_arrow_table(
    rows: Iterable[Sequence], schema: StructType, zoned: bool = True
) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=zoned))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame. `schema` is a StructType, DDL string or input table name. Naive timestamps are UTC."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema, zoned=False),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_bar(
    symbol: str | None, day_offset: int, close: float | None, volume: int | None = 100
) -> tuple:
    """Build a daily OHLCV bar whose four prices all equal `close`."""
    return (symbol, day(day_offset), close, close, close, close, volume)


def make_price_history(
    symbol: str, returns: Iterable[float], start: int = 0, volume: int = 100
) -> list[tuple]:
    """Build daily bars that start at a price of 100 and follow the given percentage returns."""
    closes = [100.0]
    for return_pct in returns:
        closes.append(closes[-1] * (1 + float(return_pct) / 100))
    return [
        make_bar(symbol, start + offset, close, volume)
        for offset, close in enumerate(closes)
    ]


def make_raw_quote(
    close: object = "10.5", volume: object = "100", **overrides: object
) -> dict:
    values = [overrides.get(name, "10") for name in ("open", "high", "low")]
    return dict(zip(QUOTE_FIELDS, [*values, close, volume], strict=True))


def make_payload(*entries: tuple[object, object]) -> str:
    """Build a JSON response body from (date, quote) pairs, preserving order and duplicate keys."""
    series = ", ".join(
        f"{json.dumps(str(key))}: {json.dumps(quote)}" for key, quote in entries
    )
    return f'{{"Header": {{"clock": "UTC"}}, "Time Series (Daily)": {{{series}}}}}'


def make_message(
    message_id: int,
    symbol: str,
    price: float,
    seconds: float,
    arrival: float | None = None,
) -> tuple:
    value = json.dumps(
        {"symbol": symbol, "price": price, "timestamp": at(seconds).isoformat()}
    )
    return (message_id, at(seconds if arrival is None else arrival), value.encode())


def inject_first_attempt_failures(df: DataFrame) -> DataFrame:
    """Simulate executor loss by failing each task's first attempt after it emits all of its rows unchanged."""

    def emit_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def lower_skew_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that small test inputs trigger hot-key splitting and salting."""
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)


def make_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small, dirty versions of all input tables, skewed so one symbol has over a third of the ticks."""
    rng = random.Random(seed)
    symbols = [
        "HOT",
        "TWIN",
        "ECHO",
        "FLAT",
        "ÖX.B",
        "hot",
        " PAD ",
        "",
        "A/B",
        "LONE",
        "\U0001d400",
        "Ａ",
    ]

    def maybe_corrupt(
        value: object, bad_values: Sequence, probability: float = 0.03
    ) -> object:
        return rng.choice(bad_values) if rng.random() < probability else value

    def make_ohlcv(close: float) -> tuple:
        prices = [
            maybe_corrupt(round(close * f, 2), [None, nan, inf, -inf, 0.0, -0.0, -5.0])
            for f in (1, 1.02, 0.98, 1)
        ]
        return (
            *prices,
            maybe_corrupt(
                rng.choice([100, 100, 110, 300, 900]), [None, 0, -1, 2**40], 0.1
            ),
        )

    market_returns = [rng.gauss(0, 0.02) for _ in range(420)]
    stored_prices = []
    for symbol in symbols:
        n_days = {"HOT": 420, "LONE": 1}.get(
            symbol, rng.choice([15, 90, 130]) if len(symbol) != 4 else 130
        )
        close = 50.0
        for i in range(89 - n_days, 89):
            daily_return = market_returns[i] + rng.gauss(
                0, 0.002 if symbol in ("HOT", "TWIN", "ECHO") else 0.03
            )
            close *= 1 if symbol == "FLAT" else 1 + daily_return
            if i % 7 and rng.random() > 0.02:
                stored_prices.append((symbol, day(i), *make_ohlcv(close)))

    midnight = datetime.combine(FIRST_DAY, datetime.min.time())
    bronze_prices = [
        (
            maybe_corrupt(symbol, [None]),
            maybe_corrupt(
                midnight + timedelta(day_offset, rng.choice([0, 86_399])), [None]
            ),
            *make_ohlcv(50),
        )
        for symbol in [*symbols[:8], "NEW"]
        for day_offset in rng.choices(range(70, 110), k=50)
    ]
    bronze_prices += bronze_prices[:20] + [
        (row[0], datetime.combine(row[1], midnight.time()), *row[2:])
        for row in stored_prices[::9]
    ]

    corrections = [
        (
            rng.choice([*symbols, "NEW", None]),
            maybe_corrupt(day(rng.randrange(60, 95)), [None]),
            *make_ohlcv(55),
            i,
            timestamp,
        )
        for i in range(120)
        for timestamp in [at(rng.randrange(8 * 86_400))]
    ]

    def make_numeric_field() -> object:
        edge_cases = [
            "n/a",
            "",
            "1,5",
            " 7.5 ",
            "+8",
            "-3",
            "1e2",
            "NaN",
            "1.5d",
            "0x10",
            None,
            12,
            "9" * 25,
        ]
        return maybe_corrupt(rng.choice(["10", "11"]), edge_cases, 0.1)

    def make_response_body() -> str:
        entries = [
            (
                maybe_corrupt(
                    day(day_offset), ["2026-02-30", "2026-1-5", "yesterday", ""]
                ),
                maybe_corrupt(
                    make_raw_quote(
                        close=make_numeric_field(), volume=make_numeric_field()
                    ),
                    [None, "-", [1]],
                ),
            )
            for day_offset in rng.choices(range(75, rng.randrange(90, 105)), k=30)
        ]
        payload = make_payload(*entries)
        invalid_payloads = [
            "",
            payload[:-9],
            payload + " x",
            f"[{payload}]",
            '{"Note": "no Time Series (Daily)"}',
            make_payload(),
        ]
        return maybe_corrupt(
            payload,
            [
                *invalid_payloads,
                '{"Time Series (Daily)": null}',
                '{"Time Series (Daily)": [1]}',
            ],
            0.3,
        )

    file_names = [
        f"{symbol}_daily_raw.json"
        for symbol in [*symbols, "new", "twin", *map(str, range(20))]
    ]
    responses = [
        (
            n,
            rng.choice(symbols[:9]),
            at(n * 4_000),
            maybe_corrupt(200, [None, 399, 400], 0.2),
            maybe_corrupt(make_response_body(), [None]),
        )
        for n in range(70)
    ]

    ticks = []
    messages = []
    arrival_time = 8.5 * 3_600
    for i in range(1, 2_500):
        arrival_time += rng.choice([0, 0, 0.5, 1, 2.25, 10]) + maybe_corrupt(
            0, [60, 3_700], 0.001
        )
        symbol, price = rng.choice(["HOT"] * 7 + symbols + ["UNKNOWN"]), round(
            rng.gauss(50, 0.4), 2
        )
        event_time = maybe_corrupt(
            arrival_time,
            [
                arrival_time - 60,
                arrival_time - 75,
                arrival_time - 2_400,
                arrival_time // 10 * 10,
            ],
            0.1,
        )
        dirty_price = maybe_corrupt(price, [None, nan, inf, 0.0, -price, price * 10])
        ticks.append(
            (
                i * 3,
                maybe_corrupt(symbol, [None]),
                dirty_price,
                maybe_corrupt(at(event_time - 3 * 86_400), [None]),
            )
        )
        message = make_message(
            i * 3,
            symbol,
            maybe_corrupt(price, [0, -price, "12.5", None]),
            event_time,
            arrival_time,
        )
        duplicate_payload = messages[-1][2] if messages else None
        messages.append(
            (
                *message[:2],
                maybe_corrupt(
                    message[2],
                    [None, b"", b"\xff\xfe", b"[]", message[2][:-4], duplicate_payload],
                    0.08,
                ),
            )
        )

    halts = (
        [(9.0, 0)] * 6
        + [(8.0, 0)] * 4
        + [(8.0, None), (8.0, 5)]
        + [(8.0, 0), (None, 0)] * 5
    )
    stored_prices += [
        make_bar("HALTED", 60 + i, close, volume)
        for i, (close, volume) in enumerate(halts)
    ]

    return {
        "watch_symbols": [
            (symbol,) for symbol in [*symbols, *symbols[:3], "öx.b", "NOWHERE"]
        ],
        "quote_responses": responses,
        "landed_files": [
            (name, make_response_body())
            for name in [*file_names, "hot_daily_raw.JSON", "notes.txt"]
        ],
        "bronze_prices": bronze_prices,
        "stored_prices": rng.sample(stored_prices, len(stored_prices)),
        "price_corrections": corrections + corrections[:10],
        "price_ticks": rng.sample(ticks, len(ticks)),
        "tick_messages": rng.sample(messages, len(messages)),
    }
