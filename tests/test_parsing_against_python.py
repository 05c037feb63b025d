"""Differential fuzz tests against Python's JSON parser, using randomly mutated synthetic messages and payloads."""

import json
import math
import random
import re
from datetime import date

from quotemill.operators.parsing import extract_dead_letters, parse_messages
from quotemill.plans.bronze import audit_files
from tests.builders import QUOTE_FIELDS, at, day, make_df, make_payload, make_raw_quote
from tests.comparing import collect_sorted_rows

FUZZ_TOKENS = [
    *"{}[]\":,\\ \n\t0.-+eE'x",
    "null",
    "true",
    "NaN",
    ",1]",
    "{}",
    '"k":1,',
    "\\u0041",
    "/**/",
    "Ö",
]
DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def generate_mutations(text, count):
    rng = random.Random(5)
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.choice([rng.randrange(len(mutated))] * 9 + [len(mutated)])
            mutated = (
                mutated[:position]
                + rng.choice(["", *FUZZ_TOKENS])
                + mutated[position + rng.choice([0, 0, 1, 4]) :]
            )
        yield mutated


def try_parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_tick(text):
    fields = try_parse_json_object(text) or {}
    symbol = fields.get("symbol")
    price = fields.get("price")
    return (
        symbol if isinstance(symbol, str | None) else json.dumps(symbol),
        float(price) if type(price) in (int, float) and math.isfinite(price) else None,
    )


def is_valid_quote(date_key, quote):
    try:
        texts = [str(quote[name]) for name in QUOTE_FIELDS]
        has_valid_prices = all(
            re.fullmatch(DECIMAL_PATTERN, text) and math.isfinite(float(text))
            for text in texts[:4]
        )
        return (
            date.fromisoformat(date_key).isoformat() == date_key
            and has_valid_prices
            and abs(int(texts[4])) < 2**63
        )
    except (KeyError, TypeError, ValueError):
        return False


def expected_audit(text):
    body = try_parse_json_object(text)
    series = (body or {}).get("Time Series (Daily)")
    if not isinstance(series, dict):
        return "not_json" if body is None else "no_series", 0, 0
    valid_count = sum(
        is_valid_quote(date_key, quote) for date_key, quote in series.items()
    )
    return "ok", valid_count, len(series) - valid_count


def test_fuzzed_messages_match_python_parser(spark):
    texts = list(
        generate_mutations(
            '{"symbol": "AB", "price": 124.35, "timestamp": "2026-04-01T14:10:13.382489"}',
            30_000,
        )
    )
    messages = make_df(
        spark,
        "tick_messages",
        [(message_id, at(0), text.encode()) for message_id, text in enumerate(texts)],
    )
    parsed = collect_sorted_rows(
        parse_messages(messages), "message_id", "symbol", "price", "ok"
    )
    assert [
        (texts[row[0]], row)
        for row in parsed
        if row[1:3] != expected_tick(texts[row[0]])
    ] == []
    assert collect_sorted_rows(extract_dead_letters(messages), "message_id") == [
        row[:1] for row in parsed if not row[3]
    ]


def test_fuzzed_payloads_match_python_parser(spark):
    texts = list(
        generate_mutations(
            make_payload((day(0), make_raw_quote()), (day(10), make_raw_quote())),
            20_000,
        )
    )
    files = make_df(
        spark,
        "landed_files",
        [(f"{index:05}_daily_raw.json", text) for index, text in enumerate(texts)],
    )
    audits = collect_sorted_rows(
        audit_files(files), "symbol", "status", "good_quotes", "bad_quotes"
    )
    assert [
        (text, row)
        for text, row in zip(texts, audits, strict=True)
        if row[1:] != expected_audit(text)
    ] == []
