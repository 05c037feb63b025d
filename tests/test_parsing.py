"""Field-level parsing tests for quote payloads and tick messages. All malformed data is synthetic."""

import json
import random
from datetime import datetime

from quotemill.functions.times import format_iso_timestamp, to_utc_date
from quotemill.operators.parsing import extract_dead_letters, parse_messages
from quotemill.plans.bronze import audit_files, bad_quotes, flatten_files, good_quotes
from quotemill.plans.ingest import with_verdict
from tests.builders import at, day, make_df, make_payload, make_raw_quote
from tests.comparing import assert_rows, collect_sorted_rows


def make_landed_files_df(spark, body):
    return make_df(spark, "landed_files", [("a_daily_raw.json", body)])


def parse_message_values(spark, values):
    messages_df = make_df(
        spark,
        "tick_messages",
        [(message_id, at(0), value) for message_id, value in enumerate(values)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parse_messages(messages_df),
            "message_id",
            "symbol",
            "price",
            "tick_timestamp",
        )
    ]


def test_accepts_signed_padded_and_unquoted_numbers(spark):
    quotes = [
        make_raw_quote(" -1.5 ", " +7 "),
        make_raw_quote(2.5, 2**63 - 1),
        make_raw_quote(".5"),
    ]
    body = make_payload(*[(day(offset), quote) for offset, quote in enumerate(quotes)])
    assert collect_sorted_rows(
        good_quotes(flatten_files(make_landed_files_df(spark, body))),
        "symbol",
        "date",
        "close",
        "volume",
    ) == [
        ("A", day(0), -1.5, 7),
        ("A", day(1), 2.5, 2**63 - 1),
        ("A", day(2), 0.5, 100),
    ]


def test_rejected_quotes_report_first_invalid_field_without_affecting_valid_quotes(
    spark,
):
    cases = [
        *[
            (make_raw_quote(close=text), "close", text)
            for text in ("n/a", "", "1,5", "NaN", "1e999", "1.5d", "0x10", None)
        ],
        *[
            (make_raw_quote(volume=text), "volume", text)
            for text in ("1.0", "1.", "1e3", str(2**63), "-", "\x015", None)
        ],
        (make_raw_quote(close="x", high=" y "), "high", " y "),
        (None, "open", None),
        ("halted", "open", None),
    ]
    invalid_dates = [
        "2026-02-30",
        "2026-1-5",
        "2026-01-05 ",
        "2026-01-05\n",
        "0000-01-01",
        "today",
    ]
    entries = [(day(offset), quote) for offset, (quote, _, _) in enumerate(cases)]
    files_df = make_landed_files_df(
        spark,
        make_payload(
            *entries,
            *[(text, make_raw_quote()) for text in invalid_dates],
            (day(99), make_raw_quote()),
        ),
    )

    expected = [
        (str(day(offset)), field, text) for offset, (_, field, text) in enumerate(cases)
    ]
    assert_rows(
        bad_quotes(files_df).drop("file_name"),
        expected + [(text, "date", text) for text in invalid_dates],
    )
    assert collect_sorted_rows(good_quotes(flatten_files(files_df)), "date") == [
        (day(99),)
    ]


def test_rejected_unquoted_number_preserves_raw_text(spark):
    body = make_payload((day(0), make_raw_quote(volume="@"))).replace(
        '"@"', "12345678900.50"
    )
    assert collect_sorted_rows(
        bad_quotes(make_landed_files_df(spark, body)), "bad_field", "raw_text"
    ) == [("volume", "12345678900.50")]


def test_duplicate_dates_keep_last_quote(spark):
    closes = [(0, "1"), (1, "2"), (0, "n/a"), (1, "n/a"), (0, "3")]
    files_df = make_landed_files_df(
        spark,
        make_payload(
            *[(day(offset), make_raw_quote(close)) for offset, close in closes]
        ),
    )
    assert collect_sorted_rows(
        good_quotes(flatten_files(files_df)), "date", "close"
    ) == [(day(0), 3.0)]
    assert collect_sorted_rows(bad_quotes(files_df), "date_key") == [(str(day(1)),)]


def test_files_and_responses_are_classified_by_top_level_structure(spark):
    valid_body = make_payload((day(0), make_raw_quote()))
    cases = [
        (f"\n {valid_body} \n", "ok", "accepted"),
        (make_payload(), "ok", "accepted"),
        ('{"Time Series (Daily)": null}', "no_series", "accepted"),
        ('{"Time Series (Daily)": "{}"}', "no_series", "accepted"),
        ('{"Note": "no Time Series (Daily) today"}', "no_series", "bad_payload"),
        ('{"Outer": {"Time Series (Daily)": {}}}', "no_series", "bad_payload"),
        ('{"time series (daily)": {}}', "no_series", "bad_payload"),
        *[
            (text, "not_json", "bad_payload")
            for text in (
                "",
                "null",
                valid_body[:-1],
                valid_body + valid_body,
                valid_body + "]",
                f"[{valid_body}]",
                valid_body.replace('"', "'"),
            )
        ],
    ]
    files_df = make_df(
        spark,
        "landed_files",
        [(f"{n:02}_daily_raw.json", case[0]) for n, case in enumerate(cases)],
    )
    responses_df = make_df(
        spark,
        "quote_responses",
        [(n, "A", at(0), 200, case[0]) for n, case in enumerate(cases)],
    )
    assert [
        status
        for _, status in collect_sorted_rows(audit_files(files_df), "symbol", "status")
    ] == [case[1] for case in cases]
    assert [
        row[1]
        for row in collect_sorted_rows(
            with_verdict(responses_df), "response_id", "verdict"
        )
    ] == [case[2] for case in cases]


def test_unparseable_field_does_not_affect_other_fields(spark):
    def tick(price="1.5", time='"2026-04-01T14:00:00"', symbol='"A"'):
        return f'{{"symbol": {symbol}, "price": {price}, "timestamp": {time}}}'.encode()

    cases = {
        tick(): ("A", 1.5, at(0)),
        tick(price="7"): ("A", 7.0, at(0)),
        tick(price="-2.5e1"): ("A", -25.0, at(0)),
        tick(price='"1.5"'): ("A", None, at(0)),
        tick(price="1e999"): ("A", None, at(0)),
        tick(price="9" * 400): ("A", None, at(0)),
        tick(symbol='" \\u00d6\\" "'): (' Ö" ', 1.5, at(0)),
        tick(symbol=json.dumps("\n'" * 50_000)): ("\n'" * 50_000, 1.5, at(0)),
        tick(time=json.dumps(["a"] * 50_000)): ("A", 1.5, None),
        tick(symbol="null"): (None, 1.5, at(0)),
        tick(time='"2026-04-01T16:00:00.25+02:00"'): ("A", 1.5, at(0.25)),
        tick(time='"2026-04-01T14:00:00.123456789Z"'): ("A", 1.5, at(0.123456)),
        tick(time='"2026-04-31T14:00:00"'): ("A", 1.5, None),
        tick(time='"now"'): ("A", 1.5, None),
        b'{"relay": {"symbol": "B", "price": 9}, "Price": 1, "symbol": "A"}': (
            "A",
            None,
            None,
        ),
    }
    assert parse_message_values(spark, cases) == list(cases.values())
    invalid_values = [
        None,
        b"",
        b"[]",
        b"7",
        tick()[:-1],
        tick() + b"x",
        tick().replace(b"A", b"\xff"),
    ]
    assert parse_message_values(spark, invalid_values) == [(None, None, None)] * len(
        invalid_values
    )


def test_parsing_is_independent_of_json_formatting(spark):
    rng = random.Random(1)
    ticks = [
        {
            "symbol": "".join(rng.choices('AB ,:{}"\\Ö', k=rng.randrange(5))),
            "price": rng.choice([0, -3, 0.1, 1e-7, rng.uniform(-1e3, 1e9)]),
            "timestamp": rng.choice([at(rng.uniform(0, 9)).isoformat(), "", ", :"]),
        }
        for _ in range(300)
    ]
    expected = parse_message_values(
        spark, [json.dumps(tick, indent=1).encode() for tick in ticks]
    )
    for separators in ((", ", ": "), (",", ":")):
        assert (
            parse_message_values(
                spark,
                [json.dumps(tick, separators=separators).encode() for tick in ticks],
            )
            == expected
        )


def test_invalid_timestamps_produce_dead_letters(spark):
    dates = [
        f"{year}-{month:02}-{day_of_month:02}"
        for year in (2026, 2028)
        for month in range(14)
        for day_of_month in range(33)
    ]
    times_of_day = ["00:00:00", "23:59:59.999999", "24:00:00", "10:60:00", "10:00:60"]
    timestamps = [
        f"{text}T{time_of_day}" for text in dates for time_of_day in times_of_day
    ]

    def is_valid_timestamp(text):
        try:
            return datetime.fromisoformat(text).isoformat() == text
        except ValueError:
            return False

    values = [
        json.dumps({"symbol": "A", "price": 1, "timestamp": text}).encode()
        for text in timestamps
    ]
    messages_df = make_df(
        spark,
        "tick_messages",
        [(message_id, at(0), value) for message_id, value in enumerate(values)],
    )
    invalid_ids = [
        (message_id,)
        for message_id, text in enumerate(timestamps)
        if not is_valid_timestamp(text)
    ]
    assert (
        collect_sorted_rows(extract_dead_letters(messages_df), "message_id")
        == invalid_ids
    )


def test_timestamps_use_utc_even_in_session_timezone_dst_gap(spark):
    in_dst_gap = datetime(2026, 3, 8, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 250_000)
    timestamps = [in_dst_gap, before_epoch, datetime(2026, 1, 1, 0, 0, 0, 500)]
    input_df = make_df(spark, "time timestamp", [(ts,) for ts in [*timestamps, None]])
    result_df = input_df.select(format_iso_timestamp("time"), to_utc_date("time"))
    assert_rows(
        result_df, [(None, None), *[(ts.isoformat(), ts.date()) for ts in timestamps]]
    )
