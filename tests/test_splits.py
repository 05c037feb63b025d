"""Test split adjustment on price histories with known adjusted values."""

import pytest

from quotemill.analytics.splits import adjust_for_splits
from tests.builders import make_bar, make_df
from tests.comparing import collect_sorted_rows


def collect_adjusted_quotes(spark, closes):
    quotes_df = make_df(
        spark,
        "stored_prices",
        [make_bar("A", day_offset, close) for day_offset, close in enumerate(closes)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            adjust_for_splits(quotes_df), "date", "close", "volume"
        )
    ]


def test_adjusts_for_split_and_reverse_split(spark):
    assert collect_adjusted_quotes(
        spark, [80.0, 84.0, 21.5, 22.0, None, 22.0, 44.0, 45.0]
    ) == [
        (40.0, 200.0),
        (42.0, 200.0),
        (43.0, 50.0),
        (44.0, 50.0),
        (None, 50.0),
        (44.0, 50.0),
        (44.0, 100.0),
        (45.0, 100.0),
    ]


def test_bad_print_and_price_crash_are_not_adjusted(spark):
    closes = [10.0, 100.0, 10.0, 10.0, 7.0, 7.0, 0.0, 7.0]
    assert collect_adjusted_quotes(spark, closes) == [
        (close, 100.0) for close in closes
    ]


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([10, 10, 10, 100], [10, 10, 10, 100]),
        ([80, 80, None, 40, 40], [40, 40, None, 40, 40]),
        ([90, 90, 60, 60], [60, 60, 60, 60]),
    ],
    ids=["unconfirmed", "after-a-gap", "three-for-two"],
)
def test_split_detection_uses_valid_closes_and_requires_confirmation(
    spark, closes, expected
):
    assert [close for close, _ in collect_adjusted_quotes(spark, closes)] == expected
