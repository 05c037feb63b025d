"""The seven daily indicators of the gold layer.

Window frames are partial at the start of a history. Nulls count toward the frame size but are ignored by
aggregates. Rounding is applied last, so volatility uses unrounded returns. All windows share one shuffle and sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import percent_change, round_half_up
from quotemill.operators.history import symbol_date_window
from quotemill.operators.ordered import (
    with_trailing_window_columns,
    with_window_columns,
)

# Window sizes in rows, and the rounding precision of each indicator.
SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 20
DECIMALS = {
    "price_change": 4,
    "daily_return_pct": 4,
    "moving_avg_7": 4,
    "moving_avg_20": 4,
    "rolling_volatility_20": 4,
    "volume_avg_20": 2,
}

# Number of preceding rows a result depends on. The oldest of the 20 returns needs one close from before the frame.
LOOKBACK_ROWS = LONG_WINDOW_ROWS


def to_gold(quotes: DataFrame) -> DataFrame:
    """Add the indicator columns to a materialized quotes table that is unique by symbol and date.

    The table is first scanned for skew. A hot symbol is split across multiple tasks, each of which also
    receives the preceding LOOKBACK_ROWS rows.
    """
    return _round_indicators(
        with_trailing_window_columns(
            quotes,
            ["symbol"],
            ["date"],
            LOOKBACK_ROWS,
            _previous_close,
            _unrounded_indicators,
        )
    )


def with_indicators(quotes: DataFrame, *keys: str) -> DataFrame:
    """Add the same indicators as `to_gold`, without the skew detection pass.

    Assumes each history is bounded by the calendar; see `operators.history`. Windows are partitioned by symbol
    and any additional `keys`.
    """
    return _round_indicators(
        with_window_columns(
            quotes, symbol_date_window(*keys), _previous_close, _unrounded_indicators
        )
    )


def _previous_close(history: WindowSpec) -> dict[str, Column]:
    return {"previous_close": F.lag("close").over(history)}


def _unrounded_indicators(history: WindowSpec) -> dict[str, Column]:
    short_window, long_window = (
        history.rowsBetween(1 - n_rows, Window.currentRow)
        for n_rows in (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS)
    )
    daily_return = percent_change("previous_close", "close")
    return {
        "price_change": F.col("close") - F.col("previous_close"),
        "daily_return_pct": daily_return,
        "moving_avg_7": F.avg("close").over(short_window),
        "moving_avg_20": F.avg("close").over(long_window),
        "rolling_volatility_20": F.stddev_samp(daily_return).over(long_window),
        "volume_avg_20": F.avg("volume").over(long_window),
    }


def _round_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.withColumns(
        {name: round_half_up(name, decimals) for name, decimals in DECIMALS.items()}
    )
