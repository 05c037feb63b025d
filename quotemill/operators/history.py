"""Windows and transformations over each symbol's daily price history.

All inputs have one row per symbol and date. Tables grow by adding symbols, so a single history is bounded by
the calendar (about 25,000 trading days per century) regardless of table size. Daily windows can therefore be
partitioned by symbol alone. Operations on ticks, on raw bronze rows or across all symbols for one date use
`operators.ordered` and `operators.skew` instead.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.numbers import is_positive_price, percent_change
from quotemill.session import get_shuffle_partitions


def symbol_date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by symbol and any additional `keys`, ordered by date."""
    return Window.partitionBy("symbol", *keys).orderBy("date")


def trailing_window(n_rows: int, *keys: str) -> WindowSpec:
    """Return a window over a symbol's last `n_rows` rows, including the current row."""
    return symbol_date_window(*keys).rowsBetween(1 - n_rows, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's rows up to and including the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def filter_valid_closes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive close, as required to compute returns."""
    return quotes.where(is_positive_price("close"))


def repartition_by_symbol(quotes: DataFrame) -> DataFrame:
    """Repartition by symbol up front so that AQE does not coalesce small partitions before CPU-heavy work."""
    return quotes.repartition(get_shuffle_partitions(quotes.sparkSession), "symbol")


def with_returns(quotes: DataFrame) -> DataFrame:
    """Filter to valid closes and add `previous_close` and `return_pct`, both null on a symbol's first row."""
    lagged = filter_valid_closes(quotes).withColumn(
        "previous_close", F.lag("close").over(symbol_date_window())
    )
    return lagged.withColumn("return_pct", percent_change("previous_close", "close"))


def compute_returns(quotes: DataFrame) -> DataFrame:
    """Apply `with_returns` and drop each symbol's first row."""
    return with_returns(quotes).where(F.col("previous_close").isNotNull())


def build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return the distinct dates with a 1-based `day_number` and the count of subsequent dates in `later_days`.

    The result is bounded by the calendar, so it is safe to rank in a single partition and to broadcast.
    """
    rank_columns = {
        "day_number": F.row_number().over(Window.orderBy("date")),
        "later_days": F.row_number().over(Window.orderBy(F.desc("date"))).cast("long")
        - 1,
    }
    return quotes.select("date").distinct().withColumns(rank_columns)


def map_histories(
    quotes: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply a pandas function to complete symbol histories, for recurrences that window functions cannot express.

    `func` receives multiple complete histories per call, sorted by symbol and date, which avoids the per-group
    overhead of `applyInPandas`. Each task holds one Arrow batch and one history in memory.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = None
        for batch in batches:
            pdf = pd.concat([carryover, batch], ignore_index=True)
            last_symbol_start = pdf["symbol"].eq(pdf["symbol"].iat[-1]).argmax()
            if last_symbol_start:
                yield func(pdf.iloc[:last_symbol_start])
            carryover = pdf.iloc[last_symbol_start:]
        if carryover is not None:
            yield func(carryover.reset_index(drop=True))

    return (
        repartition_by_symbol(quotes)
        .sortWithinPartitions("symbol", "date")
        .mapInPandas(process_partition, schema)
    )


def iter_return_series(
    histories: pd.DataFrame, min_returns: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (symbol, percent returns) for symbols with at least `min_returns` returns. For use in `map_histories`."""
    for symbol, closes in histories.groupby("symbol", sort=False)["close"]:
        prices = closes.to_numpy()
        if len(prices) > min_returns:
            yield symbol, (prices[1:] - prices[:-1]) / prices[:-1] * 100
