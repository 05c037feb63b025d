"""Detect stock splits from prices alone and compute split-adjusted histories.

The quote service sends unadjusted prices, so a two-for-one split appears as a 50% loss and inflates volatility
for the next 20 days. A real one-day crash of the same size is indistinguishable from a split.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_positive_price
from quotemill.operators.history import symbol_date_window
from quotemill.schemas import PRICE_COLUMNS, QUOTE_KEY
from quotemill.sources.datasets import read_table

# Common split ratios, each with a log-scale tolerance for normal price movement on the split day. Ordinary moves
# come closer to the fractional ratios, so those have a tighter tolerance.
SPLIT_RATIO_TOLERANCES = {1.5: 0.03, 2.5: 0.03} | dict.fromkeys(
    (2, 3, 4, 5, 8, 10, 20), 0.1
)


def with_split_ratio(quotes: DataFrame) -> DataFrame:
    """Add `split_ratio`: new shares per old share on the first day after a split or reverse split, otherwise null.

    The move between consecutive valid closes must match a common split ratio and be more than twice as large as the
    previous and next moves. This excludes bad prints, which revert the next day, and any move not yet confirmed by a
    later close.
    """
    close = F.when(is_positive_price("close"), F.col("close"))
    log_drop = F.col("_fall")
    previous_move, next_move = (
        F.abs(F.last(log_drop, ignorenulls=True).over(window))
        for window in (_preceding_rows_window(), _following_rows_window())
    )
    is_level_shift = (F.abs(log_drop) > 2 * next_move) & (
        F.abs(log_drop) > 2 * F.coalesce(previous_move, F.lit(0.0))
    )
    ratio_matches = [
        F.when(F.abs(F.abs(log_drop) - math.log(ratio)) < tolerance, ratio)
        for ratio, tolerance in SPLIT_RATIO_TOLERANCES.items()
    ]
    return (
        quotes.withColumn(
            "_fall",
            F.log(
                F.last(close, ignorenulls=True).over(_preceding_rows_window()) / close
            ),
        )
        .withColumn(
            "split_ratio",
            F.when(
                is_level_shift, F.pow(F.coalesce(*ratio_matches), F.signum(log_drop))
            ),
        )
        .drop("_fall")
    )


def _preceding_rows_window() -> WindowSpec:
    return symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)


def _following_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def adjust_for_splits(quotes: DataFrame) -> DataFrame:
    """Back-adjust prices and volume for splits. `split_factor` is the product of the symbol's later split ratios."""
    factor = F.col("split_factor")
    adjusted_columns = [
        *[(F.col(name) / factor).alias(name) for name in PRICE_COLUMNS],
        (F.col("volume") * factor).alias("volume"),
    ]
    return (
        with_split_ratio(quotes)
        .withColumn(
            "split_factor",
            F.coalesce(
                F.product("split_ratio").over(_following_rows_window()), F.lit(1.0)
            ),
        )
        .select(*QUOTE_KEY, *adjusted_columns, factor)
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored quotes for splits, which would otherwise distort returns and indicators."""
    return adjust_for_splits(read_table(spark, data_dir, "stored_prices"))
