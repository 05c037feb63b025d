"""Downsample ticks for charts: keep each day's first and last tick, and any over 0.5% from the last retained price.

This deadband filter is sequential, but a high-volume day must not run in a single task. Regardless of what was
retained before a segment of ticks, the first tick retained within it is a running high or low of that segment. Tasks
therefore reduce each segment to the selection chains starting at those extrema, and only these candidates are scanned
day by day. The result is identical to a sequential scan of all ticks, wherever the segment boundaries fall.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.sources.datasets import read_table
from quotemill.ticks.selection import SYMBOL_DAY, TIME_ORDER, filter_positive_ticks

CHART_DEVIATION = 0.005
CHART_COLUMNS = ["tick_id", "symbol", "tick_timestamp", "price"]


def downsample_for_charts(ticks: DataFrame) -> DataFrame:
    """Downsample ticks for charting, using only those with a symbol, a timestamp and a finite positive price."""
    sorted_ticks = (
        filter_positive_ticks(ticks)
        .select(*CHART_COLUMNS, "date")
        .orderBy(*SYMBOL_DAY, *TIME_ORDER)
    )
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy(*TIME_ORDER)
    candidates = (
        sorted_ticks.mapInArrow(_select_candidate_ticks, sorted_ticks.schema)
        .withColumn("is_last", F.isnull(F.lead("tick_id").over(day_window)))
        .sortWithinPartitions(*SYMBOL_DAY, *TIME_ORDER)
    )
    return candidates.mapInArrow(_downsample_batches, candidates.schema).select(
        *CHART_COLUMNS
    )


def _select_candidate_ticks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prices = batch["price"].to_numpy()
        is_day_start = _get_day_start_mask(batch)
        segments = pd.Series(prices).groupby(is_day_start.cumsum())
        is_extremum = (
            is_day_start
            | (segments.cummax().diff() > 0).to_numpy()
            | (segments.cummin().diff() < 0).to_numpy()
        )
        yield batch.filter(
            _mark_reachable_ticks(is_extremum, prices, is_day_start)
            | np.roll(is_day_start, -1)
        )


def _downsample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_retained = []
    for batch in batches:
        rows = pa.concat_batches([*last_retained, batch])
        is_day_start = _get_day_start_mask(rows)
        is_endpoint = is_day_start | rows["is_last"].to_numpy(zero_copy_only=False)
        retained = rows.filter(
            is_endpoint
            | _mark_reachable_ticks(
                is_day_start, rows["price"].to_numpy(), is_day_start
            )
        )
        yield retained[len(last_retained) :]
        last_retained = [retained[-1:]]


def _get_day_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in SYMBOL_DAY
    ]
    return np.concatenate([[True], np.any(key_changes, axis=0)])


def _mark_reachable_ticks(
    is_seed: np.ndarray, prices: np.ndarray, is_day_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the seeds and every tick that would be retained after one of them, using pointer doubling."""
    # A tick that repeats the previous price can never be the first to exceed the threshold.
    change_indices = np.flatnonzero(is_seed | (np.diff(prices, prepend=0) != 0))
    successors = np.append(
        _find_next_deviations(prices[change_indices], is_day_start[change_indices]),
        len(change_indices),
    )
    reached = np.append(is_seed[change_indices], True)
    while not reached[successors[reached]].all():
        reached[successors[reached]] = True
        successors = successors[successors]
    is_reachable = np.zeros(len(prices), bool)
    is_reachable[change_indices] = reached[:-1]
    return is_reachable


def _find_next_deviations(prices: np.ndarray, is_day_start: np.ndarray) -> np.ndarray:
    """For each tick, return the index of the next tick deviating beyond the threshold, or else the next day's start.

    Uses vectorized binary lifting over a sparse table, skipping blocks whose high and low stay within the threshold.
    """
    day_ends = np.append(np.flatnonzero(is_day_start)[1:], len(prices))[
        is_day_start.cumsum() - 1
    ]
    next_indices = np.arange(1, len(prices) + 1)
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= (day_ends - next_indices).max():
        length, highs, lows = sparse_table[-1]
        highs = np.maximum(highs[:-length], highs[length:])
        lows = np.minimum(lows[:-length], lows[length:])
        sparse_table.append((2 * length, highs, lows))
    thresholds = CHART_DEVIATION * prices + TOLERANCE
    for length, highs, lows in reversed(sparse_table):
        rise = highs.take(next_indices, mode="clip") - prices
        fall = prices - lows.take(next_indices, mode="clip")
        next_indices += length * (
            (next_indices + length <= day_ends)
            & (rise <= thresholds)
            & (fall <= thresholds)
        )
    return next_indices


def tick_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored ticks to small series for charts."""
    return downsample_for_charts(read_table(spark, data_dir, "price_ticks"))
