"""Distributed linear algebra on a matrix with one row per symbol and one column per day.

Spark partitions the rows, and each task multiplies them with NumPy in bounded-size blocks. Arrays collected to the
driver or sent to tasks have one day axis and one fixed-length axis, so they never grow with the number of symbols.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CELLS = 4_000_000


def pack_vectors(returns: DataFrame, *keys: str) -> DataFrame:
    """Build a sparse vector per symbol and `keys`, as parallel arrays `days` (epoch days) and `weights` (returns)."""
    entries = F.collect_list(F.struct(F.unix_date("date").alias("day"), "return_pct"))
    return returns.groupBy("symbol", *keys).agg(
        entries["day"].alias("days"), entries["return_pct"].alias("weights")
    )


def build_day_axis(vectors: DataFrame, min_vectors: int = 1) -> np.ndarray:
    """Return the sorted days that appear in at least `min_vectors` vectors."""
    counts = vectors.select(F.explode("days").alias("day")).groupBy("day").count()
    return np.sort(
        counts.filter(F.col("count") >= min_vectors).toArrow()["day"].to_numpy()
    )


def to_dense(
    vectors: pa.Table | pa.RecordBatch, days: np.ndarray, missing: float = 0.0
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one column per day in `days`, dropping entries for other days."""
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    entry_days, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("days", "weights")
    )
    day_mask = np.isin(entry_days, days)
    matrix = np.full((vectors.num_rows, len(days)), missing)
    matrix[row_indices[day_mask], np.searchsorted(days, entry_days[day_mask])] = (
        weights[day_mask]
    )
    return matrix


def iter_dense_blocks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch slice, dense matrix) pairs with at most BLOCK_CELLS elements per matrix."""
    rows_per_block = max(BLOCK_CELLS // max(len(days), 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            block = batch.slice(start, rows_per_block)
            yield block, to_dense(block, days)


def sum_over_blocks(
    vectors: DataFrame, days: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each dense block and sum the resulting matrices. `vectors` must not be empty.

    Each task computes a partial sum for its partition, and Spark merges the partial sums by matrix row.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(matrix) for _, matrix in iter_dense_blocks(batches, days))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"row": np.arange(len(total)), "values": list(total)})

    partial_sums = vectors.select("days", "weights").mapInArrow(
        sum_partition, "row long, values array<double>"
    )
    row_sum = vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values")
    sums = partial_sums.groupBy("row").agg(row_sum).toArrow().sort_by("row")
    return pc.list_flatten(sums["values"]).to_numpy().reshape(sums.num_rows, -1)
