"""Skew-aware window operations for groups that may be too large for one task.

A standard window sends all rows for a key to one task, which fails when one symbol has a third of the ticks or
there is no partition key. These operators first count the rows of the largest key. If it is hot, rows are
range-partitioned into segments of roughly equal size, and windows are partitioned by key and segment. Each
segment receives the preceding rows or aggregates it needs, so results match those of a standard window.

Segment boundaries are sampled, as in a global sort, and affect only how work is distributed. Skew detection and
sampling each scan the sort columns, so pass a table scan or a cached DataFrame rather than an expensive plan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotemill.session import get_shuffle_partitions

SEGMENTS_PER_PARTITION = 8
SAMPLE_PER_SEGMENT = 200
# A key is hot if its row count exceeds both the target segment size and this threshold.
MIN_HOT_ROWS = 2_000

SEGMENT_COLUMN = "_segment"

# Order-preserving conversions to types that round-trip losslessly through JSON.
SORT_KEY_CONVERTERS = {
    "timestamp": F.unix_micros,
    "date": F.unix_date,
    "string": lambda name: F.col(name).cast("binary"),
}

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def measure_key_skew(rows: DataFrame, keys: Sequence[Column | str]) -> tuple[int, int]:
    """Return the total row count and the row count of the most frequent key."""
    n_rows, max_key_rows = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .agg(F.sum("_n"), F.max("_n"))
        .first()
    )
    return n_rows or 0, max_key_rows or 0


def with_segment(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Add SEGMENT_COLUMN, a segment id that is non-decreasing in sort order. `min_rows` is a soft minimum size."""
    segmented = _split_hot_keys(rows, keys, order_by, min_rows=min_rows)
    return (
        rows.withColumn(SEGMENT_COLUMN, F.lit(0))
        if segmented is None
        else segmented.withColumnRenamed("_passed", SEGMENT_COLUMN)
    )


def with_window_columns(
    rows: DataFrame, window: WindowSpec, *column_builders: WindowColumns
) -> DataFrame:
    """Add the columns each builder defines over `window`. Builders may reference columns from earlier builders."""
    for build_columns in column_builders:
        rows = rows.withColumns(build_columns(window))
    return rows


def with_trailing_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    *column_builders: WindowColumns,
) -> DataFrame:
    """Apply a skew-aware `with_window_columns` for builders that together need at most `lookback` preceding rows.

    `order_by` must be unique within a key. Rows near the end of a segment are replicated to the next segment to
    fill its window frames, and the copies are dropped afterwards. Requires one shuffle.
    """
    bucketed = _split_hot_keys(rows, keys, order_by, lookback)
    if bucketed is None:
        return with_window_columns(
            rows, Window.partitionBy(*keys).orderBy(*order_by), *column_builders
        )
    primary_segment = F.shiftright("_passed", 1)
    last_segment = F.shiftright(F.col("_passed") + 1, 1)
    overlapping = bucketed.withColumn(
        SEGMENT_COLUMN, F.explode(F.sequence(primary_segment, last_segment))
    )
    windowed = with_window_columns(
        overlapping,
        Window.partitionBy(*keys, SEGMENT_COLUMN).orderBy(*order_by),
        *column_builders,
    )
    return windowed.filter(F.col(SEGMENT_COLUMN) == primary_segment).drop(
        "_passed", SEGMENT_COLUMN
    )


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add column `name` with the aggregate of `value` over all preceding rows of the key (null for the first row).

    `agg_func` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`. Each segment is
    seeded with an extra leading row that holds the aggregate of all preceding segments.
    """
    bucketed = _split_hot_keys(rows, keys, order_by)
    if bucketed is None:
        return rows.withColumn(
            name, agg_func(value).over(_preceding_rows_window(keys, order_by))
        )
    segmented = bucketed.withColumnRenamed("_passed", SEGMENT_COLUMN).withColumns(
        {"_value": value, "_own": F.lit(True)}
    )
    prefix_aggregates = (
        segmented.groupBy(*keys, SEGMENT_COLUMN)
        .agg(agg_func("_value").alias("_value"))
        # This window processes only one row per key and segment.
        .withColumns(
            {
                "_value": agg_func("_value").over(
                    _preceding_rows_window(keys, [SEGMENT_COLUMN])
                ),
                "_own": F.lit(False),
            }
        )
        .filter(F.col("_value").isNotNull())
    )
    return (
        segmented.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            name,
            agg_func("_value").over(
                _preceding_rows_window([*keys, SEGMENT_COLUMN], ["_own", *order_by])
            ),
        )
        .filter("_own")
        .drop(SEGMENT_COLUMN, "_value", "_own")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per key, as a long. This is the skew-aware equivalent of `row_number`."""
    counted = with_preceding_aggregate(
        rows, keys, order_by, name, F.sum, F.lit(1).cast("long")
    )
    return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int = 0,
    min_rows: int = 1,
) -> DataFrame | None:
    """Add `_passed`, the number of range boundaries at or before each row. Return None if no key needs splitting.

    With a lookback, each segment boundary is preceded by an extra boundary that marks the start of the overlap.
    It is placed `lookback` sampled rows earlier, which guarantees at least `lookback` input rows between the two.
    """
    n_rows, max_key_rows = measure_key_skew(rows, keys)
    target_segments = SEGMENTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    n_segments = max(min(target_segments, n_rows // min_rows), 1)
    if not n_rows or (keys and max_key_rows <= max(n_rows // n_segments, MIN_HOT_ROWS)):
        return None

    dtypes = dict(rows.dtypes)
    sort_key = F.struct(
        *[
            SORT_KEY_CONVERTERS.get(dtypes[name], F.col)(name).alias(name)
            for name in [*keys, *order_by]
        ]
    )
    sample_size = min(n_rows, n_segments * SAMPLE_PER_SEGMENT)
    sample = rows.select(sort_key.alias("key")).sample(sample_size / n_rows, seed=0)
    step = max(sample_size // n_segments + 1, 10 * lookback)

    # The sample size is capped per shuffle partition. The sort can spill to disk, and only boundaries are collected.
    sorted_sample = (
        sample.repartition(1)
        .sortWithinPartitions("key")
        .withColumn("index", F.monotonically_increasing_id())
    )
    boundary_rows = sorted_sample.filter(
        (F.col("index") > 0) & (F.col("index") % step).isin(0, step - lookback)
    )
    n_boundaries, boundaries_json = boundary_rows.agg(
        F.count("*"), F.to_json(F.sort_array(F.collect_list("key")))
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema["key"].dataType)
    )

    # Unroll the binary search into one projection per step to use codegen; a lambda would be interpreted.
    bucketed = rows.withColumns(
        {"_key": sort_key, "_cuts": boundaries, "_passed": F.lit(0)}
    )
    for bit in reversed(range(n_boundaries.bit_length())):
        stride = 1 << bit
        bucketed = bucketed.withColumn(
            "_passed",
            F.expr(
                f"_passed + if(get(_cuts, _passed + {stride - 1}) <= _key, {stride}, 0)"
            ),
        )
    return bucketed.drop("_key", "_cuts")
