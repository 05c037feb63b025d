"""Shuffle a corpus into evenly sized shards using a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle within each
bucket. Concatenating the buckets gives a uniformly random permutation of the corpus, which is split into shards. Rows
cross the network once, there is no global sort, and all logic is expressed in Spark SQL.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.ordered import with_preceding_aggregate
from quotemill.session import get_shuffle_partitions
from quotemill.workspace import materialize

BUCKET_ROWS = 512
BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, replacing any existing columns with those names.

    Both are zero-based and contiguous. Shard sizes differ by at most one row, so shards are empty only if there are
    fewer rows than shards. With unique `keys`, the order depends only on the rows and `seed`. Rows with duplicate
    keys, including nulls, are all kept; they get a unique ID first so that they are distributed like any other rows.
    The expected size of a bucket is at most `bucket_rows` rows and `bucket_bytes` bytes of text.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    text_cols = [
        F.col("row")[name] for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_size = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in text_cols),
        F.lit(0).cast("long"),
    )
    records = df.select(
        F.struct(*keys).alias("key"), F.struct("*").alias("row")
    ).withColumn("size", row_size)
    key_stats = records.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    n_rows, n_bytes, max_per_key = (
        value or 0
        for value in key_stats.agg(F.sum("n"), F.sum("size"), F.max("n")).first()
    )
    if max_per_key > 1:
        unique_key = F.struct("key", F.monotonically_increasing_id().alias("number"))
        records = materialize(records.withColumn("key", unique_key), "numbered-rows")

    n_buckets = max(
        math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes), 1
    )
    bucketed = records.select(
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(n_buckets)).alias("bucket"),
        "key",
        "row",
    )
    shard, slot = _assign_shard_and_slot(n_rows, n_shards)
    sharded_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return (
        _with_position(bucketed, n_buckets, seed)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet partitioned by `shard`, and return the written data.

    `path` must not already exist. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(df, n_shards, keys, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_position(start: Column, n_rows: Column, *seeds: Column) -> Column:
    """Return the final position of the item at index `start` after a Fisher-Yates shuffle of `n_rows` items.

    Step i swaps index i with a random index from 0 to i. An item does not move before its own step, and afterwards
    moves only when its index is drawn. It can therefore be tracked without an array of the other items.
    """

    def draw_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(*seeds, step), step + 1)

    def apply_swap(position: Column, step: Column) -> Column:
        return (
            F.when(position == step, draw_index(step))
            .when(position == draw_index(step), step)
            .otherwise(position)
        )

    return F.aggregate(
        F.sequence(start.cast("long"), n_rows.cast("long") - 1),
        start.cast("long"),
        apply_swap,
    )


def _with_position(bucketed: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Add each row's global `position`. A header row in each bucket supplies the bucket's size and start offset."""
    sizes = materialize(
        bucketed.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes"
    )
    headers = with_preceding_aggregate(
        sizes, [], ["bucket"], "before", F.sum, F.col("n")
    ).fillna({"before": 0})

    # Assign adjacent buckets to the same task so that each task writes to only a few shards.
    n_tasks = min(get_shuffle_partitions(bucketed.sparkSession), n_buckets)
    combined = bucketed.unionByName(headers, allowMissingColumns=True)
    partitioned = combined.withColumn(
        "task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})")
    ).repartitionById(n_tasks, "task")
    bucket_window = (
        Window.partitionBy("task", "bucket")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed = partitioned.select(
        "bucket",
        "row",
        (F.row_number().over(bucket_window) - 2).alias("start"),
        F.first("n").over(bucket_window).alias("n"),
        F.first("before").over(bucket_window).alias("before"),
    ).filter(F.col("start") >= 0)
    position_in_bucket = fisher_yates_position(
        F.col("start"), F.col("n"), F.lit(seed), F.col("bucket")
    )
    return indexed.select(
        "row", (F.col("before") + position_in_bucket).alias("position")
    )


def _assign_shard_and_slot(n_rows: int, n_shards: int) -> tuple[Column, Column]:
    """Split positions into contiguous shards. The first `n_rows % n_shards` shards each get one extra row."""
    base_size, n_large = divmod(n_rows, n_shards)
    in_large_shard = F.col("position") < n_large * (base_size + 1)
    adjusted_pos = f"(position - {n_large})"
    shard = F.when(in_large_shard, F.expr(f"position div {base_size + 1}")).otherwise(
        F.expr(f"{adjusted_pos} div {max(base_size, 1)}")
    )
    slot = F.when(in_large_shard, F.expr(f"position % {base_size + 1}")).otherwise(
        F.expr(f"{adjusted_pos} % {max(base_size, 1)}")
    )
    return shard.cast("int"), slot
