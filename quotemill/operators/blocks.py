"""Block nested-loop joins that avoid shuffling a copy of each block for every pair.

Each bounded-size block of rows is serialized to one binary value and written once. The join reads the stored blocks
directly, so shuffle and write volume scale with the row count rather than the number of block pairs.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quotemill.workspace import allocate_scratch_dir


def serialize_block(table: pa.Table) -> bytes:
    """Serialize a table in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield each row's blocks as a list of Arrow tables. Every column must contain serialized blocks."""
    for batch in batches:
        for blocks in zip(*batch.columns):
            yield [pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks]


def materialize_blocks(
    blocks: DataFrame, label: str, *partition_cols: str
) -> DataFrame:
    """Like `materialize`, for a DataFrame with one block per row. The output is partitioned by `partition_cols`.

    Writing one file per row lets readers and writers buffer one block at a time. Compression is disabled so that
    the scan's partition size limit also bounds task memory.
    """
    path = allocate_scratch_dir(blocks.sparkSession, label)
    options = {
        "maxRecordsPerFile": "1",
        "compression": "none",
        "parquet.enable.dictionary": "false",
    }
    blocks.write.options(**options).parquet(path, partitionBy=list(partition_cols))
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def join_blocks(
    streamed_df: DataFrame, buffered_df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Cross join materialized blocks, filtered by `condition`. Each task joins one partition from each side."""
    return streamed_df.join(
        buffered_df.hint("shuffle_replicate_nl"), condition, "cross"
    )
