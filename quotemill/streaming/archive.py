"""The archive of typed ticks: Parquet partitioned by day, with each distinct tick stored exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, to_utc_date
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.skew import Lookup
from quotemill.schemas import DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Batch, TableSpec, partition_by_day
from quotemill.streaming.runtime import ReplayRun, StreamRun, await_queries
from quotemill.streaming.spans import Spans
from quotemill.workspace import temporary_folders

TICK_KEY = ["symbol", "tick_timestamp", "price"]
ARCHIVE = TableSpec(
    build_schema(symbol=STRING, tick_timestamp=TIMESTAMP, price=DOUBLE, tick_date=DATE),
    TICK_KEY,
    partition_by_day("tick_date", sorted_by="tick_timestamp"),
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived ticks."""
    return FolderTable(spark, path, ARCHIVE).read()


def archive_ticks(ticks: DataFrame, archive: FolderTable) -> int:
    """Append ticks that are not yet archived and return their count. Reads only the minutes covered by the input.

    Ticks are deduplicated against the archive itself. Unlike watermarked state, this detects duplicates of any age,
    never drops late ticks, and makes batches idempotent.
    """
    new_ticks = ticks.select(*TICK_KEY).distinct()
    with temporary_folders(ticks.sparkSession):
        if archive.n_files():
            candidates = Lookup(new_ticks, TICK_KEY)
            minute_spans = Spans.of(
                candidates.rows, "tick_timestamp", SECONDS_PER_MINUTE
            )
            archived = archive.read(
                minute_spans.periods(SECONDS_PER_DAY),
                lambda rows: rows.filter(minute_spans.meets("tick_timestamp")),
            )
            if candidates.is_small:
                # A broadcast semi join finds duplicates during the scan and avoids shuffling the archive.
                archived = archived.join(
                    F.broadcast(candidates.rows), TICK_KEY, "left_semi"
                )
            new_ticks = candidates.rows.join(archived, TICK_KEY, "left_anti")
        return archive.append(
            new_ticks.withColumn("tick_date", to_utc_date("tick_timestamp"))
        )


def start_archive(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Archive the tick stream at `path`."""
    archive = FolderTable(messages.sparkSession, path, ARCHIVE)

    def write_batch(ticks: DataFrame, _: Batch) -> int:
        return archive_ticks(ticks, archive)

    return run.start("archive", extract_valid_ticks(messages), write_batch)


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded messages as typed, deduplicated ticks."""
    replay = ReplayRun(spark, data_dir)
    messages = replay.messages()
    path = f"{replay.folder}/archive"
    await_queries(
        start_archive(messages, path, replay.run), replay.start_dead_letters(messages)
    )
    return read_archive(spark, path)
