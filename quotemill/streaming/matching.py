"""Join each live tick to the mean of its symbol's latest completed 30-second window.

A stream-stream join would delay the latest ticks until a later one advances the watermark. Instead, each tick is
matched immediately, and rematched if a late tick changes its mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import SECONDS_PER_HOUR, floor_timestamp
from quotemill.operators.parsing import extract_valid_ticks
from quotemill.operators.skew import Lookup
from quotemill.operators.tick_means import SLIDE_SECONDS, WINDOW_SECONDS
from quotemill.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from quotemill.sources.tables import Batch, Table, TableSpec, partition_by_period
from quotemill.streaming.runtime import (
    ReplayRun,
    StreamRun,
    await_queries,
    with_cached_batch,
)
from quotemill.streaming.spans import Spans
from quotemill.workspace import temporary_folders

SLOT_KEY = ["symbol", "window_end"]
SLOTS_PER_WINDOW = WINDOW_SECONDS // SLIDE_SECONDS

SLOTTED_TICK_SCHEMA = build_schema(
    message_id=LONG, symbol=STRING, price=DOUBLE, window_end=TIMESTAMP
)
HOURLY_PARTITIONING = partition_by_period("window_end", SECONDS_PER_HOUR)
MATCHES = TableSpec(
    build_schema(SLOTTED_TICK_SCHEMA, rolling_avg=DOUBLE),
    ["message_id", *SLOT_KEY],
    HOURLY_PARTITIONING,
)
# State tables: each batch's partial sums per slot, and the few ticks that had no matching mean.
SLOT_SUMS = TableSpec(
    build_schema(symbol=STRING, window_end=TIMESTAMP, n_ticks=LONG, price_sum=DOUBLE),
    [],
    HOURLY_PARTITIONING,
)
UNMATCHED_TICKS = TableSpec(SLOTTED_TICK_SCHEMA, [], HOURLY_PARTITIONING)


def _compute_slot_means(slot_sums: DataFrame) -> DataFrame:
    """Compute each slot's mean price over the three preceding slots, if they contain any ticks."""
    windows = _explode_slot_offsets(slot_sums, 1, SLOTS_PER_WINDOW).groupBy(*SLOT_KEY)
    return windows.agg((F.sum("price_sum") / F.sum("n_ticks")).alias("rolling_avg"))


def _explode_slot_offsets(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    """Repeat each row for every offset in the inclusive range, shifting `window_end` by that many 10-second slots."""
    offsets = range(min_offset, max_offset + 1)
    window_ends = [
        F.timestamp_seconds(F.unix_seconds("window_end") + offset * SLIDE_SECONDS)
        for offset in offsets
    ]
    return df.withColumn("window_end", F.explode(F.array(*window_ends)))


def start_matching(
    messages: DataFrame, matches: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain one row per tick with a matching mean. Stored ticks are read only if their mean changes."""
    slot_sums = run.state_table(messages.sparkSession, "slot-sums", SLOT_SUMS)
    unmatched = run.state_table(
        messages.sparkSession, "unmatched-ticks", UNMATCHED_TICKS
    )

    @with_cached_batch
    def write_batch(ticks: DataFrame, batch: Batch) -> int:
        if slot_sums.has_taken(batch):
            return 0
        batch_sums = ticks.groupBy(*SLOT_KEY).agg(
            F.count("*").alias("n_ticks"), F.sum("price").alias("price_sum")
        )
        batch_spans = Spans.of(ticks, "window_end", SLIDE_SECONDS)

        def read_nearby_slots(
            table: Table, min_offset: int, max_offset: int
        ) -> DataFrame:
            scan_spans = batch_spans.widened(
                -min_offset * SLIDE_SECONDS, max_offset * SLIDE_SECONDS
            )
            in_range = scan_spans.meets("window_end")
            slots = _explode_slot_offsets(
                batch_sums.select(*SLOT_KEY), min_offset, max_offset
            )
            return table.read(
                scan_spans.periods(SECONDS_PER_HOUR),
                lambda df: df.filter(in_range).join(slots, SLOT_KEY, "left_semi"),
            )

        # New ticks affect the means of the next three slots, and each of those means looks back three slots.
        means = _compute_slot_means(
            batch_sums.unionByName(
                read_nearby_slots(slot_sums, -SLOTS_PER_WINDOW, SLOTS_PER_WINDOW - 1)
            )
        )
        matched_ticks, unmatched_ticks = (
            read_nearby_slots(table, 1, SLOTS_PER_WINDOW)
            for table in (matches, unmatched)
        )
        ticks_to_match = ticks.unionByName(
            matched_ticks.drop("rolling_avg").unionByName(unmatched_ticks).distinct()
        )
        with temporary_folders(ticks.sparkSession):
            lookup = Lookup(means, SLOT_KEY)
            # Write order matters: a replayed batch either sees the same stored sums or is skipped.
            n_rows = matches.upsert(
                lookup.joined_to(ticks_to_match, "message_id", "inner"), batch
            )
            unmatched.append(
                lookup.joined_to(ticks, "message_id").filter("rolling_avg IS NULL"),
                batch,
            )
        slot_sums.append(batch_sums, batch)
        return n_rows

    slotted_ticks = extract_valid_ticks(messages).withColumn(
        "window_end", floor_timestamp("tick_timestamp", SLIDE_SECONDS)
    )
    return run.start(
        "matching", slotted_ticks.select(*SLOTTED_TICK_SCHEMA.names), write_batch
    )


def stream_tick_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recorded tick to the mean of its latest completed window and return the matches."""
    replay_run = ReplayRun(spark, data_dir)
    matches = replay_run.table("matches", MATCHES)
    await_queries(start_matching(replay_run.messages(), matches, replay_run.run))
    return matches.read()
