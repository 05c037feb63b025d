"""Approximate heavy-hitter symbols in the tick stream, using a summary of bounded size.

Uses a Misra-Gries summary, merged per micro-batch as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters, each count is underestimated by at most 1/k of all ticks, regardless of ordering or batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.parsing import extract_valid_ticks
from quotemill.schemas import LONG, STRING, build_schema
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Batch, TableSpec
from quotemill.streaming.runtime import ReplayRun, StreamRun, await_queries
from quotemill.workspace import cached

NUM_COUNTERS = 2_000
HEAVY_HITTER_SHARE = 0.005

# `total_ticks` and the error bound `max_undercount` are stream-wide values, repeated in every row.
HEAVY_HITTER_SUMMARY = TableSpec(
    build_schema(symbol=STRING, est_ticks=LONG, total_ticks=LONG, max_undercount=LONG)
)


def start_heavy_hitters(
    messages: DataFrame,
    summary: FolderTable,
    run: StreamRun,
    num_counters: int = NUM_COUNTERS,
) -> StreamingQuery:
    """Merge each batch's exact counts into the summary, subtracting the minimum count once all counters are in use."""

    def write_batch(ticks: DataFrame, batch: Batch) -> int:
        previous_summary = summary.read()
        total_ticks, undercount = previous_summary.select(
            "total_ticks", "max_undercount"
        ).first() or (0, 0)
        with cached(
            ticks.groupBy("symbol").agg(F.count("*").alias("est_ticks"))
        ) as counts:
            total_ticks += counts.agg(F.sum("est_ticks")).first()[0] or 0
            top_symbols = (
                counts.unionByName(previous_summary.select("symbol", "est_ticks"))
                .groupBy("symbol")
                .agg(F.sum("est_ticks").alias("est_ticks"))
                .orderBy(F.desc("est_ticks"), "symbol")
                .limit(num_counters)
            )
            n_symbols, min_count = top_symbols.agg(
                F.count("*"), F.min("est_ticks")
            ).first()
            decrement = min_count if n_symbols == num_counters else 0
            columns = {
                "est_ticks": F.col("est_ticks") - decrement,
                "total_ticks": F.lit(total_ticks).cast("long"),
                "max_undercount": F.lit(undercount + decrement).cast("long"),
            }
            return summary.replace(top_symbols.withColumns(columns), batch)

    return run.start(
        "busiest", extract_valid_ticks(messages).select("symbol"), write_batch
    )


def get_heavy_hitters(
    summary: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the symbols that may account for at least `share` of the ticks, with no false negatives."""
    is_candidate = F.col("est_ticks") + F.col("max_undercount") >= share * F.col(
        "total_ticks"
    )
    return summary.filter(is_candidate).drop("max_undercount")


def stream_busiest_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return the symbols that may account for at least 0.5% of the ticks."""
    replay_run = ReplayRun(spark, data_dir)
    summary = replay_run.table("summary", HEAVY_HITTER_SUMMARY)
    await_queries(start_heavy_hitters(replay_run.messages(), summary, replay_run.run))
    return get_heavy_hitters(summary.read())
