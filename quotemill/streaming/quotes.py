"""Streams that upsert daily quotes from API responses and from corrections.

Both resolve conflicts by highest id rather than arrival order, so out-of-order, duplicate or replayed records
cannot overwrite newer values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import to_utc_date
from quotemill.operators.skew import get_max_row_per_key
from quotemill.plans.bronze import good_quotes, get_parse_errors
from quotemill.plans.gold import get_latest_corrections
from quotemill.plans.ingest import flatten_responses
from quotemill.plans.silver import has_key
from quotemill.schemas import (
    INPUT_SCHEMAS,
    LONG,
    QUOTE_KEY,
    QUOTE_SCHEMA,
    STRING,
    build_schema,
)
from quotemill.sources.datasets import read_table, stream_dataset, table_path
from quotemill.sources.tables import Batch, Table, TableSpec, partition_by_year
from quotemill.sources.topics import replay
from quotemill.streaming.runtime import (
    ReplayRun,
    StreamRun,
    await_queries,
    with_cached_batch,
)

INGESTED_QUOTES = TableSpec(
    build_schema(QUOTE_SCHEMA, response_id=LONG),
    QUOTE_KEY,
    partition_by_year("date"),
    "response_id",
)
RESPONSE_QUARANTINE = TableSpec(
    build_schema(
        response_id=LONG, symbol=STRING, date_key=STRING, reason=STRING, raw_text=STRING
    )
)
CORRECTED_QUOTES = TableSpec(
    build_schema(QUOTE_SCHEMA, correction_id=LONG),
    QUOTE_KEY,
    partition_by_year("date"),
    "correction_id",
)
CORRECTION_QUARANTINE = TableSpec(INPUT_SCHEMAS["price_corrections"])


def start_quote_ingest(
    responses: DataFrame, quotes: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest valid version of each daily quote, quarantining invalid responses and quotes."""

    @with_cached_batch
    def write_batch(flattened: DataFrame, batch: Batch) -> int:
        quarantine.append(get_parse_errors(flattened, "response_id"), batch)
        latest_quotes = get_max_row_per_key(
            good_quotes(flattened, "response_id"), QUOTE_KEY, ["response_id"]
        )
        return quotes.upsert(latest_quotes, batch)

    return run.start("quote-ingest", flatten_responses(responses), write_batch)


def start_corrections(
    corrections: DataFrame, quotes: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert corrections into `quotes` without validating their values. Quarantine those missing a symbol or date."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        quarantine.append(batch_df.filter(~has_key()), batch)
        return quotes.upsert(get_latest_corrections(batch_df), batch)

    return run.start("corrections", corrections, write_batch)


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved responses as a stream and return the latest valid version of each daily quote."""
    replay_run = ReplayRun(spark, data_dir)
    quotes = replay_run.table("quotes", INGESTED_QUOTES)
    quarantine = replay_run.table("quarantine", RESPONSE_QUARANTINE)
    responses = stream_dataset(
        spark, table_path(data_dir, "quote_responses"), INPUT_SCHEMAS["quote_responses"]
    )
    await_queries(start_quote_ingest(responses, quotes, quarantine, replay_run.run))
    return quotes.read()


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections week by week, restarting the stream each time, and return the corrected quotes."""
    replay_run = ReplayRun(spark, data_dir)
    quotes = replay_run.table("quotes", CORRECTED_QUOTES)
    quarantine = replay_run.table("quarantine", CORRECTION_QUARANTINE)
    quotes.append(
        read_table(spark, data_dir, "stored_prices").withColumn(
            "correction_id", F.lit(None).cast("long")
        )
    )
    week = F.unix_date(F.trunc(to_utc_date("received_at"), "week"))
    for _ in replay(
        read_table(spark, data_dir, "price_corrections"), week, replay_run.inbox
    ):
        corrections = stream_dataset(
            spark, replay_run.inbox, INPUT_SCHEMAS["price_corrections"]
        )
        await_queries(
            start_corrections(corrections, quotes, quarantine, replay_run.run)
        )
    return quotes.read()
