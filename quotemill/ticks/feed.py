"""Batch producer and consumer jobs for the tick topic: publish ticks, decode messages and measure their lateness."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.json_text import parse_top_level_fields
from quotemill.functions.messages import encode_tick, parse_message
from quotemill.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_timestamp,
    seconds_between,
)
from quotemill.operators.ordered import with_preceding_aggregate
from quotemill.operators.parsing import (
    TICK_COLUMNS,
    extract_dead_letters,
    parse_messages,
    extract_valid_ticks,
    with_pushdown_barrier,
)
from quotemill.sources.datasets import read_table, replace_dataset
from quotemill.sources.topics import FolderTopic, Topic
from quotemill.ticks.selection import is_complete
from quotemill.workspace import materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

WATERMARK_CANDIDATES = (
    0,
    10,
    30,
    SECONDS_PER_MINUTE,
    2 * SECONDS_PER_MINUTE,
    5 * SECONDS_PER_MINUTE,
    15 * SECONDS_PER_MINUTE,
    30 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
)


def publish(ticks: DataFrame, topic: Topic) -> tuple[int, int]:
    """Publish every complete tick as a JSON message. Return the counts of published and skipped ticks."""
    payload = encode_tick(F.col("symbol"), F.col("price"), F.col("tick_timestamp"))
    messages = ticks.filter(is_complete()).select(
        F.col("tick_id").alias("message_id"),
        F.col("symbol").alias("key"),
        payload.cast("binary").alias("value"),
    )
    topic.publish(messages)
    # Count in a separate pass, because not every connector reports the metrics observed during a write.
    n_published, n_skipped = ticks.agg(
        F.count_if(is_complete()), F.count_if(~is_complete())
    ).first()
    log.info(
        "Published %d ticks and held back %d incomplete ones", n_published, n_skipped
    )
    return n_published, n_skipped


def decode(messages: DataFrame, dead_letter_path: str) -> DataFrame:
    """Parse each message into a typed row, and write the raw invalid messages to the dead-letter dataset."""
    parsed = parse_messages(messages).withColumn(
        "value", F.when(~F.col("ok"), F.col("value"))
    )
    parsed = materialize(parsed, "decoded")
    n_dead_letters = replace_dataset(
        parsed.filter(~F.col("ok")).select(*messages.columns), dead_letter_path
    )
    log.info("Kept %d unusable messages as dead letters", n_dead_letters)
    return parsed.select(*TICK_COLUMNS, "ok")


def count_invalid_messages(messages: DataFrame) -> DataFrame:
    """Count invalid messages by arrival hour and first failure reason, with a sample message ID for each group."""
    payload = F.col("value").cast("string")
    reason = (
        F.when(F.isnull("value") | (F.length("value") == 0), "empty")
        .when(~F.is_valid_utf8(payload), "not_utf8")
        .when(parse_top_level_fields(payload).isNull(), "not_json")
        .when(F.isnull("symbol"), "bad_symbol")
        .when(F.isnull("price"), "bad_price")
        .otherwise("bad_timestamp")
    )
    return (
        parse_messages(extract_dead_letters(messages))
        .groupBy(
            floor_timestamp("arrived_at", SECONDS_PER_HOUR).alias("hour_start"),
            reason.alias("reason"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def with_lateness(messages: DataFrame) -> DataFrame:
    """Return valid ticks with `lateness`: the seconds by which each lags the maximum event time seen before it."""
    ticks = materialize(extract_valid_ticks(messages).drop("price"), "ticks")
    ticks_with_feed_time = with_preceding_aggregate(
        ticks, [], ["message_id"], "feed_time", F.max, F.col("tick_timestamp")
    )
    return ticks_with_feed_time.withColumn(
        "lateness",
        F.greatest(seconds_between("tick_timestamp", "feed_time"), F.lit(0.0)),
    )


def summarize_lateness_by_symbol(messages: DataFrame) -> DataFrame:
    """Summarize tick lateness per symbol. The streaming watermark may drop ticks that are over a minute late."""
    lateness = F.col("lateness")
    return (
        with_lateness(messages)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(lateness > 0).alias("n_behind"),
            F.count_if(lateness > SECONDS_PER_MINUTE).alias("n_over_minute"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def count_late_ticks_by_watermark(
    messages: DataFrame, watermarks: Sequence[int] = WATERMARK_CANDIDATES
) -> DataFrame:
    """Count the ticks whose lateness exceeds each watermark delay, in seconds. A longer delay retains more state."""
    n_at_risk = F.count_if(F.col("lateness") > F.col("watermark_seconds"))
    return (
        with_lateness(messages)
        .withColumn("watermark_seconds", F.explode(F.lit(list(watermarks))))
        .groupBy("watermark_seconds")
        .agg(F.count("*").alias("n_ticks"), n_at_risk.alias("n_at_risk"))
        .withColumn("at_risk_pct", 100 * F.col("n_at_risk") / F.col("n_ticks"))
    )


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ticks to a new folder topic, then read back and return the messages with parsed fields."""
    topic = FolderTopic(allocate_scratch_dir(spark, "topic"))
    publish(read_table(spark, data_dir, "price_ticks"), topic)
    return with_pushdown_barrier(
        topic.read(spark), fields=parse_message(F.col("value"))
    ).select(
        F.col("message_id").alias("tick_id"),
        F.col("value").cast("string"),
        "fields.symbol",
        "fields.price",
        F.col("fields.timestamp").alias("timestamp_text"),
    )


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded messages into typed ticks without failing on malformed input."""
    return decode(
        read_table(spark, data_dir, "tick_messages"),
        allocate_scratch_dir(spark, "dead-letters"),
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per symbol, how many recorded ticks a one-minute watermark could drop."""
    return summarize_lateness_by_symbol(read_table(spark, data_dir, "tick_messages"))


def watermark_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many recorded ticks each candidate watermark could drop, to help choose one."""
    return count_late_ticks_by_watermark(read_table(spark, data_dir, "tick_messages"))


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failure reasons for invalid recorded messages, so that their producer can be fixed."""
    return count_invalid_messages(read_table(spark, data_dir, "tick_messages"))
