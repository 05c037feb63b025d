"""Tests for KafkaTopic using a file-backed fake of Spark's Kafka connector. No broker is involved."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.sources import topics
from quotemill.sources.topics import KafkaTopic, kafka_records_to_messages
from quotemill.streaming import per_tick
from quotemill.streaming.runtime import ReplayRun, await_queries
from quotemill.ticks.feed import publish
from tests.builders import MARKET_OPEN, at, make_df
from tests.comparing import collect_sorted_rows

KAFKA_RECORD_SCHEMA = (
    "key string, value binary, partition int, offset long, timestamp timestamp"
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session using the fake connector. The classes are local so they are pickled by value for workers."""

    def get_topic_path(options, topic_option):
        return Path(
            options["folder"],
            f"{options['kafka.bootstrap.servers']}-{options[topic_option]}",
        )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.path = get_topic_path(options, "topic")

        def write(self, rows):
            self.path.write_text(
                json.dumps([(row.key, bytes(row.value).decode()) for row in rows])
            )
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            messages = json.loads(get_topic_path(options, "subscribe").read_text())
            self.records = [
                (key, value.encode(), 0, offset, MARKET_OPEN)
                for offset, (key, value) in enumerate(messages)
            ]
            self.first = {"earliest": 0, "latest": len(messages)}[
                options["startingOffsets"]
            ]

        def initialOffset(self):
            return {"offset": self.first}

        def read(self, start):
            return iter(self.records[start["offset"] :]), {"offset": len(self.records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["offset"] : end["offset"]])

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    spark.dataSource.register(FakeKafkaDataSource)
    return spark


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", [(10.0,), (15.0,)]), ("latest", [])]
)
def test_stream_consumes_published_ticks_from_starting_offset(
    session, tmp_path, start, expected
):
    topic = KafkaTopic("broker", "ticks", {"folder": str(tmp_path)})
    ticks = make_df(
        session,
        "price_ticks",
        [(1, "A", 10.0, at(0)), (2, "A", 20.0, at(1)), (3, None, 1.0, at(2))],
    )
    assert publish(ticks.coalesce(1), topic) == (2, 1)
    assert [key for key, _ in json.loads((tmp_path / "broker-ticks").read_text())] == [
        "A",
        "A",
    ]

    replay = ReplayRun(session, str(tmp_path))
    means_table = replay.table("means", per_tick.RECENT_MEANS)
    messages = topic.subscribe(session, replay.run.checkpoint, start)
    await_queries(per_tick.start_recent_means(messages, means_table, replay.run))
    assert collect_sorted_rows(means_table.read(), "rolling_avg") == expected


def test_kafka_records_map_to_unique_increasing_message_ids(spark):
    records = [
        ("A", b"", partition, offset, at(offset))
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    messages = kafka_records_to_messages(make_df(spark, KAFKA_RECORD_SCHEMA, records))
    assert messages.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert collect_sorted_rows(messages, "message_id") == [
        (0,),
        (1,),
        (65_536,),
        (65_537,),
    ]
