"""The tick topic: a Kafka topic, or a folder of Parquet files that emulates one.

Both produce the same stream of `message_id`, `arrived_at` and `value`, so jobs are independent of the backend.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.session import get_shuffle_partitions
from quotemill.sources import files
from quotemill.sources.datasets import stream_dataset
from quotemill.workspace import allocate_scratch_dir

StartingOffsets = Literal["earliest", "latest"]

KAFKA_FORMAT = "kafka"
MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    """Interface for publishing and subscribing to tick messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of `message_id`, `key` (the symbol) and `value` (bytes)."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Return the message stream. `start` applies only the first time that `checkpoint` is used."""


@dataclass(frozen=True)
class KafkaTopic:
    """A `Topic` on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector, for example security settings or `maxOffsetsPerTrigger`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        """See `Topic`. The symbol is the record key, so one symbol's messages share a partition."""
        writer = (
            messages.select("key", "value")
            .write.format(KAFKA_FORMAT)
            .mode("append")
            .options(**self.options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """See `Topic`. The connector stores its offsets in the stream's own checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            # Allows a high-volume symbol's Kafka partition to be split across several tasks.
            "minPartitions": get_shuffle_partitions(spark),
            **self.options,
        }
        return kafka_records_to_messages(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique within the topic and increase within each partition."""
    message_id = F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")
    return records.select(
        message_id.alias("message_id"), F.col("timestamp").alias("arrived_at"), "value"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A `Topic` stored as Parquet files. Message ids act as offsets, so later files must contain higher ids."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        """See `Topic`."""
        timestamped_messages = messages.withColumn("arrived_at", F.current_timestamp())
        timestamped_messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """See `Topic`. The starting offset is saved in the checkpoint, so a restart does not skip messages."""
        offset_path = f"{checkpoint}/start-position.json"
        if not files.exists(spark, offset_path):
            last_id = (
                self.read(spark).agg(F.max("message_id")).first()[0]
                if start == "latest"
                else None
            )
            files.create_json(spark, offset_path, {"after_message_id": last_id})
        after_message_id = files.read_json(spark, offset_path)["after_message_id"]
        messages = stream_dataset(spark, self.path, MESSAGE_SCHEMA)
        return (
            messages
            if after_message_id is None
            else messages.filter(F.col("message_id") > after_message_id)
        )


def replay(
    recorded_rows: DataFrame, batch_expr: Column, input_dir: str
) -> Iterator[int]:
    """Replay recorded rows into a stream's input folder one batch at a time, in their original arrival order.

    `batch_expr` assigns each row an integer batch number, such as its arrival hour. Rows are partitioned in one pass.
    Each iteration makes the next batch visible and yields its number.
    """
    spark = recorded_rows.sparkSession
    staging_dir = allocate_scratch_dir(spark, "deliveries")
    recorded_rows.withColumn("delivery", batch_expr).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    files.make_folder(spark, input_dir)
    for batch_number in files.list_entry_numbers(spark, staging_dir, "delivery="):
        files.move(
            spark,
            f"{staging_dir}/delivery={batch_number}",
            f"{input_dir}/delivery-{batch_number}",
        )
        yield batch_number
