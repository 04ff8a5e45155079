"""JSON message topics backed by Kafka, or by directories when no broker is available."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstream.operators.changes import TABLE_FIELDS, decode_row_images
from shopstream.operators.logs import decode_stamped_logs
from shopstream.schemas import ACTION_FIELDS, DEAD_LETTER_TOPICS, LAUNCH_FIELDS, TOPICS
from shopstream.sources.folders import read_file_stream

MESSAGE_SCHEMA = "seq bigint, pos int, arrival_ts timestamp, value string, topic string"

_LOG_FIELDS = {"startup_log": LAUNCH_FIELDS, "event_log": ACTION_FIELDS}

# The topics that each raw feed is split into.
PUBLISHED_TOPICS = {
    "raw_logs": tuple(TOPICS[feed] for feed in _LOG_FIELDS),
    "change_log": tuple(TOPICS[feed] for feed in TABLE_FIELDS),
}

_MAX_KAFKA_PARTITIONS = 1 << 16


def decode_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Decode a feed's topic messages into rows. Malformed messages decode to nulls and fail validation."""
    messages = messages.filter(F.col("topic") == TOPICS[feed]).drop("topic")
    if feed in _LOG_FIELDS:
        return decode_stamped_logs(messages.drop("pos"), _LOG_FIELDS[feed])
    if feed in TABLE_FIELDS:
        return decode_row_images(messages, TABLE_FIELDS[feed])
    return messages.select("seq", "arrival_ts", F.col("value").alias("payload"))


class Topics(ABC):
    """A publish/subscribe interface for messages that follow `MESSAGE_SCHEMA`."""

    @abstractmethod
    def publisher(self, messages: DataFrame, raw_feed: str) -> DataStreamWriter:
        """Return a stream writer that routes each message derived from a raw feed by its `topic` column."""

    @abstractmethod
    def subscribe(self, *topics: str) -> DataFrame:
        """Return a stream of messages from the given topics."""

    def stream(self, feed: str) -> DataFrame:
        """Return a stream of rows decoded from a feed's topic."""
        return decode_messages(self.subscribe(TOPICS[feed]), feed)


@dataclass(frozen=True)
class FolderTopics(Topics):
    """Topics stored under `<path>/<raw feed>/topic=<name>`. The file sink's metadata log provides exactly-once delivery."""

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def publisher(self, messages: DataFrame, raw_feed: str) -> DataStreamWriter:
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", f"{self.path}/{raw_feed}")
        )

    def subscribe(self, *topics: str) -> DataFrame:
        messages = read_file_stream(
            self.spark, MESSAGE_SCHEMA, self._folder(topics), self.max_files_per_batch
        )
        return messages.filter(F.col("topic").isin(*topics))

    def read(self, *topics: str) -> DataFrame:
        """Batch-read the messages currently in the given topics."""
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder(topics))
        return messages.filter(F.col("topic").isin(*topics))

    def _folder(self, topics: tuple[str, ...]) -> str:
        for raw_feed, published_topics in PUBLISHED_TOPICS.items():
            if set(topics) <= {*published_topics, DEAD_LETTER_TOPICS[raw_feed]}:
                return f"{self.path}/{raw_feed}"
        raise ValueError(f"no single job publishes {', '.join(topics)}")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records. Headers carry the envelope, so a resent record is an exact duplicate row."""
    envelope = {
        "seq": F.col("seq"),
        "pos": F.col("pos"),
        "arrival_us": F.unix_micros("arrival_ts"),
    }
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in envelope.items()
    ]
    return messages.select(
        "topic", F.col("value").cast("binary"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. For external producers, the envelope is derived from broker metadata.

    Versions of a table row may land in any partition, and offsets are not comparable across partitions.
    These messages are therefore ordered by timestamp, partition and offset, which requires `pos` as well as `seq`.
    Logs are ordered by event time and need a `seq` that is unique on its own. Change log entries also need a unique
    `seq`; the exporter sends all entries for a given row to the same partition.
    """

    def get_header(name: str) -> Column:
        header = F.try_element_at(
            F.filter("headers", lambda entry: entry.key == name), F.lit(1)
        )
        return header["value"].cast("string").try_cast("bigint")

    is_table_row = F.col("topic").isin(*PUBLISHED_TOPICS["change_log"])
    seq_base = F.when(is_table_row, F.unix_millis("timestamp")).otherwise(
        F.col("offset")
    )
    pos = F.when(
        is_table_row & get_header("seq").isNull(), F.col("offset") % (1 << 31)
    ).otherwise(0)
    return records.select(
        F.coalesce(
            get_header("seq"), seq_base * _MAX_KAFKA_PARTITIONS + F.col("partition")
        ).alias("seq"),
        F.coalesce(get_header("pos").try_cast("int"), pos.cast("int")).alias("pos"),
        F.coalesce(F.timestamp_micros(get_header("arrival_us")), "timestamp").alias(
            "arrival_ts"
        ),
        F.col("value").cast("string"),
        "topic",
    )


@dataclass(frozen=True)
class KafkaTopics(Topics):
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    By default a new consumer starts at the earliest offset, since a stage might not subscribe until its upstream stage
    has run. `starting_offsets` also accepts 'latest', or offsets by topic and partition in Spark's JSON format.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "earliest"
    max_offsets_per_batch: int | None = None

    def publisher(self, messages: DataFrame, raw_feed: str) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )

    def subscribe(self, *topics: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
        }
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )
