"""Streaming topics of text messages, backed by Kafka or by a folder when there is no broker.

Both backends stream ``message_id``, ``received_at`` and ``payload``, so jobs are independent of
the backend. Kafka requires the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import utc_clock_time

# A Kafka message ID stores the offset in this many low bits and the partition in the high bits.
OFFSET_BITS = 48


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of the topic's messages."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row's ``payload`` to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Uses TLS with SASL/PLAIN authentication when ``username`` is set.

    A new query starts at ``starting_offsets``. A restarted query ignores that and resumes from
    its checkpointed offsets. Publishing has at-least-once semantics.
    """

    servers: str
    name: str
    username: str | None = None
    password: str = field(default="", repr=False)
    starting_offsets: str = "latest"
    connector: str = "kafka"

    def subscribe(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return parse_kafka_records(records)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.select(col("payload").alias("value")).writeStream
        return writer.format(self.connector).options(
            topic=self.name, **self._connection()
        )

    def reader_options(self) -> dict[str, str]:
        """Return the Spark Kafka source options for this topic."""
        subscription_options = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        return {**self._connection(), **subscription_options}

    def _connection(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is not None:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required"
                f" username={_quote(self.username)} password={_quote(self.password)};"
            )
        return options


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by text files, one message per line. Publishing has exactly-once semantics.

    ``message_id`` is always null, and ``received_at`` is the file's modification time.
    """

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.text(self.path, lineSep="\n").select(
            lit(None).cast("long").alias("message_id"),
            utc_clock_time(col("_metadata.file_modification_time")).alias(
                "received_at"
            ),
            col("value").alias("payload"),
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``message_id``, ``received_at`` and ``payload`` columns."""
    message_id = shiftleft(col("partition").cast("long"), OFFSET_BITS) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        utc_clock_time(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
