"""Tests for Kafka topics, with a fake Spark connector that stores each topic in a file."""

import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    InputPartition,
    WriterCommitMessage,
)
from tallyhouse.sources.topics import KafkaTopic, parse_kafka_records
from tests.support import assert_rows, march_datetime

KAFKA_RECORD_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp"


@pytest.fixture(scope="module")
def connector(spark):
    """Register the fake connector. Its classes are local so Spark serializes them to workers."""

    class FakeKafkaReader(DataSourceStreamReader):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], options["subscribe"])
            self.from_latest = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return self.latestOffset() if self.from_latest else {"next": 0}

        def latestOffset(self):
            return {"next": len(self.log.read_bytes().splitlines())}

        def partitions(self, start, end):
            return [InputPartition(range(start["next"], end["next"]))]

        def read(self, partition):
            values = self.log.read_bytes().splitlines()
            return (
                (values[offset], 0, offset, datetime.now(UTC))
                for offset in partition.value
            )

    class FakeKafkaWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, iterator):
            with self.log.open("a") as log_file:
                log_file.writelines(f"{row.value}\n" for row in iterator)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "file_backed_kafka"

        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def streamReader(self, schema):
            return FakeKafkaReader(self.options)

        def streamWriter(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


@pytest.fixture
def topic(connector, tmp_path):
    """Return a factory for topics stored in ``tmp_path/<topic name>``, one message per line."""
    return partial(KafkaTopic, str(tmp_path), connector=connector)


def test_kafka_subscription_uses_latest_offset_and_sasl_auth():
    # The broker address and credentials are dummy test values.
    topic = KafkaTopic("broker.invalid:9093", "traffic", "reader", 'se"cret')
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule"
        ' required username="reader" password="se\\"cret";',
        "subscribe": "traffic",
        "startingOffsets": "latest",
    }
    assert "cret" not in repr(topic)


def test_kafka_record_ids_are_unique_across_partitions(frame):
    noon = datetime(2023, 3, 1, 12, tzinfo=UTC)
    records_df = frame(
        KAFKA_RECORD_SCHEMA, [("é".encode(), 0, 7, noon), (None, 1, 7, noon)]
    )
    assert_rows(
        parse_kafka_records(records_df),
        [(7, march_datetime(1), "é"), (2**48 + 7, march_datetime(1), None)],
    )
