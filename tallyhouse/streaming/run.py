"""Checkpoints, triggers and sinks for streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import session_settings
from tallyhouse.sources import folders
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Table

BatchHandler = Callable[[DataFrame, str], None]

# Keep state on disk so a backlog need not fit in the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class AggregationStream:
    """A running streaming aggregation. Awaiting termination also writes the groups still open."""

    query: StreamingQuery
    store_open: Callable[[], None]

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """Wait like ``StreamingQuery.awaitTermination`` and return whether the query terminated."""
        has_terminated = self.query.awaitTermination(timeout) is not False
        if has_terminated:
            self.store_open()
        return has_terminated

    def stop(self) -> None:
        """Stop the query."""
        self.query.stop()


@dataclass(frozen=True)
class StreamRun:
    """A stream's dedicated ``checkpoint`` folder and its trigger ``interval``.

    Without an interval the stream processes all available data and then stops, which suits
    scheduled jobs. Either way, a run with the same checkpoint resumes where the last one ended.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def of(
        cls, target: Table | VersionedTable, interval: str | None = None
    ) -> "StreamRun":
        """Create a run for the stream that writes ``target``, checkpointed in its warehouse."""
        return cls(f"{target.warehouse.root}/checkpoints/{target.spec.name}", interval)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this run's trigger and checkpoint."""
        if self.interval:
            writer = writer.trigger(processingTime=self.interval)
        else:
            writer = writer.trigger(availableNow=True)
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        with session_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def append_to(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each row exactly once. This stream must be the table's only writer."""
        writer = (
            table.conform(df).writeStream.format("parquet").option("path", table.path)
        )
        return self.start(df.sparkSession, writer.partitionBy(*table.spec.partition_by))

    def for_each_delivery(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler`` with a globally unique delivery ID.

        After a failure, the last micro-batch is replayed with the same ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}:{batch_id}")

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self.start(df.sparkSession, writer)

    def keep_groups(
        self,
        closed_df: DataFrame,
        table: Table,
        parse_state: Callable[[DataFrame], DataFrame],
    ) -> AggregationStream:
        """Write an aggregation to a table partitioned by ``batch``, with one row per group.

        Each micro-batch writes the groups it finalized. When the run ends, open groups are
        converted with ``parse_state`` and written under the next batch ID, so the next run
        overwrites them. The watermark is not advanced, so they can still receive events.
        """
        spark = closed_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.recover()
            if table.has_partition(batch_id):
                table.replace_partition(batch_id, batch_df)
            else:
                table.replace_partitions(batch_df.withColumn("batch", lit(batch_id)))

        def write_open_groups() -> None:
            if (state := self.open_groups(spark)) is not None:
                write_batch(parse_state(state), self._next_batch(spark))

        return AggregationStream(
            self.start(spark, closed_df.writeStream.foreachBatch(write_batch)),
            write_open_groups,
        )

    def open_groups(self, spark: SparkSession) -> DataFrame | None:
        """Return the state store's ``key`` and ``value`` rows, or None before the first commit."""
        if not self._next_batch(spark):
            return None
        # Reading state requires the streaming query manager, which this access initializes.
        _ = spark.streams
        return spark.read.format("statestore").load(self.checkpoint)

    def _next_batch(self, spark: SparkSession) -> int:
        names = folders.list_folder(spark, f"{self.checkpoint}/commits")
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)


def await_all(queries: Sequence[StreamingQuery | AggregationStream]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
