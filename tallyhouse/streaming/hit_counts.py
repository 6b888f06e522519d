"""Hit counts from the traffic feed over tumbling event-time windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Table, TableSpec
from tallyhouse.streaming.event_time import stream_time_to_utc, parse_hit_stream
from tallyhouse.streaming.run import AggregationStream, StreamRun

HITS_BY_HOST = TableSpec(
    "processed_events_aggregated",
    "event_hour timestamp_ntz, host string, num_hits bigint, batch bigint",
    key=("event_hour", "host"),
    partition_by=("batch",),
)
HITS_BY_REFERRER = TableSpec(
    "processed_events_aggregated_source",
    "event_hour timestamp_ntz, host string, referrer string, num_hits bigint, batch bigint",
    key=("event_hour", "host", "referrer"),
    partition_by=("batch",),
)
RUNNING_HITS_BY_HOST = TableSpec(
    "processed_events_running",
    "event_hour timestamp_ntz, host string, num_hits bigint, event_date date",
    key=HITS_BY_HOST.key,
    partition_by=("event_date",),
)


@dataclass(frozen=True)
class HitCounts:
    """Aggregation of ``num_hits`` by ``keys`` and ``window``; ``event_hour`` is the window start.

    Only messages with a host count as hits. Partial aggregation before the shuffle prevents
    high-traffic hosts from causing skew.
    """

    keys: tuple[str, ...]
    window: str = "5 minutes"
    lateness: str = "15 seconds"

    def closed_windows(self, messages: DataFrame) -> DataFrame:
        """Return a stream that emits each window once, when the watermark passes its end.

        The watermark delay is ``lateness``. Later messages are dropped, so emitted rows are final.
        """
        return self._count(parse_hit_stream(messages, self.lateness))

    def keep_windows(
        self, messages: DataFrame, target: Table, run: StreamRun
    ) -> AggregationStream:
        """Write the finalized ``closed_windows``, plus the open windows when the run ends."""
        return run.keep_groups(
            self.closed_windows(messages),
            target,
            lambda state: self._rows(state.select("key.*", "value.count")),
        )

    def keep_current(
        self, messages: DataFrame, target: Table, run: StreamRun
    ) -> StreamingQuery:
        """Upsert a window's count whenever a message for it arrives, however late.

        There is no watermark, so the checkpoint retains state for every row of the table.
        """
        counts = self._count(parse_hit_stream(messages, lateness=None))
        dated_counts = counts.withColumn("event_date", to_date("event_hour"))
        return run.for_each_delivery(
            dated_counts, lambda df, _: target.upsert(df), "update"
        )

    def _count(self, hits: DataFrame) -> DataFrame:
        windows = hits.groupBy(F.window("stream_time", self.window), *self.keys)
        return self._rows(windows.agg(count("host").alias("count")))

    def _rows(self, windows: DataFrame) -> DataFrame:
        start = stream_time_to_utc("window.start").alias("event_hour")
        return windows.select(start, *self.keys, col("count").alias("num_hits"))


BY_HOST = HitCounts(("host",))
BY_REFERRER = HitCounts(("host", "referrer"))
