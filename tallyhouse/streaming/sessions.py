"""Sessionization of the traffic feed by visitor."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, session_window

from tallyhouse.session import session_settings
from tallyhouse.sources.warehouse import Table, TableSpec
from tallyhouse.streaming.event_time import stream_time_to_utc, parse_hit_stream
from tallyhouse.streaming.run import AggregationStream, StreamRun

VISITOR_KEYS = ("ip", "host")
SESSION_GAP = timedelta(minutes=5)

SESSIONS = TableSpec(
    "sessions",
    """ip string, host string, session_start timestamp_ntz, session_end timestamp_ntz,
    num_events bigint, batch bigint""",
    key=(*VISITOR_KEYS, "session_start"),
    partition_by=("batch",),
)

# Merge sessions within each partition before the shuffle to avoid skew. Otherwise every message
# from a high-traffic proxy IP would be sent to a single task.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def write_sessions(
    messages: DataFrame,
    target: Table,
    run: StreamRun,
    gap: timedelta = SESSION_GAP,
    lateness: str = "15 seconds",
) -> AggregationStream:
    """Write each finalized session once event time has passed its end by ``lateness``.

    Open sessions are also written when the run ends, and are overwritten by the next run.
    """
    sessions = (
        parse_hit_stream(messages, lateness)
        .groupBy(
            *VISITOR_KEYS,
            session_window("stream_time", f"{gap.total_seconds()} seconds"),
        )
        .count()
    )
    with session_settings(messages.sparkSession, _MERGE_BEFORE_SHUFFLE):
        return run.keep_groups(_rows(sessions), target, _open_sessions_from_state)


def _open_sessions_from_state(state: DataFrame) -> DataFrame:
    return _rows(state.select("value.*"))


def _rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        *VISITOR_KEYS,
        stream_time_to_utc("session_window.start").alias("session_start"),
        stream_time_to_utc("session_window.end").alias("session_end"),
        col("count").alias("num_events"),
    )
