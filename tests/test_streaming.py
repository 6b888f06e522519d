"""Streams across deliveries, restarts and failures. All messages are made up for the tests."""

import json
import subprocess
import sys
from datetime import datetime

import pytest

from tallyhouse.jobs import late_arrivals
from tallyhouse.sources.raw import RAW_SCHEMAS, stream_raw
from tallyhouse.streaming import hit_counts, sessions
from tallyhouse.streaming.hit_counts import BY_HOST
from tallyhouse.streaming.run import StreamRun, await_all
from tests.support import assert_rows, march_datetime, list_parquet_files, day


def hit(time_of_day: str, day_of_march: int = 1, **fields) -> str:
    timestamp = f"{march_datetime(day_of_march, time_of_day).isoformat(timespec='milliseconds')}Z"
    return json.dumps({"event_time": timestamp, "host": "h", "ip": "0.0.0.5", **fields})


def make_failing_handler(handler):
    """Wrap a handler so it raises after processing a micro-batch, before the batch is committed."""

    def failing_handler(batch_df, delivery_id):
        handler(batch_df, delivery_id)
        raise OSError("made up for the test")

    return failing_handler


@pytest.fixture
def deliver(spark, raw, tmp_path):
    """Provide a function that appends payloads to the source and returns its streaming DataFrame."""

    def append_payloads(*payloads):
        messages_df = raw(
            "traffic_messages",
            "received_at payload",
            [(march_datetime(1), payload) for payload in payloads],
        )
        messages_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/traffic_messages.parquet"
        )
        return stream_raw(spark, str(tmp_path), "traffic_messages")

    return append_payloads


@pytest.fixture
def ip_ranges(frame):
    return frame(
        RAW_SCHEMAS["ip_ranges"],
        [(0, 9, "AA", "Wide", "Town"), (5, 5, "BB", "É", None)],
    )


def test_window_closes_fifteen_seconds_after_window_end(deliver, warehouse):
    target = warehouse.table(hit_counts.HITS_BY_HOST)
    run = StreamRun.of(target)

    def ingest_and_get_windows(*payloads):
        stream = BY_HOST.keep_windows(deliver(*payloads), target, run)
        stream.awaitTermination()
        progress = stream.query.lastProgress
        assert "rocksdbGetCount" in progress.stateOperators[0].customMetrics
        rows = target.read().orderBy("event_hour", "host").collect()
        return [
            [r[:3] for r in rows if (r.batch > progress.batchId) == is_open]
            for is_open in (0, 1)
        ]

    first_start = march_datetime(1, "00:00")
    second_start = march_datetime(1, "00:05")
    initial_windows = ingest_and_get_windows(
        hit("00:01"), hit("00:01", host=None), hit("00:05:14.999")
    )
    assert initial_windows == [
        [],
        [(first_start, None, 0), (first_start, "h", 1), (second_start, "h", 1)],
    ]
    closed_windows = [(first_start, None, 0), (first_start, "h", 2)]
    assert ingest_and_get_windows(hit("00:02"), hit("00:05:15")) == [
        closed_windows,
        [(second_start, "h", 2)],
    ]
    assert ingest_and_get_windows(hit("00:03"), hit("00:05")) == [
        closed_windows,
        [(second_start, "h", 3)],
    ]


def test_backlog_preserves_pre_epoch_timestamps(deliver, warehouse):
    timestamps = [datetime(1, 1, 1), datetime(1969, 12, 31, 23, 55)]
    stream_df = deliver(
        *(hit("00:00", event_time=f"{ts.isoformat()}.000Z") for ts in timestamps)
    )
    windows_table = warehouse.table(hit_counts.HITS_BY_HOST)
    sessions_table = warehouse.table(sessions.SESSIONS)
    await_all(
        [
            BY_HOST.keep_windows(stream_df, windows_table, StreamRun.of(windows_table)),
            sessions.write_sessions(
                stream_df, sessions_table, StreamRun.of(sessions_table)
            ),
        ]
    )
    windows_df = windows_table.read()
    sessions_df = sessions_table.read()
    expected = [(ts.isoformat(" "),) for ts in timestamps]
    assert_rows(windows_df.selectExpr("string(event_hour)"), expected)
    assert_rows(sessions_df.selectExpr("string(session_start)"), expected)


def test_open_window_state_is_readable_from_another_application(
    deliver, warehouse, pytestconfig
):
    target = warehouse.table(hit_counts.HITS_BY_HOST)
    run = StreamRun.of(target)
    BY_HOST.keep_windows(deliver(hit("00:01")), target, run).awaitTermination()
    script = (
        "from tallyhouse.session import build_session;"
        "from tallyhouse.streaming.run import StreamRun;"
        f"print({run!r}.open_groups(build_session(master='local[1]')).count())"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        text=True,
        timeout=300,
    )
    assert output.split() == ["1"]


def test_running_counts_resume_from_checkpoint_and_include_late_events(
    deliver, warehouse
):
    target = warehouse.table(hit_counts.RUNNING_HITS_BY_HOST)

    def run_and_count_input_rows(stream_df):
        query = BY_HOST.keep_current(stream_df, target, StreamRun.of(target))
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert (
        run_and_count_input_rows(deliver(hit("00:01"), hit("09:00"), hit("00:01", 2)))
        == 3
    )
    stream_df = deliver(hit("00:02"))
    assert run_and_count_input_rows(stream_df) == 1
    files = list_parquet_files(target.path)
    assert run_and_count_input_rows(stream_df) == 0
    assert list_parquet_files(target.path) == files
    assert_rows(
        target.read().select("event_hour", "num_hits"),
        [
            (march_datetime(1, "00:00"), 2),
            (march_datetime(1, "09:00"), 1),
            (march_datetime(2, "00:00"), 1),
        ],
    )


def test_open_session_is_restored_after_restart(deliver, warehouse):
    target = warehouse.table(sessions.SESSIONS)
    run = StreamRun.of(target)
    for payloads in ([hit("00:00")], [hit("00:10:01"), hit("00:05"), hit("00:10:15")]):
        sessions.write_sessions(deliver(*payloads), target, run).awaitTermination()
    first_session = (
        "0.0.0.5",
        "h",
        march_datetime(1, "00:00"),
        march_datetime(1, "00:10"),
        2,
    )
    second_session = (
        "0.0.0.5",
        "h",
        march_datetime(1, "00:10:01"),
        march_datetime(1, "00:15:15"),
        2,
    )
    assert_rows(target.read().drop("batch"), [first_session, second_session])


def test_merge_arrivals_is_idempotent(raw, warehouse):
    on_time, late = hit("10:00"), hit("11:00")
    arrivals = [
        (march_datetime(1), on_time),
        (march_datetime(2), on_time),
        (march_datetime(2), late),
        (march_datetime(2), late),
        (march_datetime(3), "broken"),
    ]
    messages_df = raw("traffic_messages", "received_at payload", arrivals)
    for day_of_march in (1, 2, 2, 1, 3):
        late_arrivals.merge_arrivals(warehouse, messages_df, day(day_of_march))
    daily_hits_df = warehouse.table(late_arrivals.DAILY_HOST_HITS).read()
    assert_rows(daily_hits_df, [("h", day(1), 2, 1, day(2))])


def test_streams_with_separate_checkpoints_have_distinct_delivery_ids(
    deliver, tmp_path
):
    stream_df, delivery_ids = deliver("a"), []
    runs = [StreamRun(str(tmp_path / name)) for name in ("one", "two")]
    await_all(
        [
            run.for_each_delivery(
                stream_df, lambda _, delivery_id: delivery_ids.append(delivery_id)
            )
            for run in runs
        ]
    )
    assert len(set(delivery_ids)) == 2
