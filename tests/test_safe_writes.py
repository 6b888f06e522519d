"""Tests for failed or interrupted writes, upsert write amplification, and compaction."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.sources import folders, staging
from tallyhouse.sources.layout import compact, get_partition_stats
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.warehouse import Buckets, TableSpec
from tests.support import assert_rows, list_parquet_files, is_sorted

NOTES_SPEC = TableSpec(
    "notes", "k int, note string, part int", ("k",), ("part",), sort_by=("k",)
)
PEOPLE_SPEC = TableSpec(
    "people", "k int, born string, seen string", ("k",), buckets=Buckets(("k",), 3)
)
OLD = [(1, "old", 1), (2, "old", 2)]
NEW = [(1, "new", 1)]

WRITE_OPERATIONS = {
    "table": lambda table, df: table.replace(df),
    "partition": lambda table, df: table.replace_partition(1, df),
    "partitions": lambda table, df: table.replace_partitions(df),
}


@pytest.fixture
def notes(frame, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.replace_partitions(frame(NOTES_SPEC.columns, OLD))
    return table


@pytest.fixture
def dies_mid_swap(monkeypatch):
    """Return a helper that runs an action with a failure injected into the directory swap.

    Moving the staged directory into place fails after the old one has been moved out.
    """

    def fail_staging_move(spark, source, target, original_move=folders.move):
        if "/_staging/" in source:
            raise OSError("made up for the test")
        original_move(spark, source, target)

    def run_with_failure(action):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(folders, "move", fail_staging_move)
            action()

    return run_with_failure


@pytest.mark.parametrize("write", WRITE_OPERATIONS)
def test_failed_overwrite_preserves_existing_rows(frame, notes, write):
    with pytest.raises(Exception, match="on purpose"):
        WRITE_OPERATIONS[write](
            notes, notes.read().withColumn("note", raise_error("on purpose"))
        )
    assert_rows(notes.read(), OLD)
    assert_rows(notes.read_partition(1), OLD[:1])


@pytest.mark.parametrize("write", WRITE_OPERATIONS)
def test_interrupted_swap_stays_readable_and_is_recovered(
    frame, notes, dies_mid_swap, write
):
    dies_mid_swap(
        partial(WRITE_OPERATIONS[write], notes, frame(NOTES_SPEC.columns, NEW))
    )
    expected = NEW if write == "table" else [*NEW, OLD[1]]
    assert_rows(notes.read(), expected)
    notes.replace_partition(3, frame(NOTES_SPEC.columns, []))
    assert_rows(notes.read(), expected)
    assert_rows(notes.read_partition(1), NEW)


def test_has_partition_requires_commit_marker(frame, notes):
    frame("k int", [(3,)]).write.parquet(f"{notes.path}/part=3")
    assert notes.has_partition(2)
    assert not notes.has_partition(3)


def test_replaced_files_are_retained_only_from_previous_runs(frame, notes, monkeypatch):
    previous_files = {path.name for path in list_parquet_files(f"{notes.path}/part=1")}
    monkeypatch.setattr(staging, "_THIS_RUN", "a later run")
    for _ in range(2):
        notes.replace_partition(1, frame(NOTES_SPEC.columns, NEW))
    assert {
        path.name for path in list_parquet_files(f"{notes.warehouse.root}/_replaced")
    } == previous_files
    assert not list_parquet_files(f"{notes.warehouse.root}/_staging")


def test_release_deletes_scratch_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    paths = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    assert all(path.exists() for path in paths)
    release(materialized_df)
    assert not any(path.exists() for path in paths)


def test_compacting_unwritten_table_is_noop(warehouse):
    assert compact(warehouse.table(NOTES_SPEC)) == []
    assert get_partition_stats(warehouse.table(NOTES_SPEC)).isEmpty()


def test_compaction_recovers_from_failure_and_is_idempotent(
    spark, warehouse, dies_mid_swap
):
    table = warehouse.table(NOTES_SPEC)
    target_bytes = 20_000
    df = spark.range(0, 4_000, 1, 10).selectExpr(
        "hash(id) % 50 AS k",
        "md5(string(id)) AS note",
        "int(nullif(id % 2, 0)) AS part",
    )
    df.write.partitionBy("part").parquet(table.path)
    total_bytes = sum(path.stat().st_size for path in list_parquet_files(table.path))
    dies_mid_swap(partial(compact, table, target_bytes))
    assert_rows(table.read(), df)

    assert len(compact(table, target_bytes)) == 1
    files = list_parquet_files(table.path)
    assert 2 < len(files) <= total_bytes / target_bytes + 2
    assert all(
        is_sorted(path, "k") and path.stat().st_size <= 2 * target_bytes
        for path in files
    )
    assert_rows(table.read(), df)
    assert compact(table, target_bytes) == []
    assert list_parquet_files(table.path) == files
