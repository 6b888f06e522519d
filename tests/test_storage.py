"""Tests for warehouse tables, CSV files, file layouts and scratch space."""

import os
import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, udf, when

from tallyhouse.jobs import event_files, matches, rollups
from tallyhouse.jobs.matches import BucketedMatchTables
from tallyhouse.plans.tables import events_partition_stats
from tallyhouse.session import session_settings
from tallyhouse.sources import layout
from tallyhouse.sources.csv_files import read_csv_inferred, read_csv_text, write_csv
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import TableSpec, Warehouse
from tests.support import (
    assert_rows,
    march_datetime,
    list_parquet_files,
    day,
    is_sorted,
    get_physical_plan,
)

NOTES_SPEC = TableSpec(
    "notes", "k int, part int, note string", key=("k", "part"), partition_by=("part",)
)
HITS = "user_id device_id url referrer host event_time"
DEVICES = "device_id browser_type os_type device_type"


@pytest.fixture
def export(tmp_path):
    """Provide a helper that writes a DataFrame as CSV and returns the output directory."""

    def export_csv(name, df):
        write_csv(df, str(tmp_path / name))
        return str(tmp_path / name)

    return export_csv


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(frame, warehouse):
    table = warehouse.table(NOTES_SPEC)
    existing_rows = [(1, 1, "old"), (None, 1, "old"), (2, 1, "kept"), (1, 2, "far")]
    table.upsert(frame(NOTES_SPEC.columns, existing_rows))
    unaffected_files = list_parquet_files(f"{table.path}/part=2")
    table.upsert(
        frame("note string, part int, k int", [("new", 1, 1), ("new", 1, None)])
    )
    assert_rows(
        table.read(), [(1, 1, "new"), (None, 1, "new"), (2, 1, "kept"), (1, 2, "far")]
    )
    assert list_parquet_files(f"{table.path}/part=2") == unaffected_files


def test_upsert_preserves_rows_in_null_partition(frame, warehouse):
    table = warehouse.table(NOTES_SPEC)
    for key in (1, 2):
        table.upsert(frame(NOTES_SPEC.columns, [(key, None, "note")]))
    assert_rows(table.read(), [(1, None, "note"), (2, None, "note")])


def test_replace_partition_accepts_empty_dataframe(frame, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.replace(frame(NOTES_SPEC.columns, [(1, 1, "a"), (1, 2, "b")]))
    table.replace_partition(1, frame(NOTES_SPEC.columns, []))
    assert table.has_partition(1)
    assert_rows(table.read(), [(1, 2, "b")])


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, frame, warehouse
):
    table = warehouse.table(NOTES_SPEC)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for part in (1, 2):
            table.replace(frame(NOTES_SPEC.columns, [(1, part, "a")]))
    assert_rows(
        spark.sql(f"SELECT k, part, note FROM {table.register()}"), [(1, 2, "a")]
    )


def test_replace_partition_rejects_path_traversal(frame, warehouse):
    with pytest.raises(ValueError, match="partition name"):
        warehouse.table(NOTES_SPEC).replace_partition(
            "1/../../other", frame(NOTES_SPEC.columns, [])
        )


def test_register_supports_relative_warehouse_path(spark, frame, tmp_path):
    table = Warehouse(spark, os.path.relpath(tmp_path)).table(NOTES_SPEC)
    table.replace(frame(NOTES_SPEC.columns, [(1, 1, "a")]))
    assert_rows(spark.table(table.register()), table.read())


def test_failed_partition_overwrite_preserves_existing_rows(frame, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.replace(frame(NOTES_SPEC.columns, [(1, 1, "a")]))
    with pytest.raises(Exception, match="on purpose"):
        table.replace_partitions(
            table.read().withColumn("note", raise_error("on purpose"))
        )
    assert_rows(table.read(), [(1, 1, "a")])


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, export):
    rng = random.Random(2)
    # Synthetic test strings, deliberately garbled with special characters.
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\0",
        "a",
        "é",
        "😀",
        "NULL",
    ]
    texts = [None, *("".join(rng.choices(tokens, k=n % 5)) for n in range(2000))]
    rows = [(rng.choice(texts), rng.choice(texts)) for _ in texts] + [
        (None, None),
        ("", ""),
    ]
    assert_rows(
        read_csv_text(spark, export("texts", frame("a string, b string", rows))), rows
    )


def test_csv_is_splittable_when_multiline_is_disabled(spark, export):
    source_df = spark.range(0, 5_000, 1, 1).selectExpr("string(id) AS n")
    csv_dir = export("numbers", source_df)
    settings = {
        "spark.tallyhouse.csvMultiLine": "false",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with session_settings(spark, settings):
        result_df = read_csv_text(spark, csv_dir)
        assert result_df.select(spark_partition_id()).distinct().count() > 1
        assert_rows(result_df, source_df)


def test_schema_inference_preserves_text_columns_and_ntz_timestamps(
    spark, frame, export
):
    rows = [
        ("007", 2**40, True, datetime(2023, 3, 12, 2, 30, 0, 123456)),
        ("8", None, None, None),
    ]
    source_df = frame("tag string, n bigint, flag boolean, time timestamp_ntz", rows)
    result_df = read_csv_inferred(
        spark, export("typed", source_df), text_columns=["tag"]
    )
    assert result_df.dtypes == source_df.dtypes
    assert_rows(result_df, rows)


def test_events_are_partitioned_by_year_in_sorted_files(raw, warehouse, export):
    times = [march_datetime(2), march_datetime(1), datetime(2022, 12, 31), None]
    rows = [
        (1, device, "", None, host, time)
        for time in times
        for device, host in enumerate("ba")
    ]
    hits_df = raw("web_events", HITS, rows)
    devices_df = raw("devices", DEVICES, [(0, "x", "", None), (0, "y", "", None)])
    csv_dirs = export("hits", hits_df), export("devices", devices_df)
    for _ in range(2):
        event_files.load_events(warehouse, *csv_dirs)

    table = warehouse.table(event_files.EVENTS)
    assert_rows(
        table.read().select("host", "browser_family", "event_time", "event_year"),
        [
            (h, b, t, t and t.year)
            for t in times
            for h, b in [("b", "x"), ("b", "y"), ("a", None)]
        ],
    )
    assert all(
        is_sorted(path, "event_date", "host") for path in list_parquet_files(table.path)
    )


def test_hit_files_are_parsed_once(
    spark, raw, warehouse, export, as_if_large, monkeypatch
):
    parsed_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        parsed_count.add(1)
        return True

    def read_and_count(spark, path):
        df = read_csv_text(spark, path)
        return (
            df.filter(count_row.asNondeterministic()()) if "url" in df.columns else df
        )

    monkeypatch.setattr(event_files, "read_csv_text", read_and_count)
    hits_df = raw(
        "web_events",
        HITS,
        [(user, user % 2, "/", None, "a", march_datetime(1)) for user in range(20)],
    )
    devices_df = raw("devices", DEVICES, [(0, "x", "y", "z")])
    event_files.load_events(
        warehouse, export("hits", hits_df), export("devices", devices_df)
    )
    assert parsed_count.value == 20


@pytest.mark.parametrize("copies", [0, 6])
def test_load_without_broadcast_preserves_edge_case_hits(
    raw, warehouse, export, as_if_large, copies
):
    # Synthetic text containing every character that requires CSV escaping.
    texts = [None, "", "NULL", ' é,"\\\n ']
    rows = [
        (None, d, s, s, s, t)
        for d in (0, 1, None)
        for s in texts
        for t in (march_datetime(1), None)
    ]
    hits_df = raw("web_events", HITS, rows * copies)
    devices_df = raw(
        "devices", DEVICES, [(0, "x", "", None)] * 2 + [(None, "y", "y", "y")]
    )
    event_files.load_events(
        warehouse, export("hits", hits_df), export("devices", devices_df)
    )
    assert_rows(
        warehouse.table(event_files.EVENTS).read(),
        event_files.events(hits_df, devices_df),
    )


def test_failed_load_unpersists_parsed_hits(spark, raw, warehouse, export, as_if_large):
    # The timestamp is deliberately invalid.
    hits_df = raw("web_events", "device_id", [(0,)]).withColumn(
        "event_time", lit("never")
    )
    csv_dirs = export("hits", hits_df), export(
        "devices", raw("devices", "device_id", [(0,)])
    )
    spark.catalog.clearCache()
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        event_files.load_events(warehouse, *csv_dirs)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_partition_stats_match_files_on_disk(spark, awkward_dir):
    stats_df = events_partition_stats(spark, str(awkward_dir))
    files_by_year = defaultdict(list)
    for uri in stats_df.inputFiles():
        path = Path(urlparse(uri).path)
        year = path.parent.name.removeprefix("event_year=")
        files_by_year[int(year) if year.isdigit() else None].append(path)
    expected = []
    for year, paths in files_by_year.items():
        num_rows = sum(pq.read_metadata(path).num_rows for path in paths)
        expected.append(
            (year, num_rows, len(paths), sum(path.stat().st_size for path in paths))
        )
    assert set(files_by_year) == {2022, 2023, None}
    assert_rows(stats_df, expected)


def test_invalid_records_are_quarantined_with_reason(frame, raw, warehouse, export):
    hits_df = frame(
        ", ".join(f"{name} string" for name in HITS.split()),
        [
            ("1", "1", "", None, "h", "2023-03-01 12:00:00"),
            (None, "1", "/", None, "h", "2023-03-01 12:00:00"),
            ("one", "1", None, None, "h", "2023-03-01 12:00:00"),
        ],
    )
    devices_df = raw("devices", DEVICES, [(1, "straße", "os", ""), (1, "x", None, "d")])
    enriched_df = event_files.validate_and_enrich_hits(
        warehouse, export("h", hits_df), export("d", devices_df)
    )
    expected = [(1, 1, "STRASSE", "os", "", "unknown", "h", "", march_datetime(1))]
    assert_rows(event_files.preview(enriched_df), expected)
    assert_rows(
        warehouse.table(event_files.QUARANTINE).read().drop("record"),
        [
            ("hit", "user_id is not a valid bigint; url is missing"),
            ("device", "os_type is missing"),
        ],
    )


def test_rollups_reuse_staged_aggregate(raw, warehouse, export):
    rows = [(1, 5, "02"), (1, 5, "01"), (1, 5, "01"), (1, None, None), (2, 5, "01")]
    hits_df = raw("web_events", "user_id device_id host", [*rows, (None, 5, "01")])
    rollups.stage_aggregate(warehouse, export("hits", hits_df), "run")
    staged_df = warehouse.table(rollups.STAGED_AGGREGATE).read_partition("run")
    assert_rows(
        staged_df.drop("ds"),
        [(1, 5, 3, ["01", "02"]), (1, None, 1, []), (2, 5, 1, ["01"])],
    )
    assert_rows(rollups.aggregate_by_user(staged_df), [(1, 4, 3, [5]), (2, 1, 1, [5])])
    devices_df = raw("devices", "device_id", [(5,), (5,), (6,)])
    assert_rows(
        rollups.aggregate_by_device(staged_df, devices_df), [(5, None, [1, 2], 2)]
    )


@pytest.mark.parametrize("buckets", [3, 8])
def test_bucketed_join_avoids_shuffle_when_read_from_another_database(
    spark, raw, warehouse, export, buckets
):
    matches_df = raw(
        "matches", "match_id completion_date", [("01", march_datetime(1)), ("1", None)]
    )
    details_df = raw(
        "match_details", "match_id player_gamertag", [("01", "007")] * 2 + [("1", "7")]
    )
    BucketedMatchTables(warehouse, buckets).load_files(
        export("m", matches_df), export("d", details_df)
    )

    other_warehouse = Warehouse(
        spark, warehouse.root, database=f"{warehouse.database}_again"
    )
    results_df = BucketedMatchTables(other_warehouse).results()
    assert "Exchange" not in get_physical_plan(results_df)
    assert_rows(
        results_df.select("match_id", "player_gamertag", "ds"),
        [("01", "007", "2023-03-01"), ("1", "7", None)],
    )


def test_reader_with_mismatched_bucket_count_returns_all_rows(spark, raw, warehouse):
    matches_df = raw("matches", "match_id", [(str(number),) for number in range(40)])
    details_df = raw(
        "match_details", "match_id", [(str(number),) for number in range(40)]
    )
    BucketedMatchTables(warehouse, buckets=8).load(matches_df, details_df)
    other_warehouse = Warehouse(
        spark, warehouse.root, database=f"{warehouse.database}_again"
    )
    results_df = BucketedMatchTables(other_warehouse, buckets=3).results()
    assert_rows(results_df.select("match_id"), matches_df)


def test_star_join_avoids_shuffle_at_any_bucket_count(spark, sample_dir, warehouse):
    table_names = ("matches", "match_details", "medals_matches_players")
    results = []
    for buckets in (3, 16):
        BucketedMatchTables(warehouse, buckets).load(
            *(read_raw(spark, str(sample_dir), n) for n in table_names)
        )
        joined_df = BucketedMatchTables(warehouse).results_with_medals()
        assert "Exchange" not in get_physical_plan(joined_df)
        assert f"{buckets} out of {buckets}" in get_physical_plan(joined_df)
        results.append(joined_df.collect())
    assert_rows(joined_df, results[0])
    unbucketed_df = (
        BucketedMatchTables(warehouse)
        .details.read(bucketed=False)
        .groupBy("match_id")
        .count()
    )
    assert "Exchange" in get_physical_plan(unbucketed_df)


@pytest.mark.parametrize("buckets", [2, 7])
def test_daily_results_prune_other_partitions(raw, warehouse, buckets):
    tables = BucketedMatchTables(warehouse, buckets)
    tables.load_by_day(
        raw(
            "matches",
            "match_id completion_date",
            [("a", march_datetime(1)), ("b", march_datetime(2))],
        ),
        raw("match_details", "match_id player_gamertag", [("a", "x"), ("b", "x")]),
    )
    for path in list_parquet_files(
        f"{tables.matches_by_day.path}/completion_day={day(2)}"
    ):
        # Deliberately corrupt the file so the read fails unless its partition is pruned.
        path.write_text("not Parquet")
    results_df = tables.results_on(day(1))
    assert "Exchange" not in get_physical_plan(results_df)
    assert_rows(results_df.select("match_id"), [("a",)])


def test_total_order_write_splits_hot_key_across_files_and_preserves_positions(
    spark, tmp_path
):
    sort_key = when(col("id") >= 100, "hot").when(col("id") >= 10, "a").alias("k")
    output_dir = str(tmp_path / "export")
    layout.write_in_total_order(
        spark.range(1000).select("id", sort_key), output_dir, ["k"]
    )
    keys_per_file = [
        pq.read_table(path)["k"].to_pylist()
        for path in sorted(list_parquet_files(output_dir))
    ]
    assert sum(keys_per_file, []) == [None] * 10 + ["a"] * 90 + ["hot"] * 900
    assert max(map(len, keys_per_file)) < 500
    positions_df = layout.get_group_positions(spark, output_dir, ["k"])
    assert_rows(positions_df, [(None, 1, 10), ("a", 11, 100), ("hot", 101, 1000)])


def test_event_layout_stats_match_files_on_disk(spark, data_dir, warehouse):
    hits_df, devices_df = (
        read_raw(spark, str(data_dir), name) for name in ("web_events", "devices")
    )
    num_rows = hits_df.join(devices_df, "device_id", "left").count()
    stats_df = event_files.compare_event_layouts(warehouse, hits_df, devices_df)
    files_by_layout = {
        name: list_parquet_files(f"{warehouse.root}/events_{name}")
        for name in ("sorted", "unsorted")
    }
    assert_rows(
        stats_df,
        [
            (name, num_rows, len(paths), sum(path.stat().st_size for path in paths))
            for name, paths in files_by_layout.items()
        ],
    )
    assert all(
        is_sorted(path, "event_date", "host") for path in files_by_layout["sorted"]
    )
    assert not all(
        is_sorted(path, "event_date", "host") for path in files_by_layout["unsorted"]
    )


def test_match_layouts_distribute_rows_across_files_identically(
    spark, data_dir, warehouse
):
    table_names = ("matches", "match_details", "medals_matches_players")
    matches_df, details_df, medals_df = (
        read_raw(spark, str(data_dir), name) for name in table_names
    )
    layout_stats = matches.compare_match_layouts(
        warehouse, matches_df, details_df, medals_df
    ).collect()

    row_distributions = set()
    for row in layout_stats:
        paths = list_parquet_files(
            f"{warehouse.root}/match_results_{row.layout.replace(',', '_')}"
        )
        row_distributions.add(
            frozenset(
                frozenset(map(str, pq.read_table(path).to_pylist())) for path in paths
            )
        )
        assert row.size_bytes == sum(path.stat().st_size for path in paths)
        assert row.is_smallest == (
            row.size_bytes == min(other.size_bytes for other in layout_stats)
        )
        if row.layout != "unsorted":
            assert all(is_sorted(path, *row.layout.split(",")) for path in paths)
    assert len(layout_stats) == 5
    assert len(row_distributions) == 1
    num_rows = details_df.distinct().join(matches_df, "match_id").count()
    assert {row.num_rows for row in layout_stats} == {num_rows}
