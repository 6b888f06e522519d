"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.jobs import activity, actors, marts, players
from tallyhouse.jobs.corrections import RestatedHistory
from tallyhouse.jobs.matches import BucketedMatchTables
from tallyhouse.plans import (
    activity_sql,
    dimensions_sql,
    matches_sql,
    tables_sql,
)
from tallyhouse.plans.registry import PLANS
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.raw import read_raw
from tests.support import assert_matches_sql, list_parquet_files, day


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)


@pytest.fixture
def data_dir(sample_dir):
    return sample_dir.with_name("sf0.001")


@pytest.fixture
def run(data_dir, warehouse):
    def run_command(command):
        cli.main(
            [*command.split(), "--data", str(data_dir), "--warehouse", warehouse.root]
        )

    return run_command


def test_list_describes_every_plan(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_report_writes_result_to_output_path(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["report", "top_map", "--data", str(data_dir), "--output", output_path])
    assert_matches_sql(spark.read.parquet(output_path), matches_sql.TOP_MAP, data_dir)


def test_report_validates_period_type_for_plan(data_dir, capsys):
    def run_report(plan, period):
        cli.main(
            ["report", plan, "--data", str(data_dir), "--period", period, "--rows", "1"]
        )

    run_report("user_datelist_int", "2023-02-14")
    assert "2023-02-14" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="like 2022"):
        run_report("player_state_changes", "2023-02-14")
    with pytest.raises(SystemExit, match="doesn't depend"):
        run_report("top_map", "2022")


@pytest.mark.parametrize(
    ("command", "history", "sql"),
    [
        (
            "load-players",
            players.PLAYERS_HISTORY,
            dimensions_sql.PLAYERS_SCD_INCREMENTAL,
        ),
        ("load-actors", actors.ACTORS_HISTORY, dimensions_sql.ACTORS_SCD_INCREMENTAL),
    ],
    ids=["players", "actors"],
)
def test_dimension_loads_incrementally_after_seed(
    run, warehouse, data_dir, command, history, sql
):
    with pytest.raises(SystemExit, match="no partition 2021"):
        run(f"{command} 2022")
    run(f"{command} 2021 --seed")
    run(f"{command} 2022")
    assert_matches_sql(warehouse.table(history).read_partition(2022), sql, data_dir)


def test_catch_up_resumes_from_seeded_day(run, warehouse, data_dir, capsys):
    run("load-day 2023-03-30 --seed")
    run("catch-up 2023-03-30 2023-03-31")
    assert capsys.readouterr().out.count("for 2023-03-31") == 6
    states_df = warehouse.table(activity.GROWTH_ACCOUNTING).read_partition(day(31))
    assert_matches_sql(states_df, activity_sql.GROWTH_ACCOUNTING_STEP, data_dir)


def test_loaded_tables_serve_multiple_queries_without_reload(
    spark, run, warehouse, data_dir, tmp_path
):
    run("load matches events dashboard --buckets 5")
    files_before = list_parquet_files(warehouse.root)
    for query_name, sql in (
        ("control_totals", tables_sql.WAREHOUSE_LOAD_AND_REPORT),
        ("top_maps", matches_sql.TOP_MAP),
    ):
        spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        output_path = str(tmp_path / query_name)
        cli.main(
            [
                "answer",
                query_name,
                "--warehouse",
                warehouse.root,
                "--output",
                output_path,
            ]
        )
        assert_matches_sql(spark.read.parquet(output_path), sql, data_dir)
    assert list_parquet_files(warehouse.root) == files_before
    assert BucketedMatchTables(warehouse).medals.stored_buckets() == 5


def test_events_are_loaded_from_csv_and_compacted(spark, warehouse, data_dir, tmp_path):
    csv_dirs = {name: str(tmp_path / name) for name in ("web_events", "devices")}
    for name, csv_dir in csv_dirs.items():
        write_csv(read_raw(spark, str(data_dir), name), csv_dir)
    cli.main(
        ["load-csv", "--warehouse", warehouse.root, "--events", *csv_dirs.values()]
    )
    cli.main(["compact", "events", "--warehouse", warehouse.root])
    stats_df = marts.MART_QUERIES["event_partitions"](warehouse).drop("size_bytes")
    sql = """
        SELECT year(event_time)::INT AS event_year, count(*) AS num_rows, 1::BIGINT AS num_files
        FROM web_events LEFT JOIN devices USING (device_id) GROUP BY 1"""
    assert_matches_sql(stats_df, sql, data_dir)


def test_corrections_require_seeded_history(spark, run, warehouse, data_dir):
    with pytest.raises(SystemExit, match="--seed"):
        run("correct-players 2022 2023-07-03")
    run("correct-players 2022 2023-07-03 --seed")
    run("correct-players 2022 2023-07-10 2023-07-17")
    history = RestatedHistory(
        warehouse, read_raw(spark, str(data_dir), "player_seasons"), 2022
    )
    assert_matches_sql(history.read(), dimensions_sql.SCD_LATE_CORRECTION, data_dir)
