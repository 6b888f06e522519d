"""The command line: run a report, load a table, or follow the traffic feed."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import (
    actors,
    daily,
    event_files,
    game_facts,
    graph,
    late_arrivals,
    marts,
    monthly,
    players,
    profiles,
)
from tallyhouse.jobs.corrections import RestatedHistory
from tallyhouse.jobs.matches import DEFAULT_BUCKETS, BucketedMatchTables
from tallyhouse.operators.audits import ConstraintViolation
from tallyhouse.plans.registry import PLANS, Plan
from tallyhouse.session import build_session
from tallyhouse.sources import layout
from tallyhouse.sources.database import Database, DeliveryTable
from tallyhouse.sources.raw import read_raw, stream_raw
from tallyhouse.sources.topics import KafkaTopic
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import (
    MissingPartitionError,
    Table,
    TableSpec,
    Warehouse,
)
from tallyhouse.streaming import events, sessions, user_activity
from tallyhouse.streaming.hit_counts import (
    BY_HOST,
    BY_REFERRER,
    HITS_BY_HOST,
    HITS_BY_REFERRER,
)
from tallyhouse.streaming.run import StreamRun, await_all

Command = Callable[[SparkSession, Namespace], None]

COMPACTABLE = {
    spec.name: spec
    for spec in (
        event_files.EVENTS,
        game_facts.GAME_FACTS,
        late_arrivals.DAILY_HOST_HITS,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, by default those of the process, name."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(build_session(master=options.master), options)
    except MissingPartitionError as error:
        raise SystemExit(
            f"{error}: load that period first, or start over with --seed"
        ) from error
    except (AnalysisException, ConstraintViolation) as error:
        raise SystemExit(str(error)) from error


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a plan, and show its first rows or write all of them."""
    plan = PLANS[options.plan]
    period = [_period(plan, options.period)] if options.period else []
    _output_result(plan(spark, options.data, *period), options)


def answer(spark: SparkSession, options: Namespace) -> None:
    """Report from the stored match, event and dashboard tables alone."""
    _output_result(
        marts.MART_QUERIES[options.question](_get_warehouse(spark, options)), options
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Replace the bucketed match tables, the events table or the device dashboard."""
    source = partial(read_raw, spark, options.data)
    marts.load_marts(
        _get_warehouse(spark, options), source, options.subjects, options.buckets
    )


def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Replace the match tables or the events table from CSV files."""
    warehouse = _get_warehouse(spark, options)
    if options.matches:
        BucketedMatchTables(warehouse, options.buckets).load_files(*options.matches)
    else:
        event_files.load_events(warehouse, *options.events)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a partitioned table."""
    table = _get_warehouse(spark, options).table(COMPACTABLE[options.table])
    for period in layout.compact(table, options.target_mib * 2**20):
        print(f"compacted {options.table} for {period}")


def load_game_facts(spark: SparkSession, options: Namespace) -> None:
    """Replace the fact table of players in games, and its quarantine."""
    sources = (
        read_raw(spark, options.data, table) for table in ("game_details", "games")
    )
    game_facts.load_game_facts(_get_warehouse(spark, options), *sources)


def load_profiles(spark: SparkSession, options: Namespace) -> None:
    """Merge one day's visitors into their profiles."""
    store = profiles.seed_profiles if options.seed else profiles.merge_profiles
    store(
        _get_warehouse(spark, options),
        read_raw(spark, options.data, "web_events"),
        options.day,
    )


def correct_players(spark: SparkSession, options: Namespace) -> None:
    """Restate the players' history with the corrections received on some days."""
    source = partial(read_raw, spark, options.data)
    history = RestatedHistory(
        _get_warehouse(spark, options), source("player_seasons"), options.season
    )
    if options.seed:
        history.seed()
    for day in options.days:
        history.apply(source("player_season_corrections"), day)


def load_players(spark: SparkSession, options: Namespace) -> None:
    """Load one season of the players table and of its type-2 history."""
    seasons = read_raw(spark, options.data, "player_seasons")
    warehouse = _get_warehouse(spark, options)
    season = options.season
    if options.seed:
        players.seed_players(warehouse, seasons, season)
        players.seed_history(warehouse, players.states(seasons, season), season)
    else:
        players.advance_players(warehouse, seasons, season)
        snapshot = warehouse.table(players.PLAYERS).read_partition(season)
        players.advance_history(warehouse, snapshot, season)


def load_actors(spark: SparkSession, options: Namespace) -> None:
    """Load one year of the actors table and of its type-2 history."""
    films = read_raw(spark, options.data, "actor_films")
    warehouse = _get_warehouse(spark, options)
    year = options.year
    if options.seed:
        actors.seed_actors(warehouse, films, year)
        actors.seed_history(warehouse, actors.states(films, year), year)
    else:
        actors.advance_actors(warehouse, films, year)
        actors.advance_history(
            warehouse, warehouse.table(actors.ACTORS).read_partition(year), year
        )


def load_day(spark: SparkSession, options: Namespace) -> None:
    """Load one day of every table that is built from web hits."""
    hits, devices = (
        read_raw(spark, options.data, table) for table in ("web_events", "devices")
    )
    warehouse = _get_warehouse(spark, options)
    day = options.day
    if options.seed:
        daily.seed_all(warehouse, hits, devices, day)
    else:
        first_day = day - timedelta(days=options.restate)
        daily.reload_date_range(
            warehouse, hits, daily.build_all_steps(devices), first_day, day
        )


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load whatever the tables of load-day lack in a range of days."""
    hits, devices = (
        read_raw(spark, options.data, table) for table in ("web_events", "devices")
    )
    warehouse = _get_warehouse(spark, options)
    steps = daily.build_all_steps(devices)
    for day, table in daily.catch_up_stepwise(
        warehouse, hits, steps, options.first, options.last
    ):
        print(f"loaded {table} for {day}", flush=True)


def merge_arrivals(spark: SparkSession, options: Namespace) -> None:
    """Merge the feed messages received on one day into the daily hit counts."""
    messages = read_raw(spark, options.data, "traffic_messages")
    late_arrivals.merge_arrivals(_get_warehouse(spark, options), messages, options.day)


def load_graph(spark: SparkSession, options: Namespace) -> None:
    """Check and replace the vertex and edge tables."""
    sources = (
        read_raw(spark, options.data, table)
        for table in ("teams", "games", "game_details")
    )
    graph.load_graph(_get_warehouse(spark, options), *sources)


def players_scd(spark: SparkSession, options: Namespace) -> None:
    """Replace a catalog table's rows with the history of scoring class in a players table."""
    players.rebuild_class_history(spark, options.source, options.target)


def team_vertices(spark: SparkSession, options: Namespace) -> None:
    """Replace a catalog table's rows with a vertex for each team of another."""
    graph.rebuild_team_vertices(spark, options.source, options.target)


def opening_days(spark: SparkSession, options: Namespace) -> None:
    """Replace a catalog table's rows with the hits on each month's first three days."""
    monthly.rebuild_opening_day_totals(
        spark, options.source, options.target, options.partition
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run streams that keep tables of the warehouse current."""
    warehouse = _get_warehouse(spark, options)
    messages = partial(_feed, spark, options)

    def into(
        spec: TableSpec, kind: type = Table
    ) -> tuple[Table | VersionedTable, StreamRun]:
        target = kind(warehouse, spec)
        return target, StreamRun.of(target, options.interval)

    starts = {
        "archive": lambda: events.archive_messages(
            messages(), *into(events.MESSAGE_ARCHIVE)
        ),
        "events": lambda: events.process_events(
            messages(), _read_ip_ranges(spark, options), *into(events.PROCESSED_EVENTS)
        ),
        "hosts": lambda: BY_HOST.keep_windows(messages(), *into(HITS_BY_HOST)),
        "referrers": lambda: BY_REFERRER.keep_windows(
            messages(), *into(HITS_BY_REFERRER)
        ),
        "sessions": lambda: sessions.write_sessions(
            messages(), *into(sessions.SESSIONS)
        ),
        "users": lambda: user_activity.keep_current(
            stream_raw(spark, options.data, "web_events"),
            *into(user_activity.USER_ACTIVITY, VersionedTable),
        ),
    }
    await_all([starts[job]() for job in dict.fromkeys(options.jobs)])


def stream_to_database(spark: SparkSession, options: Namespace) -> None:
    """Append the feed's located events or its window counts to a relational database."""
    messages = _feed(spark, options)
    database = Database(options.url, _get_credentials("DATABASE", "user", "password"))
    target = DeliveryTable(spark, database, options.table)
    run = StreamRun(options.checkpoint, options.interval)
    if options.job == "events":
        query = events.send_located_events(
            messages, _read_ip_ranges(spark, options), target.append, run
        )
    else:
        counts = {"hosts": BY_HOST, "referrers": BY_REFERRER}[options.job]
        query = run.for_each_delivery(counts.closed_windows(messages), target.append)
    query.awaitTermination()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the feed's located events to a Kafka topic as JSON."""
    messages = _feed(spark, options)
    ip_ranges = _read_ip_ranges(spark, options)
    run = StreamRun(options.checkpoint, options.interval)
    events.publish_events(
        messages, ip_ranges, _build_kafka_topic(*options.to), run
    ).awaitTermination()


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.sort:
        result = result.orderBy(*options.sort)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _read_ip_ranges(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_raw(spark, options.data, "ip_ranges")


def _feed(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return _build_kafka_topic(*options.kafka).subscribe(spark)
    return stream_raw(spark, options.data, "traffic_messages")


def _build_kafka_topic(servers: str, name: str) -> KafkaTopic:
    return KafkaTopic(
        servers, name, **_get_credentials("KAFKA", "username", "password")
    )


def _period(plan: Plan, text: str) -> int | date:
    """``text`` as the kind of period that ``plan`` takes."""
    if not plan.__defaults__:
        raise SystemExit(f"{plan.__name__} doesn't depend on a period")
    (default,) = plan.__defaults__
    try:
        return date.fromisoformat(text) if isinstance(default, date) else int(text)
    except ValueError as error:
        raise SystemExit(f"{plan.__name__} takes a period like {default}") from error


def _get_credentials(service: str, *names: str) -> dict[str, str]:
    """Secrets come from the environment, as arguments would show in the process list."""
    variables = {name: f"TALLYHOUSE_{service}_{name.upper()}" for name in names}
    return {
        name: os.environ[key] for name, key in variables.items() if key in os.environ
    }


def _build_parser() -> ArgumentParser:
    data = ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of the raw tables")
    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse = ArgumentParser(add_help=False, parents=[data, stored])
    bucketed = ArgumentParser(add_help=False)
    bucketed.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="per match table"
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument("--output", help="new folder for the result, as Parquet")
    shown.add_argument(
        "--sort", action="append", metavar="COLUMN", help="order by this column"
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to show")
    periodic = ArgumentParser(add_help=False, parents=[warehouse])
    periodic.add_argument(
        "--seed", action="store_true", help="build from all history instead"
    )
    tables = ArgumentParser(add_help=False)
    tables.add_argument("--source", required=True, help="catalog table to read")
    tables.add_argument(
        "--target", required=True, help="existing catalog table to replace"
    )
    live = ArgumentParser(add_help=False)
    live.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read the feed here"
    )
    live.add_argument(
        "--interval", help="keep running and poll this often, like '10 seconds'"
    )
    outbound = ArgumentParser(add_help=False, parents=[data, live])
    outbound.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit set"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the plans.").set_defaults(command=None)

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    reports = add(report, data, shown)
    reports.add_argument("plan", choices=PLANS, metavar="PLAN")
    reports.add_argument("--period", help="the day, season or year to report on")
    add(answer, stored, shown).add_argument("question", choices=marts.MART_QUERIES)
    add(load, warehouse, bucketed).add_argument(
        "subjects", nargs="+", choices=marts.SUBJECTS
    )
    files = add(load_csv, stored, bucketed).add_mutually_exclusive_group(required=True)
    files.add_argument("--matches", nargs=2, metavar=("MATCHES", "DETAILS"))
    files.add_argument("--events", nargs=2, metavar=("HITS", "DEVICES"))
    compaction = add(compact, stored)
    compaction.add_argument("table", choices=COMPACTABLE)
    compaction.add_argument(
        "--target-mib", type=int, default=128, help="size of a merged file"
    )
    add(load_game_facts, warehouse)
    add(load_profiles, periodic).add_argument("day", type=date.fromisoformat)
    corrections = add(correct_players, periodic)
    corrections.add_argument("season", type=int)
    corrections.add_argument("days", nargs="*", type=date.fromisoformat)
    add(load_players, periodic).add_argument("season", type=int)
    add(load_actors, periodic).add_argument("year", type=int)
    one_day = add(load_day, periodic)
    one_day.add_argument("day", type=date.fromisoformat)
    one_day.add_argument(
        "--restate",
        type=int,
        default=0,
        metavar="N",
        help="first reload N days, for late hits",
    )
    backlog = add(catch_up, warehouse)
    backlog.add_argument("first", type=date.fromisoformat)
    backlog.add_argument("last", type=date.fromisoformat)
    add(merge_arrivals, warehouse).add_argument("day", type=date.fromisoformat)
    add(load_graph, warehouse)
    add(players_scd, tables)
    add(team_vertices, tables)
    add(opening_days, tables).add_argument("partition", type=date.fromisoformat)
    jobs = ("archive", "events", "hosts", "referrers", "sessions", "users")
    add(stream, warehouse, live).add_argument("jobs", nargs="+", choices=jobs)
    database = add(stream_to_database, outbound)
    database.add_argument("job", choices=("events", "hosts", "referrers"))
    database.add_argument("--url", required=True, help="JDBC address of the database")
    database.add_argument("--table", required=True)
    add(publish, outbound).add_argument(
        "--to", required=True, nargs=2, metavar=("SERVERS", "TOPIC")
    )
    return parser
