"""Persistent match, event and dashboard data marts, and the queries that depend only on them."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tallyhouse.jobs import event_files, matches, traffic
from tallyhouse.jobs.matches import DEFAULT_BUCKETS, BucketedMatchTables
from tallyhouse.sources.layout import get_partition_stats
from tallyhouse.sources.warehouse import Table, Warehouse

SUBJECTS = ("matches", "events", "dashboard")


def load_marts(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    subjects: Sequence[str] = SUBJECTS,
    num_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Rebuild the marts for ``subjects`` from raw tables loaded by name with ``read_source``.

    All writes are staged before any table is replaced.
    """
    drafts = []
    if "matches" in subjects:
        table_names = ("matches", "match_details", "medals_matches_players")
        drafts += BucketedMatchTables(warehouse, num_buckets).drafts(
            *map(read_source, table_names)
        )
    for subject, spec, transform in (
        ("events", event_files.EVENTS, event_files.events),
        ("dashboard", traffic.DEVICE_DASHBOARD, traffic.device_dashboard),
    ):
        if subject in subjects:
            df = transform(read_source("web_events"), read_source("devices"))
            drafts.append(partial(warehouse.table(spec).draft, df))
    warehouse.publish_together(*drafts)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and a control total for cross-table reconciliation."""
    tables = BucketedMatchTables(warehouse)
    events, dashboard = map(
        warehouse.table, (event_files.EVENTS, traffic.DEVICE_DASHBOARD)
    )

    def summarize_table(table: Table, df: DataFrame, total: Column) -> DataFrame:
        return df.agg(
            lit(table.spec.name).alias("table_name"),
            table.read(bucketed=False).agg(count("*")).scalar().alias("num_rows"),
            coalesce(total, lit(0)).alias("control_total"),
        )

    results = tables.results()
    summaries = (
        summarize_table(tables.matches, results, count_distinct("match_id")),
        summarize_table(tables.details, results, F.sum("player_total_kills")),
        summarize_table(
            tables.medals, tables.results_with_medals(), F.sum("medal_count")
        ),
        summarize_table(events, events.read(), count("event_time")),
        summarize_table(dashboard, dashboard.read(), F.sum("number_of_hits")),
    )
    return reduce(DataFrame.unionByName, summaries)


MART_QUERIES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "control_totals": control_totals,
    "match_results": lambda warehouse: BucketedMatchTables(warehouse).results(),
    "match_medals": lambda warehouse: BucketedMatchTables(
        warehouse
    ).results_with_medals(),
    "top_players": lambda warehouse: matches.get_top_players_by_kills(
        BucketedMatchTables(warehouse).details.read()
    ),
    "top_playlists": lambda warehouse: matches.top_playlists(
        BucketedMatchTables(warehouse).matches.read()
    ),
    "top_maps": lambda warehouse: matches.top_maps(
        BucketedMatchTables(warehouse).matches.read()
    ),
    "event_partitions": lambda warehouse: get_partition_stats(
        warehouse.table(event_files.EVENTS)
    ),
    "dashboard": lambda warehouse: warehouse.table(traffic.DEVICE_DASHBOARD).read(),
}
