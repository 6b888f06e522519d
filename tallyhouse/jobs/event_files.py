"""Ingest CSV exports of hits and devices, and manage the file layout of stored hits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, year

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.text import unicode_upper
from tallyhouse.operators.clustered_join import join_clustered
from tallyhouse.operators.joins import fits_in_broadcast, join_lookup
from tallyhouse.operators.records import RecordType
from tallyhouse.session import cached_on_disk
from tallyhouse.sources import layout
from tallyhouse.sources.csv_files import read_csv_text
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import TableSpec, Warehouse

FILE_ORDER = ("event_date", "host")

EVENTS = TableSpec(
    "events",
    """url string, referrer string, browser_family string, os_family string, device_family string,
    host string, event_time timestamp_ntz, event_date date, event_year int""",
    partition_by=("event_year",),
    sort_by=FILE_ORDER,
)
QUARANTINE = TableSpec(
    "events_quarantine", "record_type string, reason string, record string"
)

HIT = RecordType(
    "hit",
    """user_id bigint, device_id bigint, referrer string, host string not null,
    url string not null, event_time timestamp_ntz not null""",
)
DEVICE = RecordType(
    "device",
    """device_id bigint not null, browser_type string not null, os_type string not null,
    device_type string not null""",
)


def join_devices(
    hits: DataFrame, devices: DataFrame, by_date: bool = False
) -> DataFrame:
    """Left join hits to devices and add ``event_date``. Duplicate device rows fan out the hits.

    With ``by_date``, each date's rows share one partition, or several if the date is too large.
    """
    event_date = to_date("event_time")
    if by_date:
        enriched = join_clustered(hits, devices, ["device_id"], event_date)
    else:
        enriched = join_lookup(hits, devices, ["device_id"], "left")
    return enriched.withColumn("event_date", event_date)


def load_events(warehouse: Warehouse, hits_path: str, devices_path: str) -> None:
    """Overwrite the events table from the CSV files, reading their columns as strings."""
    hits, devices = (
        read_csv_text(warehouse.spark, path) for path in (hits_path, devices_path)
    )
    timestamped_hits = hits.withColumn(
        "event_time", col("event_time").cast("timestamp_ntz")
    )
    if fits_in_broadcast(_select_device_families(devices)):
        write_events(warehouse, timestamped_hits, devices)
        return
    # Cache the hits: the join scans them twice (first to detect skew), and CSV is slow to parse.
    projected_hits = timestamped_hits.select(
        "device_id", "url", "referrer", "host", "event_time"
    )
    with cached_on_disk(projected_hits) as cached_hits:
        write_events(warehouse, cached_hits, devices)


def write_events(warehouse: Warehouse, hits: DataFrame, devices: DataFrame) -> None:
    """Overwrite the events table with ``hits`` enriched with their device families."""
    warehouse.table(EVENTS).replace(events(hits, devices))


def events(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Build the rows of the events table."""
    enriched = join_devices(hits, _select_device_families(devices)).withColumn(
        "event_year", year("event_date")
    )
    # Keep few dates per file so that date-filtered queries can skip most of a year partition.
    return enriched.hint("rebalance", "event_date")


def validate_and_enrich_hits(
    warehouse: Warehouse, hits_path: str, devices_path: str
) -> DataFrame:
    """Return valid hits from identified users, enriched with device details.

    Overwrites the quarantine table with records that fail ``HIT`` or ``DEVICE`` validation.
    """
    # Materialize as Parquet because the hits are read several times and CSV is slow to parse.
    hits = materialize(read_csv_text(warehouse.spark, hits_path), "hits")
    devices = read_csv_text(warehouse.spark, devices_path)
    warehouse.table(QUARANTINE).replace(
        HIT.rejected(hits).unionByName(DEVICE.rejected(devices))
    )

    identified_hits = HIT.accepted(hits).filter(all_not_null("user_id", "device_id"))
    valid_devices = DEVICE.accepted(devices).withColumn(
        "browser_type", unicode_upper(col("browser_type"))
    )
    return join_lookup(identified_hits, valid_devices, ["device_id"]).select(
        "user_id",
        *valid_devices.columns,
        coalesce("referrer", lit("unknown")).alias("referrer"),
        "host",
        "url",
        "event_time",
    )


def preview(rows: DataFrame, size: int = 5) -> DataFrame:
    """Return up to ``size`` arbitrary rows; Spark stops scanning once it reaches the limit."""
    return rows.limit(size)


def export_sorted(hits: DataFrame, path: str) -> DataFrame:
    """Export the hits globally sorted by date and host, and return each group's position."""
    dated_hits = hits.withColumn("event_date", to_date("event_time"))
    layout.write_in_total_order(dated_hits, path, FILE_ORDER)
    return layout.get_group_positions(hits.sparkSession, path, FILE_ORDER)


def compare_event_layouts(
    warehouse: Warehouse, hits: DataFrame, devices: DataFrame
) -> DataFrame:
    """Write the enriched hits with and without per-file sorting, and compare the two tables."""
    enriched = join_devices(hits, devices, by_date=True)
    unsorted_spec = TableSpec("events_unsorted", enriched.schema.toDDL())
    tables = {
        "sorted": warehouse.table(
            replace(unsorted_spec, name="events_sorted", sort_by=FILE_ORDER)
        ),
        "unsorted": warehouse.table(unsorted_spec),
    }
    return layout.compare_layouts(enriched, [], tables)


def _select_device_families(devices: DataFrame) -> DataFrame:
    return devices.select(
        "device_id",
        col("browser_type").alias("browser_family"),
        col("os_type").alias("os_family"),
        col("device_type").alias("device_family"),
    )
