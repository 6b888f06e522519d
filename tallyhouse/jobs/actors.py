"""Cumulative actors dimension (multiple films per year) and its SCD Type 2 history."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, sort_array, struct

from tallyhouse.functions.labels import label_by_threshold
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.type2 import Type2History
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

# Exclusive lower bounds on an actor's mean rating for the year; anything else is "bad".
QUALITY_CLASSES = ((8, "star"), (7, "good"), (6, "average"))
FILM_FIELDS = ("film", "votes", "rating", "filmid")

ACTORS = TableSpec(
    "actors",
    """actorid string, actor string,
    films array<struct<film:string, votes:int, rating:float, filmid:string>>,
    quality_class string, is_active boolean, current_year int, years_since_last_active int""",
    key=("actorid", "current_year"),
    partition_by=("current_year",),
    buckets=Buckets(("actorid",)),
)
ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    """actorid string, quality_class string, is_active boolean, start_date int, end_date int,
    current_year int""",
    key=("actorid", "start_date", "current_year"),
    partition_by=("current_year",),
    buckets=Buckets(("actorid",)),
)

ACTOR_DIMENSION = CumulativeDimension(
    keys=("actorid",),
    period="current_year",
    static=("actor",),
    history=("films",),
    latest=("quality_class",),
    idle="years_since_last_active",
)
STATE_DIMENSION = replace(ACTOR_DIMENSION, static=(), history=())
STATE_HISTORY = Type2History(
    ("actorid",), "current_year", ("quality_class", "is_active")
)


def build_observations(actor_films: DataFrame) -> DataFrame:
    """Return one row per actor and release year, with films sorted by id and a quality class."""
    sorted_films = sort_array(
        collect_list(struct("filmid", struct(*FILM_FIELDS).alias("entry")))
    )
    # Ratings are single-precision, so without rounding a mean of exactly 7 could compare as > 7.
    mean_rating = F.round(avg("rating"), 4)
    return actor_films.groupBy(
        "actorid", col("release_year").alias("current_year")
    ).agg(
        F.max("actor").alias("actor"),
        sorted_films["entry"].alias("films"),
        label_by_threshold(mean_rating, QUALITY_CLASSES, "bad").alias("quality_class"),
    )


def states(actor_films: DataFrame, last_year: int) -> DataFrame:
    """Return each actor's quality class and activity for every year, without names or films."""
    return STATE_DIMENSION.backfill(build_observations(actor_films), last_year)


def get_states_for_year(actor_films: DataFrame, year: int) -> DataFrame:
    """Return the actor ``states`` for a single year."""
    return STATE_DIMENSION.snapshot(build_observations(actor_films), year)


def seed_actors(warehouse: Warehouse, actor_films: DataFrame, year: int) -> None:
    """Write the snapshot for ``year`` from the full film history."""
    snapshot = ACTOR_DIMENSION.snapshot(build_observations(actor_films), year)
    warehouse.table(ACTORS).replace_partition(year, snapshot)


def advance_actors(warehouse: Warehouse, actor_films: DataFrame, year: int) -> None:
    """Incrementally load the snapshot for ``year``."""
    observations = build_observations(actor_films)
    warehouse.table(ACTORS).advance(
        year - 1,
        year,
        lambda previous: ACTOR_DIMENSION.advance(previous, observations, year),
    )


def seed_history(warehouse: Warehouse, actors: DataFrame, year: int) -> None:
    """Write the quality class and activity history from all snapshots through ``year``."""
    history = STATE_HISTORY.build(actors.filter(col("current_year") <= year))
    warehouse.table(ACTORS_HISTORY).replace_partition(year, history)


def advance_history(warehouse: Warehouse, actors: DataFrame, year: int) -> None:
    """Incrementally load the history for ``year``, reading only that year's ``actors`` snapshot."""
    warehouse.table(ACTORS_HISTORY).advance(
        year - 1, year, lambda previous: STATE_HISTORY.advance(previous, actors, year)
    )
