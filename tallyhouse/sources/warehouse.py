"""Parquet tables with declared schemas in a warehouse folder.

Every write overwrites a table or some of its partitions, so rerunning a load never duplicates
rows, and a failed write leaves the existing data intact (see ``staging``). Input columns are
matched by name and cast to the declared types. A table supports only one writer at a time.
"""

import atexit
import hashlib
import logging
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.conditions import all_of
from tallyhouse.session import cached, run_concurrently, get_rows_per_task
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import materialize, release, create_scratch_folder
from tallyhouse.sources.staging import Staging, read_commit_metadata

logger = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.tallyhouse.buckets"

# A value of the first partition column, or a tuple of values of the leading partition columns.
Period = int | date | str | tuple
Step = Callable[[DataFrame], DataFrame]


class MissingPartitionError(LookupError):
    """Raised when a load depends on a partition that has not been written."""


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec. Joins and aggregations on ``columns`` don't shuffle the stored rows.

    Each bucket is then read by one task, so ``count`` should scale with the table. It is set at
    write time and defaults to ``spark.tallyhouse.buckets``, or else the cluster's core count.
    Reads and later partition writes use the stored bucket count.
    """

    columns: tuple[str, ...]
    count: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, key and file layout."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: Buckets | None = None


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching the values of the partition ``column`` in ``df``, including null.

    The values, one per partition, are collected as literals to enable partition pruning.
    """
    values = [row[column] for row in df.select(column).distinct().collect()]
    in_values = col(column).isin(values)
    return in_values | col(column).isNull() if None in values else in_values


def preserve_stored_values(
    df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None,
) -> DataFrame:
    """Return ``df``, with existing keys keeping their stored values outside ``update_columns``.

    If ``update_columns`` is None, all columns are updated.
    """
    if update_columns is None:
        return df
    if unknown := set(update_columns) - set(df.columns):
        raise ValueError(f"there are no columns {sorted(unknown)} to replace")
    flagged_df = stored_df.withColumn("_is_stored", lit(True)).alias("stored")

    def merge_column(name: str) -> Column:
        keep = col("_is_stored") & lit(name not in update_columns)
        return (
            when(keep, col(f"stored.{name}")).otherwise(col(f"new.{name}")).alias(name)
        )

    return (
        df.alias("new")
        .join(flagged_df, _key_match_condition(key), "left")
        .select(*map(merge_column, df.columns))
    )


class Warehouse:
    """A folder with one subfolder per table, and the catalog database to register them in."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        digest = hashlib.sha256(folders.qualify_path(spark, root).encode()).hexdigest()
        self.database = database or f"tallyhouse_{digest[:12]}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))

        def drop_database() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_database)
        return warehouse

    def table(self, spec: TableSpec) -> "Table":
        """Return the table declared by ``spec``. It is empty until the first write."""
        return Table(self, spec)

    def publish_together(self, *writes: Callable[[], "Draft"]) -> None:
        """Run ``writes`` concurrently, and publish their drafts only if all of them succeed."""
        for draft in run_concurrently(self.spark, *writes):
            draft.publish()

    def create_database(self) -> None:
        """Create the warehouse's database in the session catalog if it doesn't exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder"
        # Dropping a database deletes its folder, so keep it separate from the table data.
        folder = folders.qualify_path(self.spark, f"{self.root}/_catalog")
        self.spark.sql(statement, {"folder": folder})


class Table:
    """A warehouse table. The first partition column identifies its snapshots, if it has any."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.path = f"{warehouse.root}/{spec.name}"
        self.catalog_name = f"{warehouse.database}.{spec.name}"
        self.schema = StructType.fromDDL(spec.columns)

    def read(self, bucketed: bool = True) -> DataFrame:
        """Read all rows, using a bucketed scan if the whole table was written with buckets.

        With ``bucketed=False``, read plain files, which Spark can split into more tasks.
        """
        if bucketed and self.stored_buckets():
            # A scan can only get bucketing metadata from the catalog.
            return self.spark.table(self.register()).select(*self.schema.names)
        if folders.exists(self.spark, self.path):
            df = self.scan(self.path, self.path)
        else:
            df = self.no_rows()
        for staging in self._unfinished():
            for folder in staging.in_transit():
                df = df.union(self.scan(staging.path, folder))
        return df

    def no_rows(self) -> DataFrame:
        """Return an empty Parquet scan with the table's schema."""
        return self.spark.read.schema(self.schema).parquet()

    def periods(self) -> list[str]:
        """List the values of the first partition column as they appear in folder names."""
        prefix = f"{self.spec.partition_by[0]}="
        names = folders.list_folder(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def commit(self, period: Period = ()) -> dict | None:
        """Return the latest commit metadata for the table or one partition."""
        subpath = self._part(period)
        if not folders.exists(self.spark, f"{self.path}{subpath}"):
            return None
        while (
            not (metadata := read_commit_metadata(self.spark, f"{self.path}{subpath}"))
            and subpath
        ):
            subpath = subpath.rpartition("/")[0]
        return metadata

    def stored_buckets(self, period: Period = ()) -> int | None:
        """Return the bucket count that the table or one partition was written with."""
        commit = self.commit(period) if self.spec.buckets else None
        matches_spec = commit and commit["bucketed_by"] == list(
            self.spec.buckets.columns
        )
        return commit["buckets"] if matches_spec else None

    def has_partition(self, period: Period) -> bool:
        """Return whether the partition, or each of its subpartitions, has been committed."""
        if self.commit(period):
            return True
        leaves = self._leaves(self.path, self._part(period))
        return bool(leaves) and all(
            read_commit_metadata(self.spark, self.path + leaf) for leaf in leaves
        )

    def read_partition(self, period: Period) -> DataFrame:
        """Read one partition without listing the others.

        A missing partition is an error: a cumulative load that treated it as empty would silently
        lose all history.
        """
        if not self.has_partition(period):
            raise MissingPartitionError(f"{self.spec.name} has no partition {period}")
        return self.scan(self.path, f"{self.path}{self._part(period)}")

    def read_buckets(self, period: Period) -> DataFrame:
        """Like ``read_partition``, but bucketed. ``period`` must cover every partition column."""
        if not (num_buckets := self.stored_buckets(period)):
            return self.read_partition(period)
        fields = [
            field for field in self.schema if field.name not in self.spec.partition_by
        ]
        name = f"{self.catalog_name}_{uuid4().hex}"
        self._declare(
            name,
            StructType(fields).toDDL(),
            (),
            num_buckets,
            self.path + self._part(period),
        )
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return self._labelled(df, period).select(*self.schema.names)

    def recover(self) -> None:
        """Complete any interrupted swap. Writers call this before reading existing data."""
        for staging in self._unfinished():
            staging.finish()

    def draft(
        self, df: DataFrame, period: Period | None = (), buckets: int | None = None
    ) -> "Draft":
        """Write ``df`` to a staging folder; the table is unchanged until the draft is published.

        Publishing overwrites the whole table, the partition ``period``, or, if that is None, the
        partitions present in ``df``. Pass ``buckets`` if ``df`` is already hash-partitioned into
        that many buckets.
        """
        subpath = self._part(() if period is None else period)
        static_columns = self.spec.partition_by[: subpath.count("/")]
        df = self.conform(self._labelled(df, period) if static_columns else df).drop(
            *static_columns
        )
        if self.spec.buckets and not buckets:
            buckets = self._bucket_count(is_whole=period == ())
            df = df.repartition(buckets, *self.spec.buckets.columns)
        dynamic_columns = self.spec.partition_by[len(static_columns) :]
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*dynamic_columns, *self.spec.sort_by)

        self.recover()
        staging = Staging.begin(self.spark, self.warehouse.root, self.spec.name)
        writer = df.write.partitionBy(*dynamic_columns)
        path = f"{staging.path}{subpath}"
        columns = self.spec.buckets.columns if buckets else ()
        if buckets:
            # Bucketed writes require a catalog table. Dropping it afterwards keeps the files.
            name = f"{self.catalog_name}_{uuid4().hex}"
            self.warehouse.create_database()
            writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
            writer.saveAsTable(
                name, "parquet", path=folders.qualify_path(self.spark, path)
            )
            self.spark.sql(f"DROP TABLE {name}")
        else:
            writer.parquet(path)
        subpaths = self._leaves(staging.path) if period is None else [subpath]
        return Draft(
            self, staging, subpaths, {"buckets": buckets, "bucketed_by": columns}
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. As with all writes, ``df`` may read from the table itself."""
        self.draft(df).publish()

    def replace_partition(self, period: Period, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty."""
        self.draft(df, period).publish()

    def replace_partitions(self, df: DataFrame, gather: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Partitions are swapped one by one, so a concurrent reader may see both old and new data.

        ``gather`` first rebalances the rows by the partition columns. Use it when ``df`` spans
        many partitions, or every task will write a small file to each of them.
        """
        if gather:
            df = self.conform(df).hint("rebalance", *self.spec.partition_by)
        self.draft(df, None).publish()

    def advance(self, previous: Period, period: Period, transform: Step) -> None:
        """Overwrite the partition ``period`` by applying ``transform`` to the ``previous`` one.

        No stored rows are shuffled if ``transform`` preserves partitioning, like ``merge_by_key``.
        """
        self.recover()
        df = transform(self.read_buckets(previous))
        self.draft(df, period, self.stored_buckets(previous)).publish()

    def backfill(self, compact_df: DataFrame, explode: Step) -> None:
        """Overwrite the partitions produced by applying ``explode`` to ``compact_df``.

        The input is repartitioned by bucket first, so the larger exploded output is never shuffled.
        """
        keys = {
            c: col(c).cast(self.schema[c].dataType) for c in self.spec.buckets.columns
        }
        num_buckets = self._bucket_count(is_whole=False)
        bucketed_df = compact_df.withColumns(keys).repartition(num_buckets, *keys)
        self.draft(explode(bucketed_df), None, num_buckets).publish()

    def backfill_snapshots(
        self, compact_df: DataFrame, explode: Callable[[DataFrame, int], DataFrame]
    ) -> None:
        """Like ``backfill``, for rows that span more snapshots than one task per bucket can sort.

        ``explode`` also receives the number of splits for ``explode_periods``. This scales with
        the exploded row count, up to one task per bucket per snapshot. Output files are unaffected.
        """
        compact_df = materialize(compact_df, "backfill")
        period_column = self.spec.partition_by[0]
        period_counts = explode(compact_df, 1).groupBy(period_column).count()
        num_rows, num_periods = period_counts.agg(F.sum("count"), F.count("*")).first()
        rows_per_split = self._bucket_count(is_whole=False) * get_rows_per_task(
            self.spark
        )
        num_splits = (
            min(math.ceil(num_rows / rows_per_split), num_periods) if num_rows else 1
        )
        self.backfill(compact_df, lambda bucketed_df: explode(bucketed_df, num_splits))
        release(compact_df)

    def upsert(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Upsert ``df`` (one row per key), updating ``columns`` (default: all) for existing keys.

        The partitions present in ``df`` are rewritten, so a row's key must determine its
        partition. Use a ``VersionedTable`` if changes are spread across all partitions.
        """
        self.recover()
        df, key = self.conform(df), self.spec.key
        with cached(df):
            stored_df = self.read()
            if self.spec.partition_by:
                stored_df = stored_df.filter(
                    build_partition_filter(df, self.spec.partition_by[0])
                )
            unchanged_df = stored_df.alias("stored").join(
                df.alias("new"), _key_match_condition(key), "left_anti"
            )
            upserted_df = preserve_stored_values(df, stored_df, key, columns)
            self.replace_partitions(unchanged_df.unionByName(upserted_df), gather=True)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to the declared types."""
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        return df.selectExpr(
            *(f"CAST(`{name}` AS {types[name]}) AS `{name}`" for name in types)
        )

    def register(self) -> str:
        """Register the table's current state in the session catalog and return its catalog name."""
        name = self.catalog_name
        partition_by = self.spec.partition_by
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._declare(
            name, self.spec.columns, partition_by, self.stored_buckets(), self.path
        )
        if partition_by and folders.exists(self.spark, self.path):
            self.spark.sql(f"REPAIR TABLE {name}")
        return name

    def scan(self, base_path: str, folder: str) -> DataFrame:
        """Read a ``folder`` at or below ``base_path``, which has the table's partition layout."""
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(folder).select(*self.schema.names)

    def _unfinished(self) -> list[Staging]:
        return list(Staging.unfinished(self.spark, self.warehouse.root, self.spec.name))

    def _declare(
        self,
        name: str,
        columns: str,
        partition_by: Sequence[str],
        buckets: int | None,
        path: str,
    ) -> None:
        layout = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        if buckets:
            keys = ", ".join(self.spec.buckets.columns)
            layout += (
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
            )
        self.warehouse.create_database()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet{layout} LOCATION :path",
            {"path": folders.qualify_path(self.spark, path)},
        )

    def _bucket_count(self, is_whole: bool) -> int:
        stored = None if is_whole else self.stored_buckets()
        cores = str(self.spark.sparkContext.defaultParallelism)
        return (
            stored
            or self.spec.buckets.count
            or int(self.spark.conf.get(BUCKETS_SETTING, cores))
        )

    def _leaves(self, base_path: str, parent: str = "") -> list[str]:
        """List the leaf partition paths under ``parent``, relative to ``base_path``."""
        subpaths = [parent]
        for column in self.spec.partition_by[parent.count("/") :]:
            subpaths = [
                f"{subpath}/{name}"
                for subpath in subpaths
                for name in folders.list_folder(self.spark, f"{base_path}{subpath}")
                if name.startswith(f"{column}=")
            ]
        return subpaths

    def _labelled(self, df: DataFrame, period: Period) -> DataFrame:
        return df.withColumns(
            {name: lit(v) for name, v in self._labels(period).items()}
        )

    def _labels(self, period: Period) -> dict:
        values = period if isinstance(period, tuple) else (period,)
        if not all(re.fullmatch(r"[\w.-]+", str(value)) for value in values):
            raise ValueError(f"{period!r} is no valid partition name")
        return dict(zip(self.spec.partition_by[: len(values)], values, strict=True))

    def _part(self, period: Period) -> str:
        return "".join(
            f"/{name}={value}" for name, value in self._labels(period).items()
        )


@dataclass(frozen=True)
class Draft:
    """A staged write that can be validated before it overwrites the table paths in ``parts``."""

    table: Table
    staging: Staging
    parts: list[str]
    facts: dict

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.scan(self.staging.path, self.staging.path)

    def publish(self, **metadata) -> None:
        """Swap the staged files into the table and record ``metadata`` with the commit."""
        self.staging.publish(self.parts, self.facts | metadata)
        if self.table.spark.catalog.tableExists(self.table.catalog_name):
            self.table.register()
        logger.info("replaced %s folders of %s", len(self.parts), self.table.path)


def _key_match_condition(key: Sequence[str]) -> Column:
    return all_of(col(f"stored.{name}").eqNullSafe(col(f"new.{name}")) for name in key)
