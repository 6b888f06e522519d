"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.raw import RAW_SCHEMAS
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import FORCE_SALTED_JOIN_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST. No result may depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyhouse-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return a folder of raw tables with about 40,000 hits."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Create a folder of small raw tables containing edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> Path:
    """Parametrize a test over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the query plans used for large tables."""
    with session_settings(spark, FORCE_SALTED_JOIN_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def build(ddl: str, rows) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return build


@pytest.fixture(scope="session")
def raw(spark, frame):
    """Return a factory that builds a raw table from a subset of its columns; the rest are null."""

    def build(table: str, columns: str, rows) -> DataFrame:
        names = StructType.fromDDL(RAW_SCHEMAS[table]).names
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        return frame(
            RAW_SCHEMAS[table], [tuple(map(record.get, names)) for record in records]
        )

    return build
