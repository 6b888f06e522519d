"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, session_settings
from tallyhouse.sources.folders import create_temp_folder, delete_owned_folder

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    path = f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
    create_temp_folder(spark, path)
    return path


def materialize(rows: DataFrame, prefix: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    This truncates lineage, freezes nondeterministic values, and gives the optimizer accurate
    size statistics. With ``free_shuffles``, Spark deletes the upstream shuffle files as soon as
    the write finishes instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, prefix)
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}):
        rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        delete_owned_folder(df.sparkSession, _materialized_folders.pop(df))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage while preserving partitioning."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{tempfile.gettempdir()}/tallyhouse-{uuid4().hex}"
        create_temp_folder(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
