"""File and folder utilities for any file system supported by the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each data file under ``path`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files in ``folder`` that have the suffix ``old`` to use the suffix ``new``."""
    for name in list_folder(spark, folder):
        if name.endswith(old):
            move(spark, f"{folder}/{name}", f"{folder}/{name.removesuffix(old)}{new}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a temporary folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    fs.deleteOnExit(hadoop_path)


def cancel_delete_on_exit(spark: SparkSession, path: str) -> None:
    """Prevent a folder created by ``create_temp_folder`` from being deleted on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder written by the current application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
