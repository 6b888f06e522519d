"""Write to existing tables in the session catalog."""

from pyspark.sql import DataFrame

from tallyhouse.session import session_settings


def overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite all rows of the existing ``table``, preserving its definition.

    ``insertInto`` resolves columns by position, so they are first reordered to match the table.
    """
    spark = df.sparkSession
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "STATIC"}
    ):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
