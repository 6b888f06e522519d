"""Read and write CSV files with a header, using a dialect that round-trips every value.

Quotes are doubled as in RFC 4180, lines end in LF, whitespace is preserved, null is an empty
field and an empty string is ``""``. Values may span lines, so files are not splittable and Spark
reads each in one task: large exports should use many files. If there are no multiline values, set
``spark.tallyhouse.csvMultiLine`` to false to make files splittable.
"""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MULTI_LINE_SETTING = "spark.tallyhouse.csvMultiLine"
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV to the folder ``path``, which must not already exist."""
    df.write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, taking column names from the header."""
    return _create_reader(spark).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV with schema inference, which requires an extra pass over the files.

    ``text_columns`` are always read as strings, so a value like ``007`` keeps its leading zeros.
    Timestamps are read as ``timestamp_ntz``, with no session time zone conversion.
    """

    def override_field_type(field: StructField) -> StructField:
        if field.name in text_columns:
            return StructField(field.name, StringType())
        if field.dataType == TimestampType():
            return StructField(field.name, TimestampNTZType())
        return field

    inferred_schema = _create_reader(spark).option("inferSchema", True).csv(path).schema
    return (
        _create_reader(spark)
        .schema(StructType([override_field_type(field) for field in inferred_schema]))
        .csv(path)
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT,
        multiLine=spark.conf.get(MULTI_LINE_SETTING, "true"),
        mode="FAILFAST",
        # Use a random sentinel so only empty fields become null. The default also reads "" as null.
        nullValue=uuid4().hex,
        # The default is the NUL character, which the parser would drop when adjacent to a quote.
        charToEscapeQuoteEscaping='"',
    )
