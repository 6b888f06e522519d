"""Hooks for user-defined Python functions. Rows are transferred to Python in Arrow batches.

The code must be importable on the executors, or defined in the calling script or function.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]


def register_rule(
    spark: SparkSession, name: str, rule: Callable[..., Any], return_type: str
) -> None:
    """Register the scalar function ``rule`` as a SQL UDF called ``name`` in this session."""
    spark.udf.register(name, udf(rule, return_type, useArrow=True))


def map_records(
    df: DataFrame, rule: Callable[[Record], Record], schema_ddl: str
) -> DataFrame:
    """Apply ``rule`` to each row as a dict, producing records that match ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(rule, batch.to_pylist())), arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
