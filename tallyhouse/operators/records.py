"""Schema validation: cast string columns to their declared types and separate out invalid rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, to_json, when
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class RecordType:
    """A named schema. ``fields`` is a DDL string in which ``not null`` marks required fields."""

    name: str
    fields: str

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows with all required fields and no cast failures, cast to the schema."""
        schema = StructType.fromDDL(self.fields)
        valid_df = raw_df.filter(
            coalesce(*(_validation_error(field) for field in schema)).isNull()
        )
        return valid_df.select(
            *(col(field.name).try_cast(field.dataType) for field in schema)
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid rows as ``record_type``, ``reason`` and the raw ``record`` as JSON."""
        errors = (_validation_error(field) for field in StructType.fromDDL(self.fields))
        return raw_df.select(
            lit(self.name).alias("record_type"),
            concat_ws("; ", *errors).alias("reason"),
            to_json(struct(*raw_df.columns)).alias("record"),
        ).filter(col("reason") != "")


def _validation_error(field: StructField) -> Column:
    """Return the field's validation error message, or null if its value is valid."""
    raw_value = col(field.name)
    return when(
        raw_value.isNull(), None if field.nullable else f"{field.name} is missing"
    ).when(
        raw_value.try_cast(field.dataType).isNull(),
        f"{field.name} is not a valid {field.dataType.simpleString()}",
    )
