"""Helpers to create DataFrames with a declared schema and enforce it on incoming data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, raise_error, struct
from pyspark.sql.types import StructField, StructType


def quoted(identifier: str) -> str:
    """Quote a column or table name for Spark SQL, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with nullable columns that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select().to(struct_type.toNullable()).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame. Unlike ``createDataFrame``, this needs no Python on the executors."""
    structs = (struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match a DDL ``schema``. A null in a NOT NULL column fails the job."""
    return df.select(*map(_conform_column, StructType.fromDDL(schema)))


def _conform_column(field: StructField) -> Column:
    value = col(field.name).cast(field.dataType)
    if not field.nullable:
        value = coalesce(value, raise_error(f"{field.name} must not be null"))
    return value.alias(field.name)
