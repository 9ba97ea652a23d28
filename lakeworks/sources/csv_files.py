"""Read and write CSV files with headers. Values round-trip losslessly, except that empty strings become null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Quotes are escaped by doubling, as in RFC 4180; Spark's defaults would drop backslashes and NUL characters.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}
# By default, Spark's writer trims whitespace and truncates timestamps to milliseconds.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Inferred types are widened so that a table's schema does not depend on one day's values or on a time zone.
_INFERRED_TYPE_OVERRIDES = {
    IntegerType(): LongType(),
    TimestampType(): TimestampNTZType(),
}


def write_csv(
    df: DataFrame, path: str, *partition_by: str, mode: str = "overwrite", **options
) -> None:
    """Write CSV files to a directory, overwriting it by default even if the DataFrame is empty."""
    df.write.options(**WRITE_OPTIONS | options).partitionBy(*partition_by).csv(
        path, mode=mode
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    position_column: str | None = None,
    multi_line: bool = True,
    **options,
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position if given, or else using string columns from their shared header.

    Fields may contain line breaks, so each file is read by a single task. If the source guarantees single-line
    records, ``multi_line=False`` lets Spark split a file across tasks. ``position_column`` names an extra column
    that records the row order within each file in either mode.
    """
    reader_options = {
        **READ_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": schema is not None,
        **options,
    }
    df = spark.read.options(**reader_options).csv(paths, schema)
    row_position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(position_column, row_position) if position_column else df


def read_typed_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from the values.

    ``column_types`` overrides inference where it would lose data, such as decimal precision or an ID's leading zeros.
    If it covers every column, the inference pass is skipped. A value that doesn't match its type fails the read.
    """
    overrides = {
        name: DataType.fromDDL(ddl) for name, ddl in (column_types or {}).items()
    }
    source_schema = spark.read.options(**READ_OPTIONS).csv(path).schema
    unknown_columns = sorted(set(overrides) - set(source_schema.names))
    if unknown_columns:
        raise ValueError(f"{path} has no columns {unknown_columns}")
    if set(source_schema.names) != set(overrides):
        source_schema = read_csv(spark, path, inferSchema=True).schema
    fields = [
        StructField(
            field.name,
            overrides.get(field.name)
            or _INFERRED_TYPE_OVERRIDES.get(field.dataType, field.dataType),
        )
        for field in source_schema
    ]
    return read_csv(
        spark, path, StructType(fields), mode="FAILFAST", enforceSchema=False
    )
