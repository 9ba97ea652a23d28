"""JSON Lines ingestion into bronze tables, with either a fixed schema or schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lakeworks.functions.json_text import object_fields
from lakeworks.streaming.files import (
    append_exactly_once,
    for_each_batch,
    source_file,
    read_file_stream,
)
from lakeworks.tables.evolution import append_json
from lakeworks.tables.versioned import VersionedTable


def read_json_lines_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return a stream of ``line`` and ``source_file`` for every non-blank line."""
    lines_df = read_file_stream(
        spark,
        folder,
        "text",
        "value string",
        lineSep="\n",
        recursiveFileLookup=True,
        **options,
    )
    return lines_df.select(
        col("value").alias("line"), source_file().alias("source_file")
    ).filter(r"line RLIKE r'\S'")


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each line using a flat DDL ``schema``. Lines that are not JSON objects go to ``corrupt_line``."""
    fields = col("fields")
    return lines_df.withColumn("fields", object_fields(col("line"))).select(
        *(
            fields[column.name].try_cast(column.dataType).alias(column.name)
            for column in StructType.fromDDL(schema)
        ),
        when(fields.isNull(), col("line")).alias("corrupt_line"),
        "source_file",
    )


def ingest_json(
    lines_df: DataFrame, schema: str, table_path: str, checkpoint: str
) -> DataFrame:
    """Append each new line exactly once to a bronze table, and return the table."""
    return append_exactly_once(parse_lines(lines_df, schema), table_path, checkpoint)


def ingest_evolving_json(
    lines_df: DataFrame, table: VersionedTable, checkpoint: str
) -> None:
    """Append each new JSON object exactly once, adding a nullable column for every new field.

    The table persists the schema between runs. Lines that are not JSON objects are dropped.
    """

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.has_taken(batch_id):
            append_json(table, batch_df, batch_id)

    for_each_batch(lines_df, checkpoint, append_batch)
