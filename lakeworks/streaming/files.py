"""Streaming file sources and helpers for running queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# By default a file stream skips files that are a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Read the files arriving in a folder as a stream. Use ``maxFilesPerTrigger`` to limit the micro-batch size."""
    return spark.readStream.load(
        folder, file_format, schema, **{"maxFileAge": _NO_FILE_AGE_LIMIT, **options}
    )


def source_file() -> Column:
    """Return each row's source file name. Part files in a ``source_file=<name>`` folder resolve to ``<name>``."""
    path = _percent_decode(col("_metadata.file_path"))
    folder_name = nullif(
        regexp_extract(path, "/source_file=([^/]+)/[^/]+$", 1), lit("")
    )
    return coalesce(_percent_decode(folder_name), substring_index(path, "/", -1))


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs, which represent spaces in form data but not in paths."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query from its checkpoint until all available input is processed."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], object]
) -> None:
    """Call ``handler`` with each available micro-batch and its ID. The last batch may be replayed after a restart.

    The ID includes the checkpoint's query ID, since batch numbers restart at 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}_{batch_number}")

    run_available_now(stream_df.writeStream.foreachBatch(process_batch), checkpoint)


def append_exactly_once(
    stream_df: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Append all available input to a Parquet table and return it. Spark's file sink hides uncommitted files."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", table_path), checkpoint
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(table_path)


def copy_new_files(
    spark: SparkSession,
    staging_path: str,
    schema: StructType | str,
    table_path: str,
    checkpoint: str,
) -> DataFrame:
    """Append the staged Parquet files that have not been loaded yet, and return the table.

    Loads are deduplicated by file path, not by content. The checkpoint is the durable record of loaded files, and
    each row stores its source file in ``_source_path``.
    """
    staged_df = read_file_stream(
        spark, staging_path, "parquet", schema, recursiveFileLookup=True
    )
    return append_exactly_once(
        staged_df.withColumn("_source_path", col("_metadata.file_path")),
        table_path,
        checkpoint,
    )
