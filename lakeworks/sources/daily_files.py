"""Helpers for a landing directory that receives one file per day, as ``<directory>/<yyyy-MM-dd>.csv``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract, sequence, when

from lakeworks.functions.dates import strict_date
from lakeworks.sources.storage import list_files

# Files smaller than 0.001 MiB are treated as failed exports.
MIN_FILE_BYTES = 1049


def get_daily_file_path(directory: str, batch_date: date) -> str:
    """Return the expected file path for ``batch_date``."""
    return f"{directory}/{batch_date.isoformat()}.csv"


def build_file_manifest(
    spark: SparkSession,
    directory: str,
    start_date: date,
    end_date: date,
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Return the file path, size and status (missing, too_small or ok) for each date in an inclusive range.

    Only file metadata is read. Spark does not list zero-byte files, so they are reported as missing.
    """
    date_range = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    dates_df = spark.range(1, numPartitions=1).select(
        explode(date_range).alias("batch_date")
    )
    files_df = list_files(spark, directory, recursive=False).select(
        strict_date(regexp_extract("path", r"/([^/]+)\.csv$", 1)).alias("batch_date"),
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
    )
    size = col("size_bytes")
    status = (
        when(size.isNull(), "missing")
        .when(size < min_bytes, "too_small")
        .otherwise("ok")
    )
    return (
        dates_df.join(files_df, "batch_date", "left")
        .withColumn("status", status)
        .orderBy("batch_date")
    )
