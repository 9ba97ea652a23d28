"""Input datasets for the built-in queries. Each raw table is stored in the data directory as ``<name>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Default run time for the built-in queries, fixed so that results are reproducible.
# The CLI always passes an explicit run time.
RUN_TIME = datetime(2025, 7, 1, 6)

INSURANCE_SOURCES = ("raw_customers", "raw_policies", "raw_claims")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a raw table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_insurance_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw customers, policies and claims, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in INSURANCE_SOURCES}
