"""Config-driven ETL job for teams that only write SQL."""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.quality.reports import QualityError


def get_staging_table_name(target_table: str) -> str:
    """Return the target table name with a ``_staging`` suffix, placed inside the backticks if it is quoted."""
    return (
        f"{target_table[:-1]}_staging`"
        if target_table.endswith("`")
        else f"{target_table}_staging"
    )


def run_sql_etl(
    spark: SparkSession, source_table: str, target_table: str, transform_sql: str
) -> DataFrame:
    """Copy the source to the target's staging table, run ``transform_sql`` unchanged, and return the target.

    The staging table is overwritten, so stale rows from a previous or interrupted run never reach the target.
    Raises ``QualityError`` if the target is empty after the transform.
    """
    spark.table(source_table).write.saveAsTable(
        get_staging_table_name(target_table), format="parquet", mode="overwrite"
    )
    spark.sql(transform_sql)
    target_df = spark.table(target_table)
    if target_df.isEmpty():
        raise QualityError(f"{target_table} is empty after the transform")
    return target_df
