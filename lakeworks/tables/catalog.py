"""Parquet tables and views in the Spark catalog, one database per layer."""

from dataclasses import dataclass
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from lakeworks.operators.schemas import create_empty_df, quoted
from lakeworks.sources.storage import (
    qualify_path,
    exists,
    has_partition_folders,
    make_directory,
    create_scratch_folder,
    generate_unique_name,
)
from lakeworks.tables.versioned import Version, VersionedTable

# Marker folder indicating that a versioned table's latest version should be registered in the catalog.
_PUBLISHED = "_published"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored at ``<location>/<table>``.

    The tables are external, so their data can be recovered by a session without a persistent metastore.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str | None = None) -> Self:
        """Open the database ``name``, creating it if needed at ``location`` or, by default, in the Spark warehouse."""
        location_clause = (
            f" LOCATION {_quote_sql_string(qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")
        return cls(
            spark, name, unquote(spark.catalog.getDatabase(quoted(name)).locationUri)
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty database in the cluster's shared scratch space."""
        return cls.open(
            spark, generate_unique_name(label), create_scratch_folder(spark, label)
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of ``table``."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.location}/{table}"

    def versions(self, table: str) -> VersionedTable:
        """Return the ``VersionedTable`` backing a table that is replaced or merged into."""
        return VersionedTable(self.spark, self.path(table))

    def has(self, table: str) -> bool:
        """Return whether the table or view exists, re-registering a published table missing from the catalog."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            return True
        if was_published := self._was_published(table):
            self.publish(table, self.versions(table).version())
        return was_published

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        if not self.has(table):
            raise LookupError(f"{self.name} has no table {table}")
        return self.spark.table(self.qualified(table))

    def contents(self) -> DataFrame:
        """List ``relation_name``, ``kind`` (table or view) and ``row_count`` for each registered relation."""
        tables, views = (
            {
                row[1]
                for row in self.spark.sql(
                    f"SHOW {kind} IN {quoted(self.name)}"
                ).collect()
                if not row.isTemporary
            }
            for kind in ("TABLES", "VIEWS")
        )
        count_dfs = (
            self.read(name).agg(
                lit(name), lit("view" if name in views else "table"), count("*")
            )
            for name in sorted(tables)
        )
        return reduce(
            DataFrame.union,
            count_dfs,
            create_empty_df(
                self.spark, "relation_name string, kind string, row_count long"
            ),
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return it. The old data stays readable until the write completes."""
        return self.publish(table, self.versions(table).overwrite(df))

    def publish(self, table: str, version: Version) -> DataFrame:
        """Register ``version`` in the catalog as ``table``. The version must be stored in a single folder."""
        [folder] = self.versions(table).paths(version.folders)
        make_directory(self.spark, f"{self.path(table)}/{_PUBLISHED}")
        return self._point_at(table, folder, version.schema)

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def register(self, table: str, path: str) -> DataFrame:
        """Register the Parquet data at ``path`` as an external table, without copying it."""
        if not has_partition_folders(self.spark, path):
            return self._point_at(
                table,
                qualify_path(self.spark, path),
                self.spark.read.parquet(path).schema,
            )
        name = self.qualified(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, qualify_path(self.spark, path), "parquet")
        self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def _was_published(self, table: str) -> bool:
        return exists(self.spark, f"{self.path(table)}/{_PUBLISHED}")

    def _point_at(self, table: str, folder: str, schema: StructType) -> DataFrame:
        """Set the table's location to ``folder``. This is atomic for an unpartitioned table with the same schema."""
        name = self.qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            is_partitioned = (
                "PARTITIONED BY"
                in self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            )
            if self.spark.table(name).schema == schema and not is_partitioned:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(folder)}"
                )
                return self.spark.table(name)
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(name, folder, "parquet", schema)

    def create_if_absent(
        self, table: str, columns_ddl: str, partition_column: str | None = None
    ) -> None:
        """Create a table from DDL if absent, optionally adding a string partition column. Existing data is kept."""
        if self.has(table):
            return
        name = self.qualified(table)
        folder = make_directory(self.spark, self.path(table))
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_column)} STRING)"
            if partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(folder)}"
        )
        if partition_column:
            self.spark.catalog.recoverPartitions(name)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if absent. Missing columns are filled with nulls."""
        self.create_if_absent(table, df.schema.toNullable().toDDL())
        self.spark.sql(
            f"INSERT INTO {self.qualified(table)} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )
        return self.read(table)

    def append_run(self, table: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write a run's rows to its own ``run_id`` partition, overwriting it so that reruns are idempotent."""
        self.create_if_absent(table, df.schema.toNullable().toDDL(), "run_id")
        partition = (
            f"{self.qualified(table)} PARTITION (run_id = {_quote_sql_string(run_id)})"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {partition} BY NAME SELECT * FROM {{rows}}", rows=df
        )
        return self.read(table)

    def add_columns(self, table: str, columns_ddl: str) -> None:
        """Add nullable columns from DDL without rewriting any files. Existing rows read as null in the new columns."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({columns_ddl})"
        )
        if self._was_published(table):
            self.versions(table).add_columns(columns_ddl)

    def truncate(self, table: str) -> None:
        """Delete all rows and keep the schema. Uses an overwrite because Spark rejects TRUNCATE on external tables."""
        create_empty_df(self.spark, self.read(table).schema).write.insertInto(
            self.qualified(table), overwrite=True
        )
