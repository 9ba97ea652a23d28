"""Shared fixtures: the Spark session, a DataFrame factory and test data directories."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.sources.storage import generate_unique_name
from lakeworks.tables.catalog import Database
from lakeworks.tables.versioned import VersionedTable
from tests.odd_tables import write_edge_case_tables
from tests.support import get_sample_data_dir, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuple or dict rows. Missing keys become null."""

    def create_df(ddl: str, *rows: tuple | dict) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing, so small inputs are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database.open(
        spark, generate_unique_name("test"), str(tmp_path / "data base")
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, sample_tables) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), sample_tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, sample_tables) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), sample_tables, scale=0
    )
