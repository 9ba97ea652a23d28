"""Shared test helpers for Spark session setup, sample data and DataFrame assertions."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

# Columns the reference SQL cannot reproduce: write timestamps, file names and free text.
IGNORED_COLUMNS = {"merged_at", "written_at", "file_name", "file_path", "details"}

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def start_spark(base_dir: Path) -> SparkSession:
    """Start a local session with its files in ``base_dir``. Uses a non-UTC time zone to catch time zone bugs."""
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point rounding does not misalign rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_same, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the SQL result, excluding ``IGNORED_COLUMNS``."""
    expected = run_sql(data_dir, sql)
    actual_df = actual.drop(*IGNORED_COLUMNS)
    assert actual_df.columns == expected.columns
    assert [
        _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in actual_df.dtypes
    ] == [str(t) for t in expected.types]
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of each DataFrame written in the block, since queries that store results execute on write."""
    plans = []
    df_class = type(SparkSession.active().range(0))
    get_writer = df_class.write.fget

    def record_and_write(df: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(df))
        return get_writer(df)

    with patch.object(df_class, "write", property(record_and_write)):
        yield plans


def measure_shuffle_bytes(action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size of the new shuffle files in Spark's local directories."""
    local_dirs = (
        SparkSession.active()
        ._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Inject a crash into calls to ``owner.name`` whose arguments satisfy ``when``, and expect the block to raise."""
    original = getattr(owner, name)

    def crash_or_call(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_or_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
