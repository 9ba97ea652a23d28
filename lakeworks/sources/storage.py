"""Utilities for Hadoop-compatible file systems and for scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for ``path``, so that it resolves to the same location everywhere."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden. A missing folder returns ``[]``."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_partition_folders(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains Hive-style ``<column>=<value>`` partition folders."""
    file_system, pattern = _get_fs_and_path(spark, f"{path}/*=*")
    return any(match.isDirectory() for match in file_system.globStatus(pattern) or [])


def get_total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Return the total size in bytes of the files under ``paths``, which may be glob patterns."""
    total_bytes = 0
    for path in paths:
        file_system, pattern = _get_fs_and_path(spark, path)
        matches = file_system.globStatus(pattern) or []
        total_bytes += sum(
            file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )
    return total_bytes


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    file_system, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{target_path.getParent()}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, usable as a folder or database name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver's JVM and therefore share its local file system."""
    return spark.sparkContext.master.split("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lakeworks-")
    return make_directory(spark, f"{root.rstrip('/')}/{generate_unique_name(label)}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder for intermediate results and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, falling back to zstd, which compresses better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. This truncates lineage and survives executor loss."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write to a Parquet table partitioned by ``columns``, overwriting only the partitions present in ``df``."""
    df.write.option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(
        path, mode="overwrite"
    )


def list_files(
    spark: SparkSession, paths: str | list[str], recursive: bool = True
) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` of non-empty files under ``paths`` without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(paths)
    )
    return files_df.select("path", "length", "modificationTime")
