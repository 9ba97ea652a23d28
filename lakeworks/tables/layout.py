"""Compaction and clustering, which change a table's file layout but not its data. The old version stays readable."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from lakeworks.operators.changes import CHANGED_COLUMN
from lakeworks.sources.storage import list_files, get_total_bytes
from lakeworks.tables.versioned import Version, VersionedTable, get_folder_name

TARGET_FILE_BYTES = 128 * 1024**2
MIN_TARGET_FILE_BYTES = 4 * 1024**2
# Aim for at least this many files even in smaller tables, to allow parallel reads and file skipping.
MIN_FILES = 8


class CompactionResult(NamedTuple):
    """The number of data files before and after a compaction."""

    files_before: int
    files_after: int


def _target_file_count(total_bytes: int, target_file_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / target_file_bytes))


def _get_folder_sizes(table: VersionedTable, version: Version) -> list[Row]:
    """Return the ``name``, number of ``files`` and total ``size`` in bytes of each data folder."""
    files_df = list_files(table.spark, table.paths(version.folders))
    by_folder = files_df.groupBy(get_folder_name("path").alias("name"))
    return by_folder.agg(
        count("*").alias("files"), F.sum("length").alias("size")
    ).collect()


def compact(
    table: VersionedTable, target_file_bytes: int | None = None
) -> CompactionResult:
    """Compact files that average under half the target size into roughly target-sized files, without a shuffle.

    Folders of large files are skipped where possible, so compacting a growing table only rewrites new data.
    The default target scales with the table size, up to ``TARGET_FILE_BYTES``.
    """
    folders = _get_folder_sizes(table, table.version())
    files_before = sum(folder.files for folder in folders)
    if target_file_bytes is None:
        bytes_per_file = sum(folder.size for folder in folders) // MIN_FILES
        target_file_bytes = min(
            max(bytes_per_file, MIN_TARGET_FILE_BYTES), TARGET_FILE_BYTES
        )
    small_file_folders = [
        folder
        for folder in folders
        if folder.size / folder.files < target_file_bytes / 2
    ]
    for candidates in (small_file_folders, folders):
        num_files = sum(folder.files for folder in candidates)
        total_bytes = sum(folder.size for folder in candidates)
        if num_files > 1 and total_bytes / num_files < target_file_bytes / 2:
            folder_names = {folder.name for folder in candidates}
            df = table.read_folders(folder_names).coalesce(
                _target_file_count(total_bytes, target_file_bytes)
            )
            new_version = table.rewrite(
                folder_names, df.withColumn(CHANGED_COLUMN, lit(False)), "COMPACT"
            )
            return CompactionResult(
                files_before,
                list_files(table.spark, table.paths(new_version.folders)).count(),
            )
    return CompactionResult(files_before, files_before)


def cluster(
    table: VersionedTable,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Version:
    """Range-partition and sort the table by ``columns``, so that filters on them can skip most files.

    Any two files overlap on at most one clustering key value. The source partition ID is the tiebreaker,
    so a skewed key is spread over several files instead of overloading one task.
    """
    version = table.version()
    total_bytes = get_total_bytes(table.spark, table.paths(version.folders))
    df = table.read().withColumn("_origin", spark_partition_id())
    num_files = max(_target_file_count(total_bytes, target_file_bytes), MIN_FILES)
    partitioned_df = df.repartitionByRange(num_files, *columns, "_origin")
    return table.overwrite(
        partitioned_df.drop("_origin").sortWithinPartitions(*columns), "CLUSTER"
    )
