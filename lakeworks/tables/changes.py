"""UPDATE, DELETE, MERGE, incremental loads and SCD Type 2 snapshots on versioned tables.

Each operation is atomic and rewrites only the folders that may contain affected rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit

from lakeworks.operators.changes import (
    CHANGED_COLUMN,
    as_inserts,
    delete_where,
    upsert_rows,
    assert_unique_keys,
    update_where,
)
from lakeworks.operators.history import apply_scd2_snapshot, create_open_versions
from lakeworks.operators.joins import (
    get_distinct_keys,
    find_orphans,
    split_by_bloom_filter,
)
from lakeworks.sources.storage import (
    materialize,
    get_compression_codec,
    temporary_folder,
)
from lakeworks.tables.versioned import SETTLED, Version, VersionedTable, get_folder_name


def update_table(
    table: VersionedTable, condition: Column, assignments: Mapping[str, Column]
) -> Version:
    """Apply ``assignments`` to the rows matching ``condition``. ``rows_affected`` counts the updated rows."""
    folders = _find_matching_folders(table, condition)
    return table.rewrite(
        folders,
        update_where(table.read_folders(folders), condition, assignments),
        "UPDATE",
    )


def delete_from(table: VersionedTable, condition: Column) -> Version:
    """Delete the rows matching ``condition``. ``rows_affected`` counts the deleted rows."""
    folders = _find_matching_folders(table, condition)
    return table.rewrite(
        folders, delete_where(table.read_folders(folders), condition), "DELETE"
    )


def delete_by_keys(table: VersionedTable, keys_df: DataFrame, key: str) -> Version:
    """Delete every row whose ``key`` occurs in ``keys_df``. As with SQL's IN, null keys never match."""
    with temporary_folder(table.spark, "delete") as scratch_path:
        matched_keys_df, folders = _find_existing_keys(
            table,
            materialize(get_distinct_keys(keys_df, key), f"{scratch_path}/listed"),
            scratch_path,
        )
        return table.rewrite(
            folders,
            find_orphans(table.read_folders(folders), matched_keys_df, key),
            "DELETE",
        )


def merge_into(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    *,
    batch_id: str | None = None,
    in_one_folder: bool = False,
    **clauses,
) -> Version:
    """Merge ``source`` into the table, creating it if absent. ``clauses`` are passed to ``upsert_rows``.

    The batch is materialized first so that Spark knows its size and can broadcast a small one instead of shuffling the
    table. Only folders containing matched keys are rewritten, unless ``in_one_folder`` requires a full rewrite into a
    single folder. If ``batch_id`` matches the last committed batch, the call is a replay and does nothing.
    """
    latest_version = table.latest()
    validated_df = assert_unique_keys(source, keys)
    if table.has_taken(batch_id):
        return latest_version
    if latest_version is None:
        return table.overwrite(
            as_inserts(validated_df, source, clauses.get("insert_columns")),
            "MERGE",
            batch_id,
        )
    with temporary_folder(table.spark, "merge") as scratch_path:
        batch_df = materialize(
            validated_df, f"{scratch_path}/batch", get_compression_codec(table.spark)
        )
        if in_one_folder:
            return table.overwrite(
                _merge_full_table(table.read(), batch_df, keys, **clauses),
                "MERGE",
                batch_id,
            )
        matched_keys_df, folders = _find_existing_keys(
            table, batch_df.select(*keys), scratch_path
        )
        merged_df = upsert_rows(
            table.read_folders(folders),
            batch_df,
            keys,
            matched_keys=matched_keys_df,
            **clauses,
        )
        return table.rewrite(folders, merged_df, "MERGE", batch_id)


def _merge_full_table(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], **clauses
) -> DataFrame:
    """Apply ``upsert_rows`` to a whole table, using Bloom filters so that unmatched rows can bypass the joins."""
    target_candidates_df, unchanged_df = split_by_bloom_filter(
        target_df, batch_df, keys
    )
    batch_candidates_df, new_df = split_by_bloom_filter(
        batch_df, target_candidates_df, keys
    )
    # Target keys absent from the batch cannot suppress an insert, so there is no need to rescan it to exclude them.
    merged_df = upsert_rows(
        target_candidates_df,
        batch_candidates_df,
        keys,
        matched_keys=target_candidates_df.select(*keys).distinct(),
        **clauses,
    )
    inserts_df = as_inserts(new_df, target_df, clauses.get("insert_columns"))
    return merged_df.union(unchanged_df.withColumn(CHANGED_COLUMN, lit(False))).union(
        inserts_df
    )


def _find_matching_folders(table: VersionedTable, condition: Column) -> list[str]:
    """Return the folders with rows matching ``condition``. The scan uses column pruning and predicate pushdown."""
    return (
        table.read()
        .filter(condition)
        .select(collect_set(get_folder_name("_metadata.file_path")))
        .first()[0]
    )


def _find_existing_keys(
    table: VersionedTable, keys_df: DataFrame, scratch_path: str
) -> tuple[DataFrame, set[str]]:
    """Return the given keys that exist in the table and the folders containing them, scanning the key columns once."""
    target_df = table.read().select(
        *keys_df.columns, col("_metadata.file_path").alias("_file")
    )
    observation = Observation()
    matches_df = target_df.join(keys_df, keys_df.columns, "semi").select(
        *keys_df.columns, get_folder_name("_file").alias("_folder")
    )
    matched_keys_df = (
        matches_df.distinct()
        .observe(observation, collect_set("_folder").alias("folders"))
        .drop("_folder")
    )
    return materialize(matched_keys_df, f"{scratch_path}/matched"), set(
        observation.get["folders"]
    )


def get_high_water_mark(table: VersionedTable, column: str) -> Column | None:
    """Return the maximum stored value of ``column``, or None if there is none.

    The value is a literal, so a filter on it can be pushed down to the source scan to skip files of older rows.
    """
    latest_version = table.latest()
    max_value = (
        table.read().agg(F.max(column).cast("string")).first()[0]
        if latest_version
        else None
    )
    return (
        None
        if max_value is None
        else lit(max_value).cast(latest_version.schema[column].dataType)
    )


def load_increment(
    table: VersionedTable,
    df: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    *,
    in_one_folder: bool = False,
) -> Version:
    """Merge the rows strictly above the high-water mark of ``column``, reduced to one per key by ``transform``.

    Without a high-water mark, a full load overwrites the table. Reruns are idempotent in both cases.
    """
    high_water_mark = get_high_water_mark(table, column)
    if high_water_mark is None:
        return table.overwrite(transform(df))
    return merge_into(
        table,
        transform(df.filter(col(column) > high_water_mark)),
        keys,
        in_one_folder=in_one_folder,
    )


def apply_snapshot(
    table: VersionedTable,
    snapshot_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    snapshot_time: Column,
) -> Version:
    """Apply a snapshot with one row per key to an SCD Type 2 table, creating the table if absent.

    Closed versions are written once, to a folder that later snapshots neither read nor rewrite.
    """
    latest_version = table.latest()
    if latest_version is None:
        return table.overwrite(
            create_open_versions(snapshot_df, key, snapshot_time), "SNAPSHOT"
        )
    history_df = apply_scd2_snapshot(
        table.read_folders(latest_version.unsettled_folders),
        snapshot_df,
        key,
        tracked_columns,
        snapshot_time,
    )
    return table.rewrite(
        latest_version.unsettled_folders,
        history_df.withColumn(SETTLED, isnotnull("valid_to")),
        "SNAPSHOT",
    )
