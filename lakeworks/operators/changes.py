"""UPDATE, DELETE and MERGE as DataFrame transformations that return the updated table contents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from lakeworks.operators.schemas import quoted

# Flags updated and inserted rows so that they can be counted during the write.
CHANGED_COLUMN = "_changed"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true, and flag those rows in ``CHANGED_COLUMN``.

    As in SQL, the condition and all assignments are evaluated against the original row, and column types are preserved.
    """
    unknown_columns = sorted(set(assignments) - set(df.columns))
    if unknown_columns:
        raise ValueError(f"Cannot assign to unknown columns {unknown_columns}")
    update_exprs = {
        name: when(condition, value.cast(df.schema[name].dataType)).otherwise(col(name))
        for name, value in assignments.items()
    }
    return df.withColumns({**update_exprs, CHANGED_COLUMN: condition.eqNullSafe(True)})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def source_is_newer(*columns: str) -> Column:
    """Return a merge condition that is true if the source row is strictly greater on ``columns``. Nulls sort first."""
    source, target = (
        struct(*(f"{side}.{name}" for name in columns)) for side in ("source", "target")
    )
    return source > target


def merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], **merge_options
) -> DataFrame:
    """Upsert with ``upsert_rows``, failing the job if the source has duplicate non-null keys."""
    return upsert_rows(target, assert_unique_keys(source, keys), keys, **merge_options)


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, failing the job on a duplicate non-null key. Needs no shuffle after a ``groupBy``."""
    keys_sql = ", ".join(map(quoted, keys))
    # Salt null keys with the partition ID so that they are not all shuffled to one task.
    salted = source.selectExpr(
        "*", f"if({_non_null_keys_predicate(keys)}, 0, spark_partition_id()) AS _spread"
    )
    numbered = salted.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {keys_sql}, _spread ORDER BY true) AS _nth",
    )
    error_sql = f"concat('The merge source holds this key more than once: ', to_json(struct({keys_sql})))"
    return numbered.filter(
        f"assert_true(_nth = 1 OR NOT ({_non_null_keys_predicate(keys)}), {error_sql}) IS NULL"
    ).drop("_spread", "_nth")


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update_when: Column | None = None,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Update matched target rows, insert unmatched source rows, and flag both in ``CHANGED_COLUMN``.

    ``update_when`` restricts the updates and references columns as ``target.x`` and ``source.x``. The column lists
    default to all source columns. Other target columns are preserved on update and null on insert. Source nulls
    overwrite target values. Null keys never match, and non-null source keys must be unique.

    Unlike a single full outer join, these joins let Spark broadcast a small source and split hot keys in the target.
    Pass ``matched_keys``, the keys present on both sides, to save a scan if they are already available.
    """
    unknown_columns = sorted(set(source.columns) - set(target.columns))
    if unknown_columns and (update_columns is None or insert_columns is None):
        raise ValueError(
            f"The target lacks the source columns {unknown_columns}; add them or list the columns to merge"
        )
    columns_to_update = source.columns if update_columns is None else update_columns

    def build_merge_expr(name: str, data_type: str) -> str:
        old = f"target.{quoted(name)}"
        new = f"CAST(source.{quoted(name)} AS {data_type})"
        return (
            f"if({CHANGED_COLUMN}, {new}, {old}) AS {quoted(name)}"
            if name in columns_to_update
            else old
        )

    should_update = col(f"source.{quoted(keys[0])}").isNotNull()
    if update_when is not None:
        should_update &= update_when.eqNullSafe(True)
    join_condition = expr(
        " AND ".join(f"target.{key} = source.{key}" for key in map(quoted, keys))
    )
    merged_rows = (
        target.filter(_non_null_keys_predicate(keys))
        .alias("target")
        .join(source.alias("source"), join_condition, "left")
        .withColumn(CHANGED_COLUMN, should_update)
        .selectExpr(
            *(build_merge_expr(*column) for column in target.dtypes), CHANGED_COLUMN
        )
    )
    null_key_rows = target.filter(f"NOT ({_non_null_keys_predicate(keys)})").withColumn(
        CHANGED_COLUMN, lit(False)
    )
    if matched_keys is None:
        matched_keys = target.select(*keys).join(source, list(keys), "semi").distinct()
    unmatched_rows = source.filter(_non_null_keys_predicate(keys)).join(
        matched_keys, list(keys), "anti"
    )
    inserts = as_inserts(
        unmatched_rows.unionByName(
            source.filter(f"NOT ({_non_null_keys_predicate(keys)})")
        ),
        target,
        insert_columns,
    )
    return merged_rows.union(null_key_rows).union(inserts)


def as_inserts(
    df: DataFrame, target: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast rows to the target schema and flag them in ``CHANGED_COLUMN``. ``columns`` limits the columns copied."""
    columns_to_insert = df.columns if columns is None else columns
    cast_exprs = (
        f"CAST({quoted(name) if name in columns_to_insert else 'NULL'} AS {data_type})"
        for name, data_type in target.dtypes
    )
    return df.selectExpr(*cast_exprs, "true").toDF(*target.columns, CHANGED_COLUMN)


def _non_null_keys_predicate(keys: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
