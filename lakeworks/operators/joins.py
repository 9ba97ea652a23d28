"""Join helpers that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeworks.operators.schemas import quoted

_SALT = "_salt"
_OTHER = "_other_"
_LOOKUP_TYPES = ("inner", "left", "left_semi", "left_anti")
# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is left to Spark's skew handling.
_MAX_HOT_KEYS = 1000
# A dimension key with fewer rows than this is cheap to process in a single task.
_CROWDED_KEY_ROWS = 10_000
# Bloom filter size in 64-bit words. This caps the broadcast size regardless of the number of keys.
_FILTER_WORDS = 2**19


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` so that Spark can always split skewed partitions. The columns of ``rows`` come first.

    Adaptive query execution (AQE) splits a skewed partition only if neither of the join's shuffles is shared, as one is
    when a plain join is adjacent to a ``groupBy`` on the same keys. Adding the key hash forces dedicated shuffles.
    """
    key_hash = _key_hash(rows, other, keys)
    joined = rows.withColumn(_SALT, key_hash).join(
        other.withColumn(_SALT, key_hash), [_SALT, *keys], how
    )
    return _reorder_columns(joined, rows.columns).drop(_SALT)


def skew_safe_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension``, salting any hot keys in ``rows``. The columns of ``rows`` come first.

    Uses a plain join if Spark would broadcast either side. Otherwise, one scan of the key columns finds the keys
    that would skew a partition. Their rows are salted across all partitions and their dimension rows are replicated
    for each salt value. The result does not depend on which keys are salted. ``key_source`` is an optional DataFrame
    with the same keys as ``rows`` that is cheaper to scan.
    """
    if how not in _LOOKUP_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_TYPES}, not {how!r}")
    plain_join = rows.join(dimension, list(keys), how)
    if not _is_shuffle_join(plain_join):
        return _reorder_columns(plain_join, rows.columns)
    num_partitions = _get_shuffle_partitions(rows)
    key_hash = _key_hash(rows, dimension, keys)
    hot_hashes = _find_hot_key_hashes(
        rows if key_source is None else key_source, key_hash
    )
    if not hot_hashes:
        return _join_on_hash(rows, dimension, keys, how)
    is_hot = key_hash.isin(list(hot_hashes))
    salted = rows.withColumn(
        _SALT,
        when(is_hot, pmod(_deterministic_salt(rows, keys), num_partitions)).otherwise(
            0
        ),
    )
    replicated = dimension.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0)))
    )
    return _join_on_hash(salted, replicated, keys, how)


def skew_safe_join_with_duplicates(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``skew_safe_join`` to a dimension that is not deduplicated and may have hot keys of its own.

    Those keys always match, so they are handled with an inner join whose sides are swapped to salt the dimension.
    """
    hot_keys = (
        _find_hot_dimension_keys(dimension, key)
        if _is_shuffle_join(rows.join(dimension, key, "left"))
        else []
    )
    if not hot_keys:
        return skew_safe_join(rows, dimension, [key], key_source=key_source)
    is_hot = col(key).isin(hot_keys).eqNullSafe(True)
    non_hot_joined = skew_safe_join(
        rows.filter(~is_hot), dimension.filter(~is_hot), [key], key_source=key_source
    )
    return non_hot_joined.unionByName(
        skew_safe_join(dimension.filter(is_hot), rows.filter(is_hot), [key], "inner")
    )


def flag_last_per_key(
    dimension: DataFrame, key: str, order_by: Sequence[str], flag: str
) -> DataFrame:
    """Drop null keys and set ``flag`` to true on exactly one row per key: the one with the highest ``order_by`` value.

    For a hot key, only the rows tied for the highest value are shuffled to a single task.
    """
    rows = dimension.filter(col(key).isNotNull())
    sort_key = struct(*order_by)
    is_below_max = lit(False)
    if hot_keys := _find_hot_dimension_keys(rows, key):
        max_per_key = (
            rows.filter(col(key).isin(hot_keys))
            .groupBy(key)
            .agg(F.max(sort_key).alias("_highest"))
        )
        rows = rows.join(broadcast(max_per_key), key, "left")
        is_below_max = (sort_key < col("_highest")).eqNullSafe(True)
    is_last = (
        row_number().over(Window.partitionBy(key).orderBy(*map(desc, order_by))) == 1
    )
    candidates = rows.filter(~is_below_max).select(
        *map(quoted, dimension.columns), is_last.alias(flag)
    )
    return candidates.union(
        rows.filter(is_below_max).select(*map(quoted, dimension.columns), lit(False))
    )


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a non-null predicate that is true for the ``key`` values ``skew_safe_join`` would salt in ``rows``."""
    key_hash = _key_hash(rows, rows, [key])
    return key_hash.isin(list(_find_hot_key_hashes(rows, key_hash)))


def split_by_bloom_filter(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates whose keys may be in ``lookup_df`` and rows whose keys definitely are not.

    A Bloom filter splits the rows without shuffling them, so only the candidates need an exact join or aggregation.
    Its size is fixed: many millions of lookup keys increase false positives, but there are never false negatives.
    Null is treated as a regular key value unless ``match_nulls`` is false, in which case null keys are never candidates.
    """
    key_hash = _key_hash(rows, lookup_df, keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, _FILTER_WORDS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    if not match_nulls:
        for key in keys:
            might_contain &= col(key).isNotNull()
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def _get_normalized_plan(rows: DataFrame) -> str:
    """Return the physical plan without expression and plan IDs, which change each time a query is planned."""
    return re.sub(
        r"(#|plan_id=)\d+",
        "",
        rows.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=rows).first()[0],
    )


def _is_shuffle_join(joined: DataFrame) -> bool:
    """Return whether Spark plans the last join as a shuffle join because neither side is small enough to broadcast."""
    strategy = re.search(
        r"BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin",
        _get_normalized_plan(joined),
    )
    return strategy is not None and strategy[0] != "BroadcastHashJoin"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], prefix: str = ""
) -> Column:
    """Hash the join keys after casting to common types, so that equal keys hash equally on both sides."""
    common_schema = rows.select(*keys).union(other.select(*keys)).schema
    return xxhash64(
        *(col(prefix + key.name).cast(key.dataType) for key in common_schema)
    )


def _join_on_hash(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the key hash and any salt first, so that Spark sorts by a number instead of IDs with long common prefixes.

    The hash appears only in the join condition. As a column, it would add eight incompressible bytes per shuffled row.
    """
    left_hash, right_hash = (
        _key_hash(rows, other, keys, prefix) for prefix in ("", _OTHER)
    )
    if _SALT in rows.columns:
        left_hash = left_hash.bitwiseXOR(col(_SALT))
        right_hash = right_hash.bitwiseXOR(col(_OTHER + _SALT))
    rename_map = {name: _OTHER + name for name in (_SALT, *keys)}
    join_conditions = [
        left_hash == right_hash,
        *(col(key) == col(rename_map[key]) for key in keys),
    ]
    joined = rows.join(other.withColumnsRenamed(rename_map), join_conditions, how)
    return _reorder_columns(joined, rows.columns).drop(_SALT, *rename_map.values())


def _reorder_columns(df: DataFrame, leading_columns: list[str]) -> DataFrame:
    return df.select(
        *map(
            quoted,
            leading_columns
            + [name for name in df.columns if name not in leading_columns],
        )
    )


@dataclass(frozen=True)
class _KeyScan:
    """Cache key for a DataFrame of key hashes. Instances with the same plan and source compare equal."""

    plan: str
    source: int
    hashes: DataFrame = field(compare=False)


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return estimated row counts by key hash, for keys with more than half the rows of an average partition."""
    hashes = rows.select(key_hash.alias("key"))
    source_hash = (
        hash(frozenset(files))
        if (files := hashes.inputFiles())
        else hashes.semanticHash()
    )
    total_rows, top_hashes = _get_frequent_hashes(
        _KeyScan(_get_normalized_plan(hashes), source_hash, hashes)
    )
    return {
        hash_value: count
        for hash_value, count in top_hashes
        if count * min(2 * _get_shuffle_partitions(rows), _MAX_HOT_KEYS) > total_rows
    }


@lru_cache(maxsize=64)
def _get_frequent_hashes(scan: _KeyScan) -> tuple[int, list]:
    """Return the row count and most frequent hashes. Results are cached so that each table and key is scanned once."""
    return scan.hashes.selectExpr(
        "count(*)", f"approx_top_k(key, {_MAX_HOT_KEYS})"
    ).first()


def _find_hot_dimension_keys(dimension: DataFrame, key: str) -> list:
    key_hash = _key_hash(dimension, dimension, [key])
    hot_hashes = [
        hash_value
        for hash_value, count in _find_hot_key_hashes(dimension, key_hash).items()
        if count >= _CROWDED_KEY_ROWS
    ]
    return [
        row[0]
        for row in dimension.filter(key_hash.isin(hot_hashes))
        .select(key)
        .dropna()
        .distinct()
        .collect()
    ]


def _deterministic_salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies across the rows of a key and, unlike ``rand()``, is stable across task retries.

    Only the first two non-key string or integer columns (usually IDs) are hashed, so that later filters can still be
    pushed down through the join to the scan. Falls back to the partition ID if there are no such columns.
    """
    salt_columns = [
        name
        for name, data_type in rows.dtypes
        if name not in keys and data_type in ("string", "int", "bigint")
    ]
    return (
        xxhash64(*map(quoted, salt_columns[:2]))
        if salt_columns
        else xxhash64(spark_partition_id())
    )


def get_distinct_keys(
    parents: DataFrame, parent_key: str, key: str | None = None
) -> DataFrame:
    """Return the distinct values of ``parent_key``, including null, aliased as ``key`` if given."""
    return parents.select(col(parent_key).alias(key or parent_key)).distinct()


def flag_orphans(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    parent_key: str | None = None,
    flag: str = "is_orphan",
) -> DataFrame:
    """Add a ``flag`` column, true where ``key`` is null or has no parent. Duplicate parents do not duplicate rows."""
    parent_keys = get_distinct_keys(parents, parent_key or key, key).withColumn(
        flag, lit(False)
    )
    return skew_safe_join(rows, parent_keys, [key]).withColumn(flag, col(flag).isNull())


def find_orphans(
    rows: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is null or has no matching parent."""
    return skew_safe_join(
        rows, get_distinct_keys(parents, parent_key or key, key), [key], "left_anti"
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its key that was valid at the start of its ``day``, or to nulls if none was.

    ``versions`` must have ``valid_from``, an exclusive or null ``valid_to``, and no overlaps within a key. Rows are
    read and shuffled once, and each is compared with its key's versions during the join. Versions that do not cover
    the start of any day are dropped, leaving at most one per key and day, and hot keys are salted across all partitions.
    ``day`` names a date column. See ``skew_safe_join`` for ``key_source``.
    """
    as_of_date = col(day)
    window = Window.partitionBy(key).orderBy("valid_from")
    lower_bound = _last_day_before("valid_from")
    upper_bound = _last_day_before("valid_to")
    # Extend each range to the next version, and the first to earlier or null dates, so each row matches exactly one.
    version_ranges = versions.filter(
        coalesce(lower_bound < upper_bound, lit(True))
    ).withColumns(
        {
            "_after": when(row_number().over(window) > 1, lower_bound),
            "_through": lead(lower_bound).over(window),
        }
    )
    joined = skew_safe_join(rows, version_ranges, [key], key_source=key_source)
    matched = joined.filter(_is_within(as_of_date, col("_after"), col("_through")))
    is_valid = as_of_date.isNotNull() & _is_within(as_of_date, lower_bound, upper_bound)
    version_columns = (
        when(is_valid, col(name)).alias(name)
        for name in versions.columns
        if name != key
    )
    return matched.select(*map(quoted, rows.columns), *version_columns)


def _last_day_before(time_column: str) -> Column:
    """Return the last date starting before ``time_column``. Comparing dates avoids costly casts to timestamp."""
    return expr(f"date({time_column} - INTERVAL 1 MICROSECOND)")


def _is_within(day: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Check ``lower_bound < day <= upper_bound``. A null bound is unbounded, and a null ``day`` sorts first."""
    return (lower_bound.isNull() | (lower_bound < day)) & coalesce(
        day <= upper_bound, lit(True)
    )
