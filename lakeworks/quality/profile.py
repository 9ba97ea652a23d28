"""Low-cost data profiling with fixed-size sketches, for exploring a table before setting exact tests or thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports only some types and would ignore empty strings.
    """
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Return the approximate distinct count from a sketch.

    The estimate from an unmerged sketch depends on insertion order. Merging the sketch with itself makes the
    estimate deterministic regardless of duplicates, row order or partitioning.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def profile_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            distinct_estimate(distinct_sketch(col(name))).alias("approx_distinct"),
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_amounts(
    df: DataFrame,
    group_column: str,
    amount_column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute each group's non-null amount count and approximate quantiles. Quantiles are not interpolated."""
    estimates = percentile_approx(
        amount_column, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(col(amount_column).isNotNull())
        .groupBy(group_column)
        .agg(count("*").alias("amount_count"), estimates.alias("_estimates"))
        .withColumns(
            {name: col("_estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("_estimates")
    )
