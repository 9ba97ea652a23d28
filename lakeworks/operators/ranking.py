"""Global row numbering that avoids the single-partition shuffle of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lakeworks.sources.storage import materialize, create_scratch_folder

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_MAX_ROWS_PER_PARTITION = 2**33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers starting at 1, ordered by ``order_by``.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions. The
    sorted rows are materialized in between because recomputing them could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {
            "_range": spark_partition_id(),
            "_place": monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION,
        }
    )
    materialized_df = materialize(
        indexed_df, f"{create_scratch_folder(df.sparkSession, 'ranking')}/ranges"
    )
    partition_sizes = dict(materialized_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    return materialized_df.select(
        (offset + col("_place")).alias(output_column), *df.columns
    )
