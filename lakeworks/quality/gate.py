"""Quality gate applied to a processed batch before it is published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

# Batches whose quarantine rate exceeds this threshold are not published.
MAX_QUARANTINE_RATE = 0.5


def apply_quality_gate(
    metrics_df: DataFrame, max_quarantine_rate: float = MAX_QUARANTINE_RATE
) -> DataFrame:
    """Pass or fail each batch based on its ``input_rows``, ``quarantined_rows`` and ``output_rows``.

    Adds ``quarantine_rate``, ``gate_passed`` and ``gate_failure``, which holds the reason a batch failed: missing
    metrics, a quarantine rate above the threshold, or no output rows.
    """
    rate = when(col("input_rows") == 0, 0.0).otherwise(
        try_divide("quarantined_rows", "input_rows")
    )
    reason = (
        when(rate.isNull() | col("output_rows").isNull(), "missing_metrics")
        .when(rate > max_quarantine_rate, "quarantine_rate")
        .when(col("output_rows") == 0, "no_output")
    )
    return metrics_df.withColumns(
        {
            "quarantine_rate": rate,
            "gate_passed": reason.isNull(),
            "gate_failure": reason,
        }
    )
