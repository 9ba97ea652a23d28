"""Helpers for text spans. A span has a kind and a half-open range of code points."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeworks.llm.arrow import apply_in_slices


def find_in_texts(
    matcher: Callable[[str], Iterable[tuple]],
    prefilter: str,
    text: Column | str,
    schema: str,
) -> Column:
    """Apply ``matcher`` to each text and return an array of structs with the given ``schema``; empty for null text.

    ``prefilter`` is an RE2 pattern that must match every text with a finding. All other texts are skipped.
    """
    result_type = f"array<struct<{schema}>>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def find_all(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(matcher(candidate)) if candidate else []
                for candidate in prefilter_texts(texts, prefilter)
            ],
            arrow_type,
        )

    return apply_in_slices(find_all, text, result_type)


def prefilter_texts(texts: pa.Array, pattern: str) -> list[str | None]:
    """Return the texts, replacing those that contain no match for the RE2 ``pattern`` with None."""
    match_mask = pc.match_substring_regex(texts, pattern).to_pylist()
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, match_mask)
    ]


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``, then by end."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"], kind_rank.alias("kind"), span["end"], span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
