"""Secret detection in text, using regexes for known formats and randomness tests for all other keys.

Every long token gets a p-value from the randomness tests. Among billions of tokens some ordinary ones look random
by chance, so the threshold is set over the whole corpus by the Benjamini-Hochberg procedure. Each length band has its
own threshold, since long words dominate the short bands and would otherwise reduce recall for keys of every length.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    transform,
    try_element_at,
)

from lakeworks.llm.randomness import run_randomness_tests
from lakeworks.llm.spans import find_in_texts, sort_spans
from lakeworks.sources.storage import materialize, create_scratch_folder

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Keywords used in credential assignments, and patterns for access key ids and hexadecimal keys.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_MIN_ASSIGNED_LENGTH = 6
_TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")
_TOKEN_PART = re.compile("[A-Za-z0-9]{20,}")
_BANDS_PER_DOUBLING = 3
# P-values are bucketed on a log2 scale, which bounds the size of the histogram used to compute the thresholds.
_STEPS_PER_HALVING, _LAST_STEP = 4, 240


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Scan each row's full ``text`` and return the ``keep`` columns with the secret ``spans`` (kind, start, end).

    Matches of each pattern kind are leftmost and non-overlapping, but spans of different kinds may overlap.
    The expected fraction of false positives among the ``random`` spans is at most about ``false_discovery_rate``.

    A null or empty text has no spans. Duplicate rows and null ids are scanned normally, a ``keep`` column named
    ``spans`` is replaced, and empty input returns no rows. The texts are read once and are never shuffled.
    """
    span_schema = "kind: string, start: int, end: int, p_value: double"
    candidate_spans = find_in_texts(
        _find_candidates,
        f"(?i:{_SECRET_KEYWORDS})|{_TOKEN.pattern}",
        "text",
        span_schema,
    )
    scanned = docs.withColumn("spans", candidate_spans).select(
        *(name for name in keep if name.lower() != "spans"), "spans"
    )
    candidates = materialize(
        scanned, f"{create_scratch_folder(docs.sparkSession, 'secret_scan')}/suspects"
    )
    thresholds = _compute_fdr_thresholds(
        candidates.select(explode("spans").alias("span")), false_discovery_rate
    )

    def is_secret(span: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | (
            _significance_bucket(span) >= try_element_at(thresholds, _length_band(span))
        )

    secrets = transform(
        F.filter("spans", is_secret), lambda span: span.dropFields("p_value")
    )
    return candidates.withColumn(
        "spans", sort_spans(secrets, (*PATTERN_KINDS, RANDOM_KIND))
    )


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, float | None]]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(), None
    for token in _TOKEN.finditer(text):
        for kind, pattern in _SECRET_PATTERNS.items():
            yield from (
                (kind, *match.span(), None)
                for match in pattern.finditer(text, *token.span())
            )
        results = {token.span(): run_randomness_tests(token[0])}
        if not token[0].isalnum() and (
            results[token.span()] is None or results[token.span()].p_value == 1
        ):
            # Test each part: a key may be embedded in a path or follow a prefix, making the full token look non-random.
            results = {
                part.span(): run_randomness_tests(part[0])
                for part in _TOKEN_PART.finditer(text, *token.span())
            }
        yield from (
            (RANDOM_KIND, *span, result.p_value)
            for span, result in results.items()
            if result
        )


def _length_band(span: Column) -> Column:
    return floor(log2(span["end"] - span["start"]) * _BANDS_PER_DOUBLING)


def _significance_bucket(span: Column) -> Column:
    """Return the log-scale bucket that the p-value rounds up to. Higher buckets hold smaller p-values."""
    return least(floor(-log2(span["p_value"]) * _STEPS_PER_HALVING), lit(_LAST_STEP))


def _compute_fdr_thresholds(candidates: DataFrame, fdr: float) -> Column:
    """Return a map from length band to its minimum significant bucket, omitting bands with no discoveries."""
    span = col("span")
    band_window = Window.partitionBy("band")
    n_tests = F.sum("count").over(band_window)
    rank = F.sum("count").over(band_window.orderBy(desc("evidence")))
    thresholds = (
        candidates.filter(span["kind"] == RANDOM_KIND)
        .groupBy(
            _length_band(span).alias("band"),
            _significance_bucket(span).alias("evidence"),
        )
        .count()
        .withColumn(
            "holds",
            F.pow(2, -col("evidence") / _STEPS_PER_HALVING) <= fdr * rank / n_tests,
        )
        .filter("holds")
        .groupBy("band")
        .agg(F.min("evidence"))
    )
    return create_map(
        *(lit(value) for row in thresholds.collect() for value in row)
    ).cast("map<long, long>")
