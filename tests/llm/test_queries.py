"""Tests that compare corpus reports on the sample tables with reference SQL or regex patterns."""

import hashlib

import pytest

from lakeworks.llm import queries, queries_sql
from lakeworks.sources.datasets import read_table
from tests.llm import test_pii, test_secret_scan
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "name", ["embedding_near_duplicates", "page_archive_report", "text_near_duplicates"]
)
def test_report_matches_reference_sql(spark, sample_tables, name):
    result = getattr(queries, name)(spark, sample_tables).drop("record_bytes")
    assert_matches_sql(result, sample_tables, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.pii_findings, test_pii.plain_spans),
        (queries.secret_findings, test_secret_scan.plain_spans),
    ],
)
def test_findings_match_reference_patterns_without_false_positives(
    spark, sample_tables, query, plain_spans
):
    report = query(spark, sample_tables)
    kinds = [
        name.removeprefix("n_") for name in report.columns if name.startswith("n_")
    ]

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = plain_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans).encode()
        )
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            digest.hexdigest(),
            bool(spans),
        )

    docs = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        report.withColumn("spans", report["spans"] != ""),
        [build_expected_row(*doc) for doc in docs],
    )
