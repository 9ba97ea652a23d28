"""Tests for the corpus pipeline stages on sample, edge-case and empty tables."""

import pytest
from pyspark.sql.functions import count, size

import corpus_pipeline
from lakeworks.llm.pii import find_pii_spans
from lakeworks.sources.datasets import read_table
from lakeworks.sources.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, length string, ids string"


def test_each_stage_transforms_previous_stage_output(spark, sample_tables, tmp_path):
    results = [read_table(spark, sample_tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1], sample_tables), str(tmp_path / name))
        )
    docs_df, filtered_df, deduped_df, redacted_df, packed_df = results
    assert (
        filtered_df.dtypes == deduped_df.dtypes == redacted_df.dtypes == docs_df.dtypes
    )

    labels_df = read_table(spark, sample_tables, "labels").join(
        filtered_df.selectExpr("doc_id", "1 AS kept"), "doc_id", "left"
    )
    retention_rates = dict(
        labels_df.groupBy("quality").agg(count("kept") / count("*")).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.15
    assert (
        deduped_df.count()
        == deduped_df.select("text").distinct().count()
        < filtered_df.select("text").distinct().count()
    )
    pii_doc_counts = [
        df.filter(size(find_pii_spans("text")) > 0).count()
        for df in (deduped_df, redacted_df)
    ]
    assert (
        pii_doc_counts == [redacted_df.subtract(deduped_df).count(), 0]
        and pii_doc_counts[0] > 0
    )
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), deduped_df.select("doc_id")
    )
    corpus_pipeline.main([sample_tables, str(tmp_path / "output")])
    end_to_end_df = spark.read.parquet(str(tmp_path / "output"))
    assert_rows(
        end_to_end_df.select("doc_id", "ids_crc32"),
        packed_df.select("doc_id", "ids_crc32"),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, frame, tmp_path, name, stage):
    frame("doc_id long, quality int", (None, None)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = frame(CORPUS_SCHEMA, *rows, rows[3], {}, {"text": "no id"})
    result_df = stage(spark, docs_df, str(tmp_path))
    if name == "packing":
        assert_rows(
            result_df.filter("piece = 0").select("doc_id"), docs_df.select("doc_id")
        )
    else:
        assert result_df.columns == docs_df.columns
        assert_rows(
            result_df.drop("n_chars"),
            (docs_df.distinct() if name == "near_duplicates" else docs_df).drop(
                "n_chars"
            ),
        )
    assert stage(spark, frame(CORPUS_SCHEMA), str(tmp_path)).isEmpty()
