"""From raw documents to packed training sequences: filter by quality, deduplicate, redact, pack.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns, including
any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakeworks.llm.jaccard_join import drop_near_duplicates
from lakeworks.llm.packing import pack_pieces
from lakeworks.llm.pii import redact_pii
from lakeworks.llm.quality import drop_low_quality, train_classifier
from lakeworks.llm.queries import (
    SEQUENCE_TOKENS,
    training_labels,
    build_training_pieces,
)
from lakeworks.sources.datasets import read_table
from lakeworks.sources.storage import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels. Predictions depend only on the text (null is treated as empty), so
    duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, train_classifier(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Rows with null or blank text are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = docs.withColumn("text", redact_pii("text"))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids`` and sequence position. Null text is treated as empty."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), f"{scratch_dir}/{name}")
    return df


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on the session configured by ``spark-submit`` and write the packed pieces to Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder")
    args = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
