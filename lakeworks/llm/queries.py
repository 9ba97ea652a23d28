"""Predefined reports that each run one operator, with production settings, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lakeworks.llm import chat, pii, spans, warc
from lakeworks.llm.byte_bpe import ByteBpe
from lakeworks.llm.embedding_dedup import embedding_duplicates
from lakeworks.llm.jaccard_join import find_near_duplicate_groups
from lakeworks.llm.packing import tokenize_and_split, pack_pieces
from lakeworks.llm.quality import is_held_out, predict_quality, train_classifier
from lakeworks.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, scan_secrets
from lakeworks.llm.tokenizing import TOKEN_ID_DTYPE, get_vocabulary_path
from lakeworks.sources.datasets import read_table
from lakeworks.sources.storage import create_scratch_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbors (cosine >= 0.93), connected component and keep flag."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each page's payload size, digest and revisit target, if any."""
    path = f"{create_scratch_folder(spark, 'web_archive')}/pages"
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        warc.field("Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        length("record").cast("long").alias("record_bytes"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding held-out documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the ``held_out`` documents' labels."""
    docs = read_table(spark, data_dir, "documents")
    score = predict_quality(
        "text", train_classifier(docs, training_labels(spark, data_dir))
    )
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""
    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return _build_span_report(
        scan_secrets(read_table(spark, data_dir, "documents")),
        pattern_spans,
        PATTERN_KINDS,
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated matches."""
    findings = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_pii_spans("text").alias("spans")
    )
    return _build_span_report(
        findings, F.filter("spans", lambda span: ~span["disguised"]), pii.PII_KINDS
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(spans.count_kind(col("base"), kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(col("base")), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = ByteBpe.from_ranks(get_vocabulary_path(BYTE_BPE_RANKS))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        (length("trip.ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a training sequence, each with a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs,
        get_vocabulary_path(PACKING_VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss text, parsed back from its training examples."""
    examples = chat.expand_replies(turns, keep_unanswered=True)
    conversations = examples.groupBy("conv_id").agg(
        chat.parse_turns(max_by("text", "n_turns")).alias("turns"),
        sort_array(
            collect_list(struct("n_turns", chat.extract_trained_text().alias("text")))
        ).alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join("replies.text", "")
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
