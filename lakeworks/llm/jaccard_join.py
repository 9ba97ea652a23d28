"""An exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Deduplicate identical texts into a single node.
2. Prune texts with too many exclusive shingles (found in no other text) to meet the threshold.
3. Compute signatures for the rest, and index each text under just enough of its rarest signatures to guarantee full
   recall (prefix filtering). This keeps boilerplate shared by many documents from generating candidate pairs.
4. Group texts into blocks by signature. Each block is keyed by its hub, the text with the fewest exclusive shingles.
   Near-duplicates share many signatures but few hubs, so blocks with the same hub are merged.
5. Verify the pairs in each block exactly, unless their exclusive shingles or hub overlaps rule out a match.

None of these steps introduces false negatives. In all functions here, ``docs`` has ``doc_id`` and ``text`` columns and
must be deterministic because it is read more than once. A null or blank text has no shingles and matches nothing, not
even its duplicates. Each row is matched on its own text, even if its id is null or duplicated. Empty input produces
empty output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    asc_nulls_first,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from lakeworks.llm.arrow import session_settings
from lakeworks.llm.linkage import find_connected_components, with_components
from lakeworks.llm.partenum import PARTS_PER_GROUP, PartEnum
from lakeworks.llm.set_tiles import (
    find_similar_pairs,
    jaccard_margin,
    meets_jaccard_threshold,
    find_spanning_edges,
)
from lakeworks.llm.shingles import count_exclusive_shingles, has_words, shingle_set
from lakeworks.operators.joins import splittable_join
from lakeworks.operators.schemas import quoted
from lakeworks.sources.storage import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JaccardJoinResult(NamedTuple):
    """The output tables of ``jaccard_join``.

    ``members`` maps each ``doc_id`` to a ``text_id``, the smallest id among the documents with identical text.
    ``pairs`` has one row (``text_a``, ``text_b``, ``jaccard``) per pair of distinct texts that meets the threshold.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> JaccardJoinResult:
    """Find all pairs of distinct texts whose Jaccard similarity is at least ``threshold``.

    Clusters of near-duplicates produce many pairs; ``find_near_duplicate_groups`` avoids enumerating them.
    """
    output_folder = create_scratch_folder(docs.sparkSession, "jaccard_links")
    with _temp_workspace(docs.sparkSession) as folder:
        index = _JaccardIndex.build(docs, threshold, width, folder)
        hubs = index.blocks.selectExpr(
            "block", "block AS node", "hub_size AS size"
        ).distinct()
        pairs = find_similar_pairs(
            index.blocks.select(*hubs.columns).union(hubs),
            index.linkable,
            index.threshold,
        ).distinct()
        for side in ("a", "b"):
            pairs = splittable_join(
                pairs,
                index.sets.selectExpr(f"node AS {side}", f"first_id AS text_{side}"),
                [side],
            )
        sorted_ids = sort_array(array("text_a", "text_b"))
        canonical_pairs = pairs.select(
            sorted_ids[0].alias("text_a"), sorted_ids[1].alias("text_b"), "jaccard"
        )
        members = splittable_join(index.members, index.sets, ["digest"])
        return JaccardJoinResult(
            materialize(
                members.selectExpr("doc_id", "coalesce(first_id, doc_id) AS text_id"),
                f"{output_folder}/members",
            ),
            materialize(canonical_pairs, f"{output_folder}/pairs"),
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    with _temp_workspace(docs.sparkSession) as folder:
        index = _JaccardIndex.build(docs, threshold, width, folder)
        texts = index.grouped_texts()
        component_ids = texts.groupBy("group").agg(F.min("first_id").alias("name"))
        joined = splittable_join(
            index.members, splittable_join(texts, component_ids, ["group"]), ["digest"]
        )
        result = joined.selectExpr(
            "doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(name, doc_id) AS component_id",
        )
        return materialize(
            result,
            f"{create_scratch_folder(docs.sparkSession, 'near_duplicates')}/groups",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group and all rows without words.

    All columns are preserved. Null ids sort last, and ties on id are broken by the remaining column values.
    """
    with _temp_workspace(docs.sparkSession) as folder:
        first_digest = min_by(
            "digest", struct(isnull("first_id"), "first_id", "digest")
        ).alias("digest")
        digests = (
            _JaccardIndex.build(docs, threshold, width, folder)
            .grouped_texts()
            .groupBy("group")
            .agg(first_digest)
        )
        canonical_digests = materialize(
            digests,
            f"{create_scratch_folder(docs.sparkSession, 'near_duplicates')}/kept",
        )
    tiebreaker = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    first_row = min_by(
        struct(*map(quoted, docs.columns)),
        struct(isnull("doc_id"), "doc_id", tiebreaker),
    )
    is_nonblank = has_words(col("text"))
    unique_docs = (
        docs.filter(is_nonblank)
        .groupBy(_compute_text_digest().alias("digest"))
        .agg(first_row.alias("row"))
    )
    return (
        unique_docs.join(canonical_digests, "digest", "semi")
        .select("row.*")
        .union(docs.filter(~is_nonblank))
    )


@contextmanager
def _temp_workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables, cleaning up shuffle files as each table is materialized."""
    with session_settings(spark, {_SHUFFLE_CLEANUP_CONF: True}), temporary_folder(
        spark, "signatures"
    ) as folder:
        yield folder


def _compute_text_digest() -> Column:
    return when(has_words(col("text")), unhex(sha2("text", 256)))


@dataclass(frozen=True)
class _JaccardIndex:
    """The intermediate tables of one join, materialized under ``folder``.

    ``members`` has each row's ``doc_id`` and text ``digest``. ``sets`` has one row per digest, with its ``node`` id,
    ``first_id``, ``size``, exclusive shingle count (``private``) and, unless it was pruned, its ``shingles``.
    ``blocks`` lists the non-hub nodes of each ``block``; ``may_reach_hub`` flags those that could match the hub.
    """

    threshold: Fraction
    folder: str
    members: DataFrame
    sets: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, min_similarity: float, width: int, folder: str
    ) -> Self:
        if not 0 < min_similarity <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {min_similarity}"
            )
        threshold = Fraction(min_similarity).limit_denominator(10**6)
        hashed = docs.select(
            "doc_id",
            "text",
            _compute_text_digest().alias("digest"),
            octet_length("text").alias("bytes"),
        )
        members = materialize(hashed.drop("text"), f"{folder}/members")
        unique_digests = (
            members.dropna(subset="digest")
            .groupBy("digest", "bytes")
            .agg(F.min("doc_id").alias("first_id"))
        )
        nodes = materialize(
            unique_digests.withColumn("node", monotonically_increasing_id()),
            f"{folder}/nodes",
        )

        # Both consumers of this DataFrame reuse the same deduplication shuffle.
        texts = (
            hashed.dropna(subset="digest")
            .groupBy("digest")
            .agg(any_value("text").alias("text"))
        )
        exclusive_counts = count_exclusive_shingles(
            texts.join(nodes, "digest"),
            width,
            nodes.agg(F.sum("bytes")).first()[0] or 0,
        )
        nodes_with_counts = nodes.join(exclusive_counts, "node", "left").fillna(
            {"private": 0}
        )
        # Upper bound on similarity: a text's best possible match consists of exactly its non-exclusive shingles.
        can_match = meets_jaccard_threshold(
            threshold, expr("size - private"), expr("size + size - private")
        )
        shingled = (
            texts.join(nodes_with_counts, "digest")
            .select(
                "digest",
                "node",
                "first_id",
                "private",
                shingle_set("text", width).alias("shingles"),
            )
            .withColumn("size", size("shingles").cast("long"))
            .withColumn("shingles", when(can_match, col("shingles")))
        )
        sets = materialize(shingled, f"{folder}/sets")
        postings = materialize(_build_postings(sets, threshold), f"{folder}/postings")
        return cls(
            threshold,
            folder,
            members,
            sets,
            materialize(_build_blocks(postings, threshold), f"{folder}/blocks"),
        )

    @property
    def linkable(self) -> DataFrame:
        """The rows of ``sets`` that were not pruned and still have their shingles."""
        return self.sets.filter("shingles IS NOT NULL")

    def grouped_texts(self) -> DataFrame:
        """Return ``sets`` without shingles, adding each text's connected component as ``group``.

        Each text is first compared only with its hubs, which connects a cluster of near-duplicates in linear time.
        After that, only texts outside the largest component of a block can still change the result.
        """
        overlaps = materialize(self._overlaps_with_hubs(), f"{self.folder}/overlaps")
        matches_hub = meets_jaccard_threshold(
            self.threshold, col("overlap"), expr("size + hub_size")
        )
        hub_edges = overlaps.filter(matches_hub).selectExpr("block AS a", "node AS b")
        components = find_connected_components(hub_edges, f"{self.folder}/first_groups")
        unresolved = materialize(
            _filter_multi_component_blocks(with_components(overlaps, components)),
            f"{self.folder}/mixed",
        )
        candidates = materialize(
            _filter_multi_component_blocks(
                _prune_by_overlap_bound(unresolved, self.threshold)
            ),
            f"{self.folder}/unsettled",
        )
        spanning_edges = find_spanning_edges(
            candidates.select("block", "node", "size", "asks"),
            self.linkable,
            self.threshold,
        )
        components = find_connected_components(
            hub_edges.union(spanning_edges), f"{self.folder}/groups"
        )
        return with_components(self.sets.drop("shingles"), components)

    def _overlaps_with_hubs(self) -> DataFrame:
        """Return ``blocks`` with each member's shingle ``overlap`` with its hub, or null if the two cannot match."""
        pairs = self.blocks.filter("may_reach_hub")
        for join_key in ("block", "node"):
            sets = self.linkable.selectExpr(
                f"node AS {join_key}", f"shingles AS {join_key}_set"
            )
            pairs = splittable_join(pairs, sets, [join_key], "inner")
        overlap = size(array_intersect("block_set", "node_set")).cast("long")
        overlaps = pairs.select(*self.blocks.columns, overlap.alias("overlap"))
        return overlaps.unionByName(
            self.blocks.filter("NOT may_reach_hub"), allowMissingColumns=True
        )


def _filter_multi_component_blocks(members: DataFrame) -> DataFrame:
    """Keep blocks that span multiple components, flagging members outside the largest one as probes (``asks``)."""
    multi_component_blocks = (
        members.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(
            count("*").alias("groups"),
            F.max(struct("count", "group"))["group"].alias("largest"),
        )
        .filter("groups > 1")
    )
    flagged = splittable_join(
        members, multi_component_blocks, ["block"], "inner"
    ).withColumn("asks", expr("group != largest"))
    return flagged.drop("groups", "largest")


def _prune_by_overlap_bound(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the probes (``asks``) and any other members that could match a probe in their block.

    The overlap of two texts is at most one's overlap with the hub plus the other's non-exclusive shingles outside it.
    """
    hub_margin = jaccard_margin(
        threshold, expr("coalesce(overlap, size - private)"), col("size")
    )
    non_hub_margin = jaccard_margin(
        threshold, expr("size - private - coalesce(overlap, 0)"), col("size")
    )
    max_margins = (
        members.filter("asks")
        .groupBy("block")
        .agg(F.max(hub_margin).alias("inside"), F.max(non_hub_margin).alias("beyond"))
    )
    can_match = least(col("inside") + non_hub_margin, col("beyond") + hub_margin) >= 0
    return (
        splittable_join(members, max_margins, ["block"])
        .filter(col("asks") | can_match)
        .select(*members.columns)
    )


def _build_blocks(postings: DataFrame, threshold: Fraction) -> DataFrame:
    hubs = postings.groupBy("signature").agg(
        F.min(struct("private", "node", "size")).alias("hub")
    )
    # Any candidate sharing a signature adds at least as many exclusive shingles to the union as its hub would.
    can_match = meets_jaccard_threshold(
        threshold, expr("size - private"), expr("size + size - private + hub.private")
    )
    max_overlap = expr("least(size - private, hub.size - hub.private)")
    return (
        splittable_join(postings, hubs, ["signature"])
        .filter(expr("node != hub.node") & can_match)
        .withColumn(
            "may_reach_hub",
            meets_jaccard_threshold(threshold, max_overlap, expr("size + hub.size")),
        )
        .selectExpr(
            "hub.node AS block",
            "hub.size AS hub_size",
            "node",
            "size",
            "private",
            "may_reach_hub",
        )
        .distinct()
    )


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index over each set's rarest signatures (prefix filtering).

    The prefix grows until changing all of its signatures takes more differing shingles than a match can have. One
    difference can change all but one of a group's signatures, and a second can change the last. All sets use the same
    signature order, so the rarest signature that two similar sets share appears in the postings of both.
    """
    signatures = inline(PartEnum(threshold).signatures("shingles"))
    node_signatures = sets.filter("shingles IS NOT NULL").select(
        "node", "size", "private", signatures
    )
    shared_signatures = (
        node_signatures.groupBy("signature")
        .agg(count("*").alias("signers"))
        .filter("signers > 1")
    )
    rarest_first = asc_nulls_first("signers"), "signature"
    rank_in_group = row_number().over(
        Window.partitionBy("node", "band", "group").orderBy(*rarest_first)
    )
    prefix_window = (
        Window.partitionBy("node", "band")
        .orderBy(*rarest_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        splittable_join(node_signatures, shared_signatures, ["signature"])
        .repartition("node", "band")
        .withColumn("cost", rank_in_group.isin(1, PARTS_PER_GROUP).cast("int"))
        .withColumn("cost_before", F.sum("cost").over(prefix_window) - col("cost"))
        .filter("cost_before <= tolerance AND signers IS NOT NULL")
        .select("signature", "node", "size", "private")
    )
