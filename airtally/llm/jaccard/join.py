"""Cluster near-duplicate documents by Jaccard similarity and deduplicate the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import text_digest, id_column, clean_text_column
from airtally.llm.jaccard.components import label_components
from airtally.llm.jaccard.prefixes import SimilarityConfig, profile_texts
from airtally.llm.jaccard.tiles import Seating, link_tiles
from airtally.llm.shuffling import (
    as_key_set,
    repartition_and_join,
    hash_partition_id,
    salted_join,
    force_shuffle_join,
    num_partitions_for,
)
from airtally.sources.folders import materialize

BLOCK_BYTES = 12 * 2**20


def _deduplicate_texts(texts: DataFrame, rows: DataFrame, parts: int) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id for each text.

    Duplicates are spread across all partitions before being dropped, which avoids skew.
    """
    partition_id = hash_partition_id(parts, "doc_id", "digest").alias("part")
    min_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first_flags = min_ids.select("*", partition_id, F.lit(True).alias("is_first"))
    flagged = repartition_and_join(
        texts.select("*", partition_id), first_flags, parts, keys=["doc_id", "digest"]
    )
    return (
        flagged.filter("is_first")
        .drop("is_first")
        .dropDuplicates(["part", "doc_id", "digest"])
    )


def _cluster_similar_texts(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, group`` component labels for texts with at least one near duplicate."""
    tiling = Seating.plan(candidates)

    def find_edges(assignments: DataFrame) -> DataFrame:
        return materialize(
            link_tiles(assignments, tiling.parts, candidates, similarity).hint(
                "rebalance"
            )
        )

    family_edges = find_edges(tiling.by_family(candidates))
    labeled = candidates.drop("shared").join(
        force_shuffle_join(label_components(family_edges)), "node", "left"
    )
    labeled = materialize(labeled.withColumn("group", F.coalesce("group", "node")))
    cross_group_edges = find_edges(tiling.by_keys(labeled, similarity))
    return label_components(family_edges.union(cross_group_edges))


def _assign_canonical_documents(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, head`` for each row.

    ``head`` holds the id and digest of the canonical document in the row's group.
    """
    texts = documents.select(id_column("doc_id"), clean_text_column().alias("text"))
    texts = texts.withColumn("digest", text_digest(F.col("text")))
    metadata = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    )
    num_partitions = num_partitions_for(
        metadata.agg(F.sum(F.col("size") + 64)).first()[0], block_bytes
    )

    profiles = profile_texts(
        _deduplicate_texts(texts, metadata, num_partitions), num_partitions, similarity
    )
    profiles = materialize(profiles.withColumn("node", F.monotonically_increasing_id()))
    groups = _cluster_similar_texts(profiles.filter("family IS NOT NULL"), similarity)

    doc_key = F.struct(F.isnull("doc_id").alias("is_nameless"), "doc_id", "digest")
    members = profiles.select("node", doc_key.alias("head")).join(
        force_shuffle_join(groups), "node"
    )
    canonical_by_group = members.groupBy("group").agg(F.min("head").alias("head"))
    canonical_by_node = salted_join(groups, canonical_by_group, "group", "node")
    canonical_by_text = profiles.join(
        force_shuffle_join(canonical_by_node), "node", "left"
    ).select("digest", "n_shingles", F.coalesce("head", doc_key).alias("head"))
    canonical_by_row = salted_join(
        metadata.drop("size"), canonical_by_text, "digest", "doc_id"
    )
    canonical_key = F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(doc_key)
    return canonical_by_row.withColumn("head", canonical_key)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each ``doc_id, text`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and compared as sets of 64-bit shingle
    hashes. A text shorter than the shingle width forms a single shingle. ``component_id`` is the
    smallest id in the connected component. Matching is exact: no match is missed or estimated.
    Each task needs about 12 times ``block_bytes`` of memory; larger blocks reduce shuffle volume.

    Exact duplicates are profiled once, and near duplicates are not compared once connected. A text
    that is null or has no words has no shingles and matches nothing. Rows with null or duplicate
    ids are processed normally; a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_canonical_documents(documents, similarity, block_bytes)
    return assignments.select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id")
    )


def _row_key(digest: Column) -> Column:
    return F.struct(id_column("doc_id"), digest.alias("digest")).alias("key")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties between rows with the same
    id and text are broken arbitrarily. The input is joined only against the keys of duplicates, so
    the text is not shuffled again as long as those keys are small enough to broadcast.
    """
    is_canonical = F.expr(
        "any(doc_id <=> head.doc_id AND digest = head.digest) AS is_head"
    )
    by_key = _assign_canonical_documents(documents, similarity, block_bytes).groupBy(
        _row_key(F.col("digest"))
    )
    key_counts = by_key.agg(is_canonical, F.count("*").alias("rows"))
    duplicate_keys = materialize(key_counts.filter("rows > 1 OR NOT is_head"))

    keyed = documents.select(
        _row_key(text_digest(clean_text_column())), F.struct("*").alias("row")
    )
    deduplicated = keyed.join(
        as_key_set(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("is_head").select("key")
    if not repeated_canonical_keys.isEmpty():
        canonical_copies = keyed.join(
            as_key_set(repeated_canonical_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(["key"]))
    return deduplicated.select("row.*")
