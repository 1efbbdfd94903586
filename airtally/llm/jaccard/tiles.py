"""Partition candidate texts into bounded-size tiles and find matches within each tile.

A tile emits only edges that merge two groups, rather than all matching pairs. Tiling runs in two
passes. The first, by MinHash family, connects most of a large near-duplicate group in linear time.
The second, by prefix key, finds all remaining edges and only compares texts in different groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import flatten_bytes, lengths_to_offsets, spans
from airtally.llm.jaccard.prefixes import SimilarityConfig
from airtally.llm.shuffling import (
    repartition_by_part,
    hash_partition_id,
    salted_join,
    force_shuffle_join,
    num_partitions_for,
)
from airtally.sources.folders import materialize

# A text's weight is its shingle count plus this overhead, so weight also bounds texts per slice.
TEXT_WEIGHT = 256
MIN_SLICE_WEIGHT = 2**14
MAX_SLICE_WEIGHT = 2**20


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + TEXT_WEIGHT)


@dataclass(frozen=True)
class Seating:
    """Assigns texts to tiles, producing ``node, group, part, tile`` rows.

    The tiles of a family or cell are distributed round-robin over ``parts`` partitions, so a large
    family or cell is spread across all tasks.
    """

    slice_weight: int
    parts: int

    @classmethod
    def plan(cls, texts: DataFrame) -> "Seating":
        """Size slices at twice the average partition weight, within memory limits."""
        parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_weight = num_partitions_for(
            texts.agg(_total_weight()).first()[0], parts
        )
        return cls(
            min(max(2 * partition_weight, MIN_SLICE_WEIGHT), MAX_SLICE_WEIGHT), parts
        )

    def by_family(self, texts: DataFrame) -> DataFrame:
        """Split each family into slices, replicating its most typical text to every slice."""
        families = (
            texts.groupBy("family")
            .agg(
                F.count("*").alias("members"),
                self._slices(_total_weight()).alias("slices"),
                F.max(F.struct("typicality", "node")).node.alias("centre"),
            )
            .filter("members > 1")
        )
        all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
        hashed_slice = F.array(hash_partition_id(F.col("slices"), "node"))
        target_slices = F.when(F.col("node") == F.col("centre"), all_slices).otherwise(
            hashed_slice
        )
        return (
            salted_join(
                texts.selectExpr("node", "node AS group", "family"),
                families,
                "family",
                "node",
            )
            .withColumn("slice", F.explode(target_slices))
            .select("node", "group", *self._tile("family", F.col("slice")))
        )

    def by_keys(self, texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Assign tiles so that every candidate pair from different groups shares a tile.

        Each cell is split into slices, and a tile is a pair of slices. Inner slices hold the cell's
        largest group, so they do not need to be paired with each other.
        """
        members = materialize(_assign_to_cells(texts, similarity))
        cells = (
            members.groupBy("cell", "group")
            .agg(_total_weight().alias("weight"))
            .groupBy("cell")
            .agg(
                F.max(F.struct("weight", "group")).group.alias("largest"),
                self._slices(F.max("weight")).alias("inner"),
                self._slices(F.sum("weight") - F.max("weight")).alias("outer"),
            )
        )
        num_inner = F.col("inner")
        num_outer = F.col("outer")
        is_inner = F.col("group") == F.col("largest")
        inner_slice = num_outer + hash_partition_id(num_inner, "node")
        outer_slice = hash_partition_id(num_outer, "node")
        paired_slices = F.sequence(
            F.lit(0), F.when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
        )
        tile_index = F.greatest("own", "other").cast("long") * num_outer + F.least(
            "own", "other"
        )
        return (
            salted_join(members, cells.filter(num_outer > 0), "cell", "node")
            .withColumn("own", F.when(is_inner, inner_slice).otherwise(outer_slice))
            .withColumn("other", F.explode(paired_slices))
            .filter("own != other")
            .select("node", "group", *self._tile("cell", tile_index))
        )

    def _slices(self, weight: Column) -> Column:
        return F.ceil(weight / self.slice_weight).cast("int")

    def _tile(self, key_column: str, tile_index: Column) -> tuple[Column, Column]:
        partition_id = (
            (hash_partition_id(self.parts, key_column) + tile_index) % self.parts
        ).cast("int")
        return partition_id.alias("part"), F.xxhash64(key_column, tile_index).alias(
            "tile"
        )


def _assign_to_cells(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign texts to cells so that matching texts are co-located by their rarest shared shingle.

    Keys that occur in only one group are skipped. A positional filter also drops a text's key if
    too few shingles remain from that position to match even the key's smallest text. Every other
    key maps to the cell identified by its maximum family. Related keys usually map to the same
    cell, which limits replication.
    """
    size = F.col("n_shingles")
    postings = texts.select(
        "*", F.posexplode(F.reverse("keys")).alias("spare", "key")
    ).select("node", "group", "family", "n_shingles", "spare", "key")
    cross_group_keys = (
        postings.groupBy("key")
        .agg(
            F.max("family").alias("cell"),
            F.min(size).alias("smallest"),
            (F.min("group") < F.max("group")).alias("is_open"),
        )
        .filter("is_open")
    )
    max_overlap = F.ceil(similarity.percent * size / 100) + F.col("spare")
    is_candidate = 100 * max_overlap >= similarity.percent * (
        size + F.col("smallest") - max_overlap
    )
    members = salted_join(postings, cross_group_keys, "key", "node").filter(
        is_candidate
    )
    return members.select("cell", "node", "group", "n_shingles").distinct()


class _Tile:
    """A tile's shingle sets, with an inverted index from prefix shingles to texts."""

    def __init__(self, texts: pa.Table, similarity: SimilarityConfig):
        data, offsets = flatten_bytes(texts["shared"])
        encoded = pa.array(data.view(np.int64)).dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._offsets = offsets // 8
        self._sizes = texts["n_shingles"].to_numpy()
        self._suffixes = texts["suffix"].to_numpy()
        self._shared = np.diff(self._offsets)
        self._similarity = similarity
        self._holder = np.full(len(encoded.dictionary), -1)

        prefix_lengths = self._shared - self._suffixes
        prefixes = self._shingles[spans(self._offsets[:-1], prefix_lengths)]
        order = np.argsort(prefixes, kind="stable")
        self._prefix_offsets = lengths_to_offsets(prefix_lengths)
        self._lists = np.repeat(np.arange(len(texts)), prefix_lengths)[order]
        self._list_starts = lengths_to_offsets(np.bincount(prefixes))[prefixes]
        self._earlier = np.empty_like(order)
        self._earlier[order] = np.arange(len(order)) - self._list_starts[order]

    def candidates(self, text: int) -> np.ndarray:
        """Return the earlier texts that pass the prefix filter, by descending match count.

        The overlap of two sets is at most their prefix matches plus the longer suffix length.
        """
        prefix = slice(*self._prefix_offsets[text : text + 2])
        postings = self._lists[spans(self._list_starts[prefix], self._earlier[prefix])]
        match_counts = np.bincount(postings)
        indices = np.flatnonzero(match_counts)
        required_overlap = self._similarity.needed_overlap(
            self._sizes[text], self._sizes[indices]
        )
        min_matches = required_overlap - np.maximum(
            self._suffixes[text], self._suffixes[indices]
        )
        has_enough_shared = (
            np.minimum(self._shared[text], self._shared[indices]) >= required_overlap
        )
        indices = indices[(match_counts[indices] >= min_matches) & has_enough_shared]
        return indices[np.argsort(-match_counts[indices], kind="stable")]

    def first_link(self, text: int, candidates: np.ndarray) -> int | None:
        """Return the position of the first candidate whose full set matches, or None."""
        self._holder[self._set(text)] = text
        required_overlap = self._similarity.needed_overlap(
            self._sizes[text], self._sizes[candidates]
        )
        for position, candidate in enumerate(candidates):
            if (
                np.count_nonzero(self._holder[self._set(candidate)] == text)
                >= required_overlap[position]
            ):
                return position
        return None

    def _set(self, text: int) -> np.ndarray:
        return self._shingles[self._offsets[text] : self._offsets[text + 1]]


def _link_tile(texts: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    texts = texts.sort_by([("typicality", "descending")])
    tile = _Tile(texts, similarity)
    groups = texts["group"].to_numpy()
    components, edges = groups.copy(), []
    for text in range(1, len(texts)):
        candidates = tile.candidates(text)
        while len(candidates := candidates[components[candidates] != components[text]]):
            if (position := tile.first_link(text, candidates)) is None:
                break
            matched = candidates[position]
            candidates = candidates[position + 1 :]
            edges.append((groups[text], groups[matched]))
            components[components == components[text]] = components[matched]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"])


def link_tiles(
    assignments: DataFrame, parts: int, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``a, b`` edges to connect all groups that match within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    shingle_sets = texts.select("node", "n_shingles", "shared", "suffix", "typicality")
    tiles = repartition_by_part(
        assignments.join(force_shuffle_join(shingle_sets), "node"), parts
    ).groupBy("part", "tile")
    return tiles.applyInArrow(find_edges, "a bigint, b bigint")
