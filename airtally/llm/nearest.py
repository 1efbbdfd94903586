"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

The index is sharded by id rather than by bucket, so heavily duplicated vectors do not cause skew.
Each pair of shard and query block is handled by one task, which probes the shard's hash tables,
scores the candidates exactly and emits only the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import to_binary_array, flatten_bytes
from airtally.llm.columns import id_column
from airtally.llm.cross_polytope import CrossPolytopeLSH, HashTables, best_affinity
from airtally.llm.shuffling import (
    repartition_by_part,
    hash_partition_id,
    num_partitions_for,
)
from airtally.sources.folders import materialize

# Target number of vector components per index shard and per query block.
SHARD_COMPONENTS = 2**20
BLOCK_COMPONENTS = 2**18

_FOUND = "query_id bigint, vec_id bigint, score double, affinity float"
_SINGLE_ROUNDING = float(np.finfo(np.float32).eps)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, nonzero vector per non-null id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.select(id_column("vec_id"), "embedding")
        .filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to rows of a float64 matrix, zero-padding shorter vectors."""
    list_array = pa.chunked_array(embeddings).combine_chunks()
    matrix = np.zeros((len(list_array), dimensions))
    matrix[np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return matrix


class _Scorer:
    """Finds the exact top-k vectors by prefiltering in float32 and rescoring in float64."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._coarse = (vectors / np.linalg.norm(vectors, axis=1).max()).astype(
            np.float32
        )
        # Twice the rounding error bound for the difference of two unit-vector dot products.
        self._margin = 2 * (vectors.shape[1] + 2) * _SINGLE_ROUNDING

    def best(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` highest-scoring indices in ``rows`` and their scores."""
        if len(rows) > k:
            unit_query = (query / np.linalg.norm(query)).astype(np.float32)
            approx_scores = self._coarse.take(rows, axis=0) @ unit_query
            rows = rows[
                ~(approx_scores < np.partition(approx_scores, -k)[-k] - self._margin)
            ]
        # Unlike matmul, this rounds identically in every row, so duplicate vectors score equally.
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    lsh: CrossPolytopeLSH,
    k: int,
    min_affinity: float | None,
) -> pa.Table:
    """Return the top ``k`` candidates per query, each with an ``affinity`` that retrieves it.

    If ``min_affinity`` is None, the search is brute force and ``affinity`` is the highest probing
    threshold that would retrieve the candidate.
    """
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.float32),
        )
    ]
    if len(shard) and len(queries):
        ids = shard["vec_id"].to_numpy()
        scorer = _Scorer(ids, _to_padded_matrix(shard["embedding"], lsh.dimensions))
        buckets = flatten_bytes(shard["buckets"])[0].view("<u2").reshape(-1, lsh.tables)
        tables = HashTables(buckets)
        query_matrix = _to_padded_matrix(queries["embedding"], lsh.dimensions)
        rotated = chain.from_iterable(lsh.coordinates(query_matrix))
        for query_id, query, coordinates in zip(
            queries["vec_id"].to_numpy(), query_matrix, rotated
        ):
            if min_affinity is None:
                rows, scores = scorer.best(np.flatnonzero(ids != query_id), query, k)
                affinity = best_affinity(coordinates, buckets[rows])
            else:
                candidates = tables.probe(coordinates, min_affinity)
                rows, scores = scorer.best(
                    candidates[ids[candidates] != query_id], query, k
                )
                affinity = np.full(len(rows), min_affinity, np.float32)
            results.append((np.full(len(rows), query_id), ids[rows], scores, affinity))
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "affinity"])


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of vectors and their per-table buckets, materialized in the shared folder.

    Input rows and queries have ``vec_id, embedding``; other columns are ignored. Rows are dropped
    if the id is null or the vector is null, empty, zero, or has a null or non-finite component.
    For duplicate ids, the lexicographically greatest vector is kept. When dimensions differ,
    missing components are treated as zero.
    """

    entries: DataFrame
    size: int
    hashes: CrossPolytopeLSH

    @classmethod
    def build(
        cls, vectors: DataFrame, tables: int = 16, seed: int = 0
    ) -> "VectorIndex":
        """Build the index, hashing each valid vector once."""
        max_dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0]
        lsh = CrossPolytopeLSH(max(max_dimensions or 1, 1), tables, seed)

        @F.arrow_udf("binary")
        def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                buckets = lsh.buckets(_to_padded_matrix(embeddings, lsh.dimensions))
                yield to_binary_array(
                    buckets.ravel(), tables * np.arange(len(buckets) + 1)
                )

        entries = materialize(
            _filter_valid_vectors(vectors).withColumn(
                "buckets", compute_buckets("embedding")
            )
        )
        return cls(entries, entries.count(), lsh)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        tuning_queries: int = 200,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k``.

        ``score`` is the inner product of the original vectors in double precision. Ties go to the
        smaller id, and the row with the query's own id is excluded. The probing threshold is tuned
        to reach the target ``recall`` on a sample of at most ``tuning_queries`` queries.
        Bucket sizes are never capped. Queries with fewer than ``k`` candidates fall back to brute
        force. An empty index or query set returns no rows.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        valid_queries = self._prepare(queries)
        sample = valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            tuning_queries
        )
        ground_truth = (
            self._nearest(sample, tuning_queries, k).select("affinity").toArrow()
        )
        affinities = np.sort(ground_truth["affinity"].to_numpy())
        min_affinity = (
            float(affinities[int((1 - recall) * len(ground_truth))])
            if len(ground_truth)
            else np.inf
        )

        results = materialize(
            self._nearest(valid_queries, valid_queries.count(), k, min_affinity).drop(
                "affinity"
            )
        )
        complete_ids = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries = valid_queries.join(complete_ids, "vec_id", "left_anti")
        if not (num_fallback := fallback_queries.count()):
            return results
        complete_results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_results.unionByName(
            self._nearest(fallback_queries, num_fallback, k).drop("affinity")
        )

    def measure_recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Compute recall@k of ``results`` against the brute-force ground truth."""
        valid_queries = self._prepare(queries)
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
        ground_truth = self._nearest(valid_queries, valid_queries.count(), k).join(
            hits, ["query_id", "vec_id"], "left"
        )
        num_hits, num_expected = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return num_hits / num_expected if num_expected else 1.0

    def _prepare(self, queries: DataFrame) -> DataFrame:
        indexed_components = F.slice("embedding", 1, self.hashes.dimensions)
        truncated = _filter_valid_vectors(queries).withColumn(
            "embedding", indexed_components
        )
        return materialize(
            truncated.filter(F.exists("embedding", lambda value: value != 0))
        )

    def _nearest(
        self, queries: DataFrame, count: int, k: int, min_affinity: float | None = None
    ) -> DataFrame:
        lsh = self.hashes
        num_shards = num_partitions_for(self.size * lsh.dimensions, SHARD_COMPONENTS)
        num_blocks = num_partitions_for(count * lsh.dimensions, BLOCK_COMPONENTS)
        num_partitions = num_shards * num_blocks
        entry_partitions = F.sequence(
            hash_partition_id(num_shards, "vec_id"),
            F.lit(num_partitions - 1),
            F.lit(num_shards),
        )
        block_start = num_shards * hash_partition_id(num_blocks, "vec_id")
        query_partitions = F.sequence(block_start, block_start + num_shards - 1)
        entries = repartition_by_part(
            self.entries.withColumn("part", F.explode(entry_partitions)), num_partitions
        )
        query_blocks = repartition_by_part(
            queries.withColumn("part", F.explode(query_partitions)), num_partitions
        )

        def search_partition(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, lsh, k, min_affinity)

        candidates = (
            entries.groupBy("part")
            .cogroup(query_blocks.groupBy("part"))
            .applyInArrow(search_partition, _FOUND)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score", "affinity"
        )
