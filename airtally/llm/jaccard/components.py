"""Connected components by randomised contraction, sped up by solving each partition locally first."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.shuffling import (
    repartition_by_part,
    hash_partition_id,
    salted_join,
    num_partitions_for,
)
from airtally.llm.words import mix64
from airtally.sources.folders import materialize

LINKS_PER_TASK = 500_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between zero-based nodes."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _find_representatives(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    """Map each node to the node of lowest random rank connected to it within any one partition."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            endpoints = np.concatenate([table["a"], table["b"]])
            ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                np.int64
            )
            ranks, first_idx, local_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = find_component_roots(*local_ids.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
            )

    partitioned_edges = repartition_by_part(
        edges.withColumn("part", hash_partition_id(parts, "a", "b")), parts
    )
    candidates = partitioned_edges.mapInArrow(
        find_local_components, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _relabel_nodes(
    rows: DataFrame, name: str, salt_by: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in column ``name`` with its representative, if it has one."""
    joined = salted_join(
        rows, representatives.toDF(name, "leader"), name, salt_by, "left"
    )
    return joined.withColumn(name, F.coalesce("leader", name)).select(rows.columns)


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group`` for materialised edges ``a, b``. A group's id is one of its nodes.

    Each iteration contracts every node into a representative and keeps the edges between different
    representatives. This shrinks any graph by a constant factor, and finishes once the edges fit in
    a single partition.
    """
    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("group")
    ).limit(0)
    for seed in count():
        if not (num_edges := edges.count()):
            return components
        num_partitions = num_partitions_for(num_edges, LINKS_PER_TASK)
        representatives = materialize(
            _find_representatives(edges, num_partitions, seed)
        )
        if seed == 0:
            components = representatives.toDF("node", "group")
        else:
            components = materialize(
                _relabel_nodes(components, "group", "node", representatives)
            )
        if num_partitions == 1:
            return components
        src_relabelled = materialize(
            _relabel_nodes(edges, "a", "b", representatives).distinct()
        )
        contracted = _relabel_nodes(src_relabelled, "b", "a", representatives).filter(
            "a != b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
