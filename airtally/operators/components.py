"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import prepare_lookup_table
from airtally.sources.folders import materialize


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    joined = df.join(representatives.toDF(node_col, "leader"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("leader", node_col)).select(
        df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. Reseeding the hash in each pass shrinks
    the graph by a constant factor, so even a long chain takes only O(log n) passes.
    """
    adjacency = edges.toDF("a", "b")
    adjacency = materialize(adjacency.union(adjacency.select("b", "a")).distinct())
    components = adjacency.selectExpr("a AS node", "a AS component").distinct()
    for seed in count():
        edge_count = adjacency.count()
        if edge_count == 0:
            break
        min_node = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
        representatives = prepare_lookup_table(
            adjacency.groupBy("a").agg(
                F.expr(f"min_by({min_node}, xxhash64({min_node}, {seed}))")
            ),
            edge_count,
        )
        components = _relabel_nodes(components, "component", representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(adjacency, "a", representatives), "b", representatives
        )
        adjacency = materialize(contracted.filter("a != b").distinct())
    return components
