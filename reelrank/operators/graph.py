"""Reachability and connected components on edge tables ``(source, target)``."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelrank.operators.joins import lookup
from reelrank.runtime import materialize, store_with_count

# Materialize the union of BFS frontiers at this interval to keep query plans small.
FRONTIERS_PER_TABLE = 16

# Stop contracting once at most this many edges remain, and finish in a single task.
LAST_EDGES = 200_000


def shortest_path_lengths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(id, hops)``, each reachable node's distance from the nearest start node.

    Runs a breadth-first search over directed edges. ``start_nodes`` must have unique ``id`` values.
    """
    edges = materialize(edges["source", "target"])
    frontier, frontier_size = store_with_count(
        start_nodes.select("id", lit(0).alias("hops"))
    )
    visited = frontier
    for hops in count(1):
        if not frontier_size:
            return visited
        out_edges = edges.join(
            frontier.selectExpr("id AS source"), "source", "left_semi"
        )
        new_nodes = (
            out_edges.selectExpr("target AS id")
            .distinct()
            .join(visited, "id", "left_anti")
        )
        frontier, frontier_size = store_with_count(
            new_nodes.withColumn("hops", lit(hops))
        )
        visited = visited.union(frontier)
        if hops % FRONTIERS_PER_TABLE == 0:
            visited = materialize(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every edge endpoint; ``component`` is one of the member ids.

    Uses randomized contraction: each iteration maps every node to the lowest-hash node among itself
    and its neighbours. Reseeding the hash per iteration shrinks any graph by a constant factor,
    including long chains (Bögeholz, Brand and Todor 2020). Neighbourhoods are only aggregated, so
    high-degree nodes do not cause skew.
    """
    edges = materialize(edges["source", "target"])
    mappings = []
    for seed in count():
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS id", "source", "target"
        )
        min_node = (
            f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target)"
        )
        component = expr(f"min_by({min_node}, xxhash64({min_node}, {seed}))").alias(
            "component"
        )
        mappings.append(materialize(endpoints.groupBy("id").agg(component)))
        edges, n_edges = store_with_count(_contract_edges(edges, mappings[-1]))
        if n_edges <= LAST_EDGES:
            break
    remaining_edges = edges.groupBy(lit(0).alias("remainder"))
    components = remaining_edges.applyInArrow(
        _local_components_table, "id bigint, component bigint"
    )
    return reduce(_propagate_components, reversed(mappings), components)


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    remapped = lookup(edges, merge.toDF("source", "a"), "source")
    remapped = lookup(
        remapped["a", "target"], merge.toDF("target", "b"), "target"
    ).filter("a != b")
    return remapped.selectExpr(
        "least(a, b) AS source", "greatest(a, b) AS target"
    ).distinct()


def _propagate_components(later: DataFrame, merge: DataFrame) -> DataFrame:
    """Propagate component labels from a contracted graph back to the graph before contraction."""
    joined = lookup(merge, later.toDF("component", "final"), "component", "left")
    return materialize(
        joined.selectExpr("id", "coalesce(final, component) AS component")
    )


def _local_components_table(edges: pa.Table) -> pa.Table:
    ids, labels = local_connected_components(
        edges["source"].to_numpy(), edges["target"].to_numpy()
    )
    return pa.table({"id": ids, "component": labels})


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids of an in-memory edge list and the minimum id in each node's component."""
    ids, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return ids, ids[root]
