"""Connected components of a graph that may be too large for one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from depotcast.llm.tables import materialise


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Return ``node, component`` for a ``node, other`` edge list, ignoring self-loops.

    Each component is labelled with its smallest node id. Distributed contraction steps each shrink
    the graph by a constant factor until at most `task_edges` edges remain for a single task.
    """
    return _compute_components(edges, task_edges, step=0)


def _compute_components(edges: DataFrame, task_edges: int, step: int) -> DataFrame:
    min_node = least("node", "other")
    max_node = greatest("node", "other")
    edges = materialise(
        edges.filter(min_node < max_node)
        .select(min_node, max_node)
        .toDF("node", "other")
        .distinct()
    )
    if edges.count() <= task_edges:
        return materialise(
            edges.groupBy().applyInArrow(
                _label_local_components, "node long, component long"
            )
        )

    # A node's representative is the node with the lowest hash among itself and its neighbours. Nodes
    # that share a representative are connected through it and are contracted into a single node.
    endpoints = array("node", "other")
    candidates = edges.select("*", explode(endpoints).alias("pick")).select(
        explode(endpoints).alias("node"), "pick"
    )
    min_hash_node = min_by("pick", xxhash64("pick", lit(step)))
    representatives = materialise(
        candidates.groupBy("node").agg(min_hash_node.alias("pick"))
    )
    partly_contracted = materialise(
        edges.join(representatives, "node").select("pick", "other").distinct()
    )
    contracted = partly_contracted.join(
        representatives.toDF("other", "node"), "other"
    ).select("node", col("pick").alias("other"))
    groups = _compute_components(contracted, task_edges, step + 1).toDF("pick", "group")
    node_groups = representatives.join(groups, "pick", "left").withColumn(
        "group", coalesce("group", "pick")
    )
    component_ids = materialise(
        node_groups.groupBy("group").agg(F.min("node").alias("component"))
    )
    return materialise(
        node_groups.join(component_ids, "group").select("node", "component")
    )


def _label_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[labels]})


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to `num_nodes` - 1."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        labels_differ = labels[left] != labels[right]
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
    return labels
