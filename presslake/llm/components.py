"""Connected components of a graph of any size, by randomised contraction (Bögeholz et al., 2020)."""

from collections.abc import Iterator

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

from presslake.llm.lookups import salted_left_join
from presslake.llm.staging import materialise

MAX_EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, max_links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in `edges` (node, other) with the smallest reachable node id as its `component`."""
    labels = materialise(
        _label_components(materialise(edges, "links"), max_links_per_task, 0), "groups"
    )
    component_ids = materialise(
        labels.groupBy("group").agg(F.min("node").alias("component")), "components"
    )
    return salted_left_join(labels, component_ids, "group").select("node", "component")


def _label_components(
    edges: DataFrame, max_links_per_task: int, depth: int
) -> DataFrame:
    """Assign each node a `group` label shared by all nodes in its component.

    Each node is contracted into the neighbour with the lowest hash, reseeded every round. This shrinks
    the graph by a constant factor in expectation, regardless of topology. The remaining edges are
    coalesced into a single task only once there are at most `max_links_per_task` of them.
    """
    if edges.count() <= max_links_per_task:
        return edges.coalesce(1).mapInArrow(
            _label_components_in_memory, "node long, group long"
        )
    endpoints = array("node", "other")
    neighbours = edges.select(
        explode(endpoints).alias("member"), explode(endpoints).alias("neighbour")
    )
    leader = min_by("neighbour", xxhash64(lit(depth), "neighbour"))
    leaders = materialise(
        neighbours.groupBy(col("member").alias("node")).agg(leader.alias("leader")),
        "leaders",
    )

    source_relabelled = salted_left_join(edges, leaders, "node").select(
        col("leader").alias("moved"), col("other").alias("node")
    )
    relabelled = salted_left_join(
        materialise(source_relabelled, "links"), leaders, "node"
    ).filter(col("moved") != col("leader"))
    contracted = relabelled.select(
        least("moved", "leader").alias("node"),
        greatest("moved", "leader").alias("other"),
    )
    leader_labels = _label_components(
        materialise(contracted.distinct(), "links"), max_links_per_task, depth + 1
    )
    leader_labels = materialise(
        leader_labels.withColumnRenamed("node", "leader"), "groups"
    )
    return salted_left_join(leaders, leader_labels, "leader").select(
        "node", coalesce("group", "leader").alias("group")
    )


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "group": nodes[union_roots(np.arange(len(nodes)), *node_indices)],
            }
        )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each `left[i]` with `right[i]` and return every item's root, the smallest index in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
