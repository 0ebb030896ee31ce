"""Distributed connected components by randomised contraction.

Each task finds the local components of its edges and labels each with a representative node. Nodes that appear in
several partitions connect those components, forming the next, smaller graph. Representatives are chosen at random
in each round, so even a long chain shrinks by a constant fraction (Bögeholz, Brand and Todor, 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.hashing import mix64
from beatbook.llm.steps import stored, stored_step

EDGES_PER_TASK = 500_000


def with_component_min(
    nodes: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``smallest``, the minimum non-null ``value`` in each node's connected component, including its own.

    ``nodes`` must be materialised, with one row per bigint ``node``. ``links`` holds edges as ``node`` and ``other``.
    """
    labelled = nodes.join(components(links, links_per_task), "node", "left")
    linked = labelled.filter(F.col("component").isNotNull())
    component_mins = stored(
        linked.groupBy("component").agg(F.min("value").alias("least")), "least"
    )
    return labelled.join(component_mins, "component", "left").select(
        *nodes.columns, F.coalesce("least", "value").alias("smallest")
    )


@stored_step
def components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by an arbitrary member node.

    Edges are range-partitioned on both endpoints so that high-degree nodes do not cause skew.
    """
    node, other = F.col("node"), F.col("other")
    canonical_edges = (
        links.filter(node != other)
        .select(F.least(node, other), F.greatest(node, other))
        .toDF("node", "other")
    )
    links = stored(canonical_edges.distinct(), "links")
    n_partitions = max(1, math.ceil(links.count() / links_per_task))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.concat_batches(edge_batches).columns
            )
            yield pa.record_batch(
                list(find_local_components(*endpoints, seed)), ["node", "piece"]
            )

    local_components = links.repartitionByRange(
        n_partitions, "node", "other"
    ).mapInArrow(contract_partition, "node bigint, piece bigint")
    if n_partitions == 1:
        return local_components.toDF("node", "component")

    local_components = stored(local_components, "pieces")
    representatives = stored(
        local_components.groupBy("node").agg(F.min("piece").alias("chosen")), "chosen"
    )
    contracted_edges = (
        local_components.join(representatives, "node")
        .select("piece", "chosen")
        .toDF("node", "other")
    )
    merged = components(contracted_edges, links_per_task, seed + 1).toDF(
        "chosen", "merged"
    )
    return representatives.join(merged, "chosen", "left").select(
        "node", F.coalesce("merged", "chosen").alias("component")
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and each one's representative: its component's node with the lowest hash."""
    endpoints = np.concatenate([src, dst])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    left, right = ranks.reshape(2, -1)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]
