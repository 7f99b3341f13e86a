"""Compute the connected components of an arbitrarily large graph by iterative contraction.

Each iteration partitions the edges into blocks of bounded size and finds each block's local components,
labeling each with one of its nodes. When a node gets different labels in different blocks, edges between those
labels form the next, smaller graph. Labels are chosen with a new hash in each iteration, so a long chain
shrinks by a constant factor even if no two of its edges share a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import stage

# Maximum number of edges that a task holds in memory at a time.
BLOCK_EDGES = 1_000_000


def build_star_edges(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes with equal ``keys``, using one star per group instead of all pairs."""
    groups = df.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("last")
    )
    centres = groups.where("b != last").drop("last")
    return (
        join_lookup(df, centres, keys, "inner")
        .selectExpr(f"`{node_col}` AS a", "b")
        .where("a != b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, max_block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``. The component ID is an arbitrary member."""
    # Range partitioning keeps a small star in one block and splits a high-degree node's star across many.
    label_maps = []
    partitioned_edges = edges.repartitionByRange("b", "a")
    for iteration in count():
        local_labels = _label_local_components(
            partitioned_edges, iteration, max_block_edges
        )
        # A node has at most one row per block, so window partitions stay small even for high-degree nodes.
        local_labels = stage(
            local_labels.withColumn(
                "component", F.min("name").over(Window.partitionBy("node"))
            )
        )
        label_maps.append(local_labels.select("node", "component").distinct())
        conflicts = local_labels.where("name != component")
        if not (conflict_count := conflicts.count()):
            break
        edges = conflicts.selectExpr("name AS a", "component AS b")
        # Once the contracted graph fits in one block, a single partition resolves all remaining components.
        partitioned_edges = (
            edges.repartition(1)
            if conflict_count <= max_block_edges
            else edges.distinct().repartitionByRange("b", "a")
        )

    # The last iteration's labels are final. Propagate them back through earlier iterations to the original nodes.
    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined_df = join_lookup(previous_labels, final_labels, ["component"])
        labels = stage(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def with_clusters(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the smallest node in the component) and ``cluster_size`` to unique ``nodes``."""
    members = connected_components(edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = (
        join_lookup(members, clusters, ["component"])
        .drop("component")
        .withColumnRenamed("node", node_col)
    )
    singleton_defaults = {
        "cluster_id": F.coalesce("cluster_id", node_col),
        "cluster_size": F.coalesce("cluster_size", F.lit(1)),
    }
    return nodes.join(assignments, node_col, "left").withColumns(singleton_defaults)


def _label_local_components(
    edges: DataFrame, iteration: int, max_block_edges: int
) -> DataFrame:
    """Return one ``(node, name)`` row per node and block, where ``name`` is the local component label.

    The task functions are nested so that they are serialized by value and executors do not need this package installed.
    """

    def label_block(block: pd.DataFrame) -> pd.DataFrame:
        # Rank nodes by this iteration's hash. Each component is labeled with its lowest-ranked node.
        endpoints, nodes = pd.factorize(np.concatenate([block["a"], block["b"]]))
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + iteration), kind="stable"
        )
        left, right = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        # Union-find: while an edge spans two trees, attach the higher root to the lower one, then compress paths.
        while not np.array_equal(root[left], root[right]):
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        return pd.DataFrame(
            {"node": nodes[hash_order], "name": nodes[hash_order[root]]}
        )

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), max_block_edges):
                chunk = batch.iloc[start : start + max_block_edges]
                if edge_count + len(chunk) > max_block_edges:
                    yield label_block(pd.concat(buffer))
                    buffer, edge_count = [], 0
                buffer.append(chunk)
                edge_count += len(chunk)
        if buffer:
            yield label_block(pd.concat(buffer))

    # Sort so that blocks are deterministic across task retries.
    sorted_edges = edges.sortWithinPartitions("b", "a")
    node_type = edges.schema["a"].dataType.simpleString()
    return sorted_edges.mapInPandas(
        label_partition, f"node {node_type}, name {node_type}"
    )
