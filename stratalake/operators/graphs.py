"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.operators.joins import lookup_join
from stratalake.runtime import materialize

EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``.

    In each iteration, tasks contract the edges in their partition into local components. Local
    components that share a node are linked, forming the smaller graph for the next iteration.
    Edges are partitioned by their smaller endpoint hash, so adjacent edges tend to be co-located
    and the graph shrinks by a constant factor. The edges of a high-degree node are split across
    tasks like any skewed partition.
    """
    edges = edges.toDF("left", "right")
    levels = []
    while True:
        partition_key = F.least(
            *(F.xxhash64(F.lit(len(levels)), side) for side in ("left", "right"))
        )
        rebalanced = (
            edges.withColumn("anchor", partition_key)
            .hint("rebalance", "anchor")
            .drop("anchor")
        )
        local_components = materialize(
            _merge_within_partitions(rebalanced, edges_per_chunk)
        )
        labels = materialize(
            local_components.groupBy("node").agg(
                F.min("piece").alias("component"), F.max("piece").alias("greatest")
            )
        )
        levels.append(labels.drop("greatest"))
        shared_nodes = labels.filter(F.col("component") != F.col("greatest"))
        if shared_nodes.isEmpty():
            break
        links = lookup_join(
            local_components,
            shared_nodes,
            "node",
            "inner",
            F.col("piece") != F.col("component"),
        )
        edges = links.select("piece", "component").distinct().toDF("left", "right")

    components = levels.pop()
    for level in reversed(levels):
        components = lookup_join(
            level, components.toDF("component", "merged"), "component"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return materialize(components) if levels else components


def _merge_within_partitions(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Label each node with the smallest node of its local component (``piece``), per edge chunk."""

    def merge_partition(batches):
        def find_local_components(chunk):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("left", "right") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            parents = np.arange(len(nodes))
            while len(left):
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                unmerged = parents[left] != parents[right]
                left = parents[left[unmerged]]
                right = parents[right[unmerged]]
            return pa.record_batch([nodes, nodes.take(parents)], ["node", "piece"])

        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield find_local_components(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield find_local_components(chunk)

    node_type = edges.schema["left"].dataType.simpleString()
    return edges.mapInArrow(merge_partition, f"node {node_type}, piece {node_type}")


def find_forest_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a two-column table of ``node`` and nullable ``parent``.

    Uses pointer jumping: in each iteration, a node's pointer advances to its ancestor's pointer.
    Leaves, usually most of a forest, are excluded from the loop and resolved in one final jump.
    """
    has_parent = F.col("parent").isNotNull()
    nodes = materialize(nodes.toDF("node", "parent")).withColumns(
        {
            "root": F.coalesce("parent", "node"),
            "depth": has_parent.cast("int"),
            "done": ~has_parent,
        }
    )

    def jump_pointers(descendants: DataFrame, ancestors: DataFrame) -> DataFrame:
        next_pointers = ancestors.drop("parent").toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        return lookup_join(descendants, next_pointers, "root").select(
            "node",
            "parent",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )

    children = nodes.filter(has_parent)
    inner_nodes = children.join(
        children.select(F.col("parent").alias("node")).distinct(), "node"
    )
    inner_nodes = materialize(inner_nodes)
    while not inner_nodes.filter(~F.col("done")).isEmpty():
        inner_nodes = materialize(
            jump_pointers(jump_pointers(inner_nodes, inner_nodes), inner_nodes)
        )
    return jump_pointers(nodes, inner_nodes).drop("done")
