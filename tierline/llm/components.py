"""Connected components of near-duplicate graphs. These are dense and shallow, so most edges contract within a task."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import Batches, map_batches
from tierline.operators.joins import skew_join
from tierline.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the lowest id in its component. Roots get no row.

    Each task contracts its edges into star graphs. While stars from different tasks overlap, every edge
    is moved one step towards the roots of its endpoints, which halves the depth of the trees.
    """
    edges = materialize(edges.toDF("node", "root"))
    num_partitions = edges.count() // links_per_task + 1
    while True:
        stars = materialize(
            map_batches(
                edges.coalesce(num_partitions), _contract_partition, EDGE_SCHEMA
            )
        )
        if _are_stars_disjoint(stars):
            return stars
        edges = _merge_overlapping_stars(stars)


def with_component_root(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the component `root` of each row's node, defaulting to the node itself if it is not in `components`."""
    return skew_join(
        df, components.toDF(node_col, "root"), node_col, "left"
    ).withColumn("root", F.coalesce("root", node_col))


def to_star_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Contract edges into star graphs with the same connectivity. Memory scales with node count, not edge count."""
    buffer = [np.empty((2, 0), np.int64)]
    num_unmerged = 0
    for src, dst in edge_batches:
        buffer.append(np.stack([src, dst]))
        num_unmerged += len(src)
        if num_unmerged > EDGES_PER_TASK:
            buffer = [union_find(np.hstack(buffer))]
            num_unmerged = 0
    return pa.record_batch(list(union_find(np.hstack(buffer))), names=["node", "root"])


def union_find(edges: np.ndarray) -> np.ndarray:
    """Given a 2 x N edge array, return a row of non-root nodes and a row with the lowest id in each node's component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parent]
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])


def _contract_partition(batches: Batches) -> Batches:
    """Contract a partition's edges into stars. Oversized partitions are processed in chunks to bound memory."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append((batch["node"].to_numpy(), batch["root"].to_numpy()))
        num_edges += batch.num_rows
        if num_edges > 2 * EDGES_PER_TASK:
            yield to_star_edges(buffer)
            buffer, num_edges = [], 0
    yield to_star_edges(buffer)


def _are_stars_disjoint(stars: DataFrame) -> bool:
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.filter("is_leaf = 1 AND links > 1").count() == 0


def _merge_overlapping_stars(stars: DataFrame) -> DataFrame:
    parents = stars.groupBy("node").agg(F.min("root").alias("parent"))
    joined = skew_join(
        skew_join(stars, parents, "node"), parents.toDF("root", "above"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    rewired_edges = joined.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return rewired_edges.filter("node != root").distinct()
