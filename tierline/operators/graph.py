"""Root finding, subtree aggregation and connected components for graphs of any depth, including cyclic ones.

Each pointer-jumping iteration quadruples the distance covered from every node, so a chain of a million nodes
takes ten iterations. Each iteration keeps at most one row per node: the transitive closure is never built.
`parent_links` DataFrames have a `node` and its `parent`, which is another node, or null for a root.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.operators.joins import filter_by_keys, skew_join, union_all
from tierline.sources.scratch import materialize

STRIDE = 4


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Follow parent pointers from every node. If `ended` is true, `target` is the root and `steps` the distance to it.

    All other paths lead into a cycle. Iteration converges when no path reaches a root, the set of targets stops
    shrinking, and no path finds a smaller node ID. The remaining targets are then exactly the nodes on cycles.
    """
    updated_paths = materialize(
        parent_links.select(
            "node",
            F.coalesce("parent", "node").alias("target"),
            F.isnotnull("parent").cast("long").alias("steps"),
            F.isnull("parent").alias("ended"),
            named_struct(node="node", steps=F.lit(0).cast("long")).alias("lowest"),
        )
    )
    completed_paths, progress = [], None
    while True:
        paths = union_all([*completed_paths, updated_paths])
        active_paths = updated_paths.filter(~F.col("ended"))
        min_node_sum = F.sum(F.col("lowest.node").cast("decimal(20,0)"))
        previous_progress = progress
        progress = active_paths.agg(
            F.count("*"), F.count_distinct("target"), min_node_sum
        ).first()
        if progress[0] == 0 or progress == previous_progress:
            return paths
        completed_paths.append(updated_paths.filter("ended"))
        updated_paths = materialize(_jump_pointers(active_paths, paths))


def _jump_pointers(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    next_hops = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "steps", "ended", "lowest").alias("onward"),
    )
    next_hop_min = named_struct(
        node="onward.lowest.node", steps=F.col("steps") + F.col("onward.lowest.steps")
    )
    extended_path_columns = [
        "node",
        "onward.target",
        (F.col("steps") + F.col("onward.steps")).alias("steps"),
        "onward.ended",
        F.least("lowest", next_hop_min).alias("lowest"),
    ]
    for _ in range(STRIDE - 1):
        active_paths = skew_join(active_paths, next_hops, "target").select(
            *extended_path_columns
        )
    return active_paths


def find_cycle_nodes(paths: DataFrame) -> DataFrame:
    """Return the cycle nodes in the output of `find_roots`, with the cycle's smallest node ID and the distance to it."""
    cyclic_paths = paths.filter(~F.col("ended"))
    return filter_by_keys(
        cyclic_paths, cyclic_paths.select(F.col("target").alias("node")), "node"
    ).select(
        "node",
        F.col("lowest.node").alias("loop_id"),
        F.col("lowest.steps").alias("position"),
    )


def detach_from_parents(parent_links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Turn the given nodes into roots by setting their `parent` to null."""
    flagged_links = parent_links.join(
        nodes.select("node", F.lit(True).alias("is_cut")), "node", "left"
    )
    return flagged_links.withColumn(
        "parent", F.when(F.isnull("is_cut"), F.col("parent"))
    ).drop("is_cut")


def aggregate_subtrees(forest: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Sum `sum_columns` over each node's subtree, itself included, and compute its `height`. The input must be acyclic.

    Before each iteration, a node's totals span `levels_covered` levels and `parent` is its ancestor at that distance.
    Propagating the totals to the next three such ancestors quadruples the levels covered by every node.
    """
    column_types = dict(forest.dtypes)
    totals = materialize(forest.withColumn("height", F.lit(0).cast("long")))
    levels_covered = 1
    while not (ancestors := totals.select("node", "parent").dropna()).isEmpty():
        ancestor_chain = totals.withColumnsRenamed({"node": "up0", "parent": "up1"})
        for hop in range(1, STRIDE):
            ancestor_chain = skew_join(
                ancestor_chain,
                ancestors.toDF(f"up{hop}", f"up{hop + 1}"),
                f"up{hop}",
                "left",
            )
        target_nodes = F.posexplode(
            F.array(*(f"up{hop}" for hop in range(STRIDE)))
        ).alias("leaps", "node")
        totals = materialize(
            ancestor_chain.select("*", target_nodes)
            .filter(F.isnotnull("node"))
            .groupBy("node")
            .agg(
                F.max(F.when(F.col("leaps") == 0, F.col(f"up{STRIDE}"))).alias(
                    "parent"
                ),
                F.max(
                    F.col("height") + F.col("leaps").cast("long") * levels_covered
                ).alias("height"),
                *(
                    F.sum(name).cast(column_types[name]).alias(name)
                    for name in sum_columns
                ),
            )
        )
        levels_covered *= STRIDE
    return totals.drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`one`, `other`) with `component`, the smallest node ID connected to it.

    Each node links to its smallest neighbor, the resulting trees are contracted into their roots, and the
    remaining edges between roots feed the next iteration. Every two iterations at least halve the node count.
    """
    labels, edges = None, materialize(edges)
    while labels is None or not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("one", "other")).alias("node"),
            F.least("one", "other").alias("lower"),
        )
        parent_links = endpoints.groupBy("node").agg(
            F.nullif(F.min("lower"), F.col("node")).alias("parent")
        )
        roots = find_roots(parent_links).select("node", "target")
        labels = (
            roots.toDF("node", "component")
            if labels is None
            else materialize(_relabel_to_roots(labels, "component", roots))
        )
        contracted_edges = _relabel_to_roots(
            _relabel_to_roots(edges, "one", roots), "other", roots
        )
        edges = materialize(
            contracted_edges.filter(F.col("one") != F.col("other")).distinct()
        )
    return labels


def _relabel_to_roots(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(node_column, "top"), node_column, "left")
    return joined.withColumn(node_column, F.coalesce("top", node_column)).drop("top")
