"""Graph analytics for linked accounts and the sponsor tree, which in real data has dangling references and cycles."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import is_true, explode_structs, named_struct
from tierline.functions.money import TOTAL_TYPE, total
from tierline.operators.graph import (
    find_roots,
    connected_components,
    detach_from_parents,
    find_cycle_nodes,
    aggregate_subtrees,
)
from tierline.operators.joins import skew_join
from tierline.operators.ordered import agg_after, agg_before, with_running_aggregates
from tierline.sources.scratch import materialize

# An email or user name shared by more users than this is treated as a placeholder and does not link accounts.
MAX_HOLDERS = 50

# Number of promoters per bucket when computing running aggregates over a cycle.
CYCLE_SEGMENT_SIZE = 65536


def _links(promoters: DataFrame) -> DataFrame:
    """Return promoters with `node` and `parent` columns. `parent` is null if `sponsor_id` matches no promoter."""
    parent_lookup = promoters.select(
        F.col("promoter_id").alias("sponsor_id"), F.col("promoter_id").alias("parent")
    )
    return skew_join(
        promoters.withColumnRenamed("promoter_id", "node"),
        parent_lookup,
        "sponsor_id",
        "left",
    )


def sponsor_tree(promoters: DataFrame) -> DataFrame:
    """Return each promoter's root, depth and link state (ROOTED, ORPHANED, IN_LOOP or BELOW_LOOP).

    For promoters in or below a cycle, the root is the cycle's lowest promoter ID and depth is the distance to the cycle.
    """
    edges = _links(promoters).select("node", "parent")
    paths = find_roots(edges)
    root_states = promoters.select(
        "promoter_id", F.when(F.isnull("sponsor_id"), "ROOTED").otherwise("ORPHANED")
    )
    rooted_paths = skew_join(
        paths.filter("ended"), root_states.toDF("target", "link_state"), "target"
    )

    cycle_nodes = find_cycle_nodes(paths)
    unrooted_edges = edges.join(paths.filter(~F.col("ended")), "node", "left_semi")
    paths_to_cycle = skew_join(
        find_roots(detach_from_parents(unrooted_edges, cycle_nodes)),
        cycle_nodes.withColumnRenamed("node", "target"),
        "target",
    )
    cycle_state = F.when(F.col("steps") == 0, "IN_LOOP").otherwise("BELOW_LOOP")
    depth = F.col("steps").cast("int")
    unrooted_nodes = paths_to_cycle.select("node", "loop_id", depth, cycle_state)
    all_nodes = rooted_paths.select("node", "target", depth, "link_state").union(
        unrooted_nodes
    )
    return all_nodes.toDF("promoter_id", "root_id", "depth", "link_state")


def nearest_qualified_upline(promoters: DataFrame) -> DataFrame:
    """Return each promoter's nearest qualified ancestor in good standing and its distance, or nulls if there is none."""
    qualified = promoters.filter((F.col("active") == 1) & (F.col("agent_status") == 1))
    qualified_nodes = qualified.select(F.col("promoter_id").alias("node"))
    paths = find_roots(
        detach_from_parents(_links(promoters).select("node", "parent"), qualified_nodes)
    )
    uplines = skew_join(
        paths, qualified_nodes.toDF("target"), "target", "left_semi"
    ).select(
        F.col("node").alias("sponsor_id"),
        F.col("target").alias("upline_id"),
        (F.col("steps") + 1).cast("int").alias("steps"),
    )
    is_not_self = F.col("upline_id") != F.col("promoter_id")
    return skew_join(promoters, uplines, "sponsor_id", "left", is_not_self).select(
        "promoter_id", "upline_id", "steps"
    )


def downline_totals(promoters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the size, depth and ledger earnings of each promoter's downline.

    For a promoter in a cycle, the downline is every other promoter in or below that cycle.
    """
    earnings = ledger.groupBy(F.col("promoter_id").alias("node")).agg(
        total("amount").alias("earned")
    )
    metrics = {
        "downline_size": F.lit(1).cast("long"),
        "qualified_members": is_true(F.col("active") == 1).cast("long"),
        "downline_earnings": F.coalesce("earned", F.lit(0)).cast(TOTAL_TYPE),
    }
    nodes = _links(promoters).join(earnings, "node", "left")
    node_metrics = materialize(
        nodes.withColumns(metrics).select("node", "parent", *metrics)
    )
    cycle_nodes = materialize(find_cycle_nodes(find_roots(node_metrics)))
    subtree_totals = aggregate_subtrees(
        detach_from_parents(node_metrics, cycle_nodes), list(metrics)
    )
    cycle_totals = _aggregate_over_cycles(
        subtree_totals.join(cycle_nodes, "node"), list(metrics)
    )
    inclusive_totals = subtree_totals.join(
        cycle_nodes, "node", "left_anti"
    ).unionByName(cycle_totals)

    recruit_counts = (
        node_metrics.filter(F.col("parent") != F.col("node"))
        .groupBy(F.col("parent").alias("node"))
        .count()
    )
    totals_excluding_self = {
        name: (F.col(name) - F.col("own")[name]).cast(
            node_metrics.schema[name].dataType
        )
        for name in metrics
    }
    return (
        inclusive_totals.join(
            node_metrics.select("node", F.struct(*metrics).alias("own")), "node"
        )
        .join(recruit_counts, "node", "left")
        .withColumns(totals_excluding_self)
        .select(
            F.col("node").alias("promoter_id"),
            F.coalesce("count", F.lit(0)).alias("direct_recruits"),
            "downline_size",
            "qualified_members",
            F.col("height").cast("int").alias("downline_depth"),
            "downline_earnings",
        )
    )


def _aggregate_over_cycles(cycle_nodes: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Replace each cycle node's subtree totals and height with those of its entire cycle.

    `position` decreases by one from child to parent, so the distance to another node's subtree is the
    difference between their positions, plus the cycle length if the other node's position is lower.
    """
    position = F.col("position")
    with_max_reach = with_running_aggregates(
        cycle_nodes.select(
            "node", "loop_id", "position", (F.col("height") + position).alias("reach")
        ),
        ["loop_id"],
        ["position"],
        F.floor(position / CYCLE_SEGMENT_SIZE),
        lower=agg_before(F.max, "reach"),
        higher=agg_after(F.max, "reach"),
    )
    cycle_totals = cycle_nodes.groupBy("loop_id").agg(
        F.count("*").alias("turn"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    height = F.greatest("reach", "higher", F.col("lower") + F.col("turn")) - position
    return skew_join(with_max_reach, cycle_totals, "loop_id").select(
        "node", height.alias("height"), *sum_cols
    )


def group_users_by_login(users: DataFrame) -> DataFrame:
    """Assign a `group_id` to users linked, directly or transitively, by a shared email or user name."""

    def normalize_identifier(col_name: str) -> Column:
        value = F.translate(
            F.trim(col_name), string.ascii_uppercase, string.ascii_lowercase
        )
        return F.when(value != "", named_struct(field=F.lit(col_name), value=value))

    join_keys = ["value", "field"]
    identifiers = users.select(
        "user_id",
        explode_structs(
            [normalize_identifier("email"), normalize_identifier("user_name")]
        ),
    )
    identifier_stats = identifiers.groupBy(*join_keys).agg(
        F.min("user_id").alias("first_holder"), F.count("*").alias("holders")
    )
    shared_identifiers = skew_join(
        identifiers,
        identifier_stats.filter(F.col("holders").between(2, MAX_HOLDERS)),
        join_keys,
    )
    edges = shared_identifiers.filter(F.col("user_id") != F.col("first_holder")).select(
        "user_id", "first_holder"
    )
    return connected_components(edges.toDF("one", "other")).toDF("user_id", "group_id")


def find_linked_account_groups(users: DataFrame, promoters: DataFrame) -> DataFrame:
    """Extend `group_users_by_login` with group size and the count of intra-group sponsorships, which suggest self-referral."""
    groups = group_users_by_login(users)
    grouped_promoters = skew_join(promoters, groups, "user_id")
    sponsors = grouped_promoters.select(
        F.col("promoter_id").alias("sponsor_id"), "group_id"
    )
    intra_group_sponsorships = skew_join(
        grouped_promoters, sponsors, ["sponsor_id", "group_id"], "left_semi"
    )
    group_counts = (
        groups.select("group_id", F.lit(True).alias("is_user"))
        .union(intra_group_sponsorships.select("group_id", F.lit(False)))
        .groupBy("group_id")
        .agg(
            F.count_if("is_user").alias("group_size"),
            F.count_if(~F.col("is_user")).alias("inner_sponsorships"),
        )
    )
    return skew_join(groups, group_counts, "group_id")
