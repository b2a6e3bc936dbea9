"""Near-duplicate document detection using SimHash and sharded BK-trees.

Fingerprints are deduplicated before the search. Each distinct fingerprint is then assigned to a few
shards, chosen so that any two within the Hamming radius share at least one. A shard is split into
bounded-size trees, and every pair of its parts is compared, so a large shard is spread over many tasks.
The search is exact.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierline.llm.batches import (
    Batches,
    to_list_array,
    flatten_list_column,
    map_batches,
    apply_text_udf,
)
from tierline.llm.bits import simhash_by_group
from tierline.llm.bk_trees import BKForest
from tierline.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    find_connected_components,
    with_component_root,
)
from tierline.llm.tables import document_key, materialize_lookup_table
from tierline.operators.joins import skew_join
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize

_SEED = 42


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if the fingerprints of their `shingle_words`-word shingles differ in at most `radius` bits.

    The other settings affect only performance. A fingerprint is split into `radius` plus `key_blocks`
    blocks, and each combination of `key_blocks` blocks forms a shard key. At radius 4, two give 15
    keys of 21 bits, which suits up to a billion documents; three give 35 keys of 27 bits.
    """

    shingle_words: int = 4
    radius: int = 4
    key_blocks: int = 2
    tree_size: int = 2048

    def shard_masks(self) -> list[int]:
        """Return the bit mask of each shard key as a signed 64-bit integer."""
        n_blocks = self.radius + self.key_blocks
        blocks = [
            sum(1 << bit for bit in range(first_bit, 64, n_blocks))
            for first_bit in range(n_blocks)
        ]
        return [
            (sum(selected) + 2**63) % 2**64 - 2**63
            for selected in combinations(blocks, self.key_blocks)
        ]


def simhash_fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace and A-Z are lower-cased. A text shorter than a shingle counts as
    one shingle. A null text, or one without words, has fingerprint zero.
    """
    return apply_text_udf(partial(_compute_simhashes, width=shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    All texts without words form one group. Rows with a duplicate id are each grouped by their own
    text. `component_id` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, settings).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id. Content hashes break ties."""
    key_counts = (
        _assign_duplicate_groups(docs, settings)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = materialize_lookup_table(
        key_counts.filter("NOT leads OR count > 1").drop("count"), F.lit(4)
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    duplicated_leaders = skew_join(
        keyed, duplicate_keys.filter("leads"), "key", "left_semi"
    )
    unique_leaders = top_n_per_group(
        duplicated_leaders, ["key"], [F.xxhash64(F.to_json("row"))], 1
    )
    return (
        skew_join(keyed, duplicate_keys, "key", "left_anti")
        .unionByName(unique_leaders)
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return edges with the same connected components as the graph of all `fingerprint` pairs within the radius."""
    trees = materialize_lookup_table(
        _build_shard_trees(fingerprints, settings), 2 + 2 * F.size("nodes")
    )
    probes = trees.select(
        "shard",
        F.col("nodes").alias("probes"),
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
    ).repartition(F.col("probes")[0], "shard", "part")
    searches = skew_join(probes, trees, ["shard", "part"], "left").filter(
        F.isnotnull("nodes")
    )
    return map_batches(
        searches.select("probes", "nodes", "edges"),
        partial(_search_forest_batches, radius=settings.radius),
        EDGE_SCHEMA,
    )


def _assign_duplicate_groups(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    fingerprints = docs.select(
        document_key().alias("key"),
        simhash_fingerprint(settings.shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    with_roots = with_component_root(
        fingerprints,
        "fingerprint",
        find_connected_components(build_fingerprint_edges(fingerprints, settings)),
    )
    return skew_join(
        with_roots, with_roots.groupBy("root").agg(F.min("key").alias("leader")), "root"
    )


def _build_shard_trees(fingerprints: DataFrame, settings: NearDedupConfig) -> DataFrame:
    fingerprint = F.col("fingerprint")
    shard_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
            for mask in settings.shard_masks()
        )
    )
    members = materialize(fingerprints.select(fingerprint).distinct()).select(
        fingerprint, F.explode(shard_keys).alias("shard")
    )
    candidate_shards = members.groupBy("shard").count().filter("count > 1")
    part = F.pmod(
        F.xxhash64(fingerprint), F.ceil(F.col("count") / settings.tree_size)
    ).cast("int")
    parts = skew_join(members, candidate_shards, "shard").groupBy(
        "shard", part.alias("part")
    )
    grouped = parts.agg(F.sort_array(F.collect_set(fingerprint)).alias("nodes"))
    return map_batches(
        grouped,
        _build_forest_batches,
        "shard long, part int, nodes array<long>, edges array<int>",
    )


def _compute_simhashes(texts: list[str], width: int) -> pa.Array:
    shingles, shingle_counts = [], []
    for text in texts:
        words = text.encode().lower().split()
        shingles.append(
            zip(*(words[shift:] for shift in range(min(width, len(words)))))
        )
        shingle_counts.append(max(len(words) - width + 1, 1) if words else 0)
    hashes = map(
        xxh64_intdigest, map(b" ".join, chain.from_iterable(shingles)), repeat(_SEED)
    )
    return pa.array(
        simhash_by_group(
            np.fromiter(hashes, np.uint64, sum(shingle_counts)),
            np.array(shingle_counts),
        ).view(np.int64)
    )


def _build_forest_batches(batches: Batches) -> Batches:
    for batch in batches:
        forest = BKForest.grow(*flatten_list_column(batch["nodes"]))
        arrays = [
            to_list_array(forest.nodes, forest.sizes),
            to_list_array(forest.edges.astype(np.int32), forest.sizes),
        ]
        yield pa.record_batch(
            [batch["shard"], batch["part"], *arrays],
            names=["shard", "part", "nodes", "edges"],
        )


def _search_forest_batches(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        forest = BKForest(
            flatten_list_column(batch["nodes"])[0], *flatten_list_column(batch["edges"])
        )
        yield to_star_edges(
            forest.search(*flatten_list_column(batch["probes"]), radius)
        )
