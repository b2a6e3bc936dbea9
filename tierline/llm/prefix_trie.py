"""Build a trie of conversation prefixes to measure the savings from training on each shared prefix only once.

Each conversation is encoded as a path of turn digests, so no text is shuffled. The paths are range-partitioned
into shards, and each task builds the trie of one shard. A boundary may fall anywhere, even between duplicate
conversations, so a greeting shared by a third of all conversations causes no skew. Only the nodes along
a shard's two boundaries are incomplete, and only those are merged afterwards.
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import is_true, named_struct
from tierline.llm.batches import Batches, map_batches
from tierline.llm.tables import materialize_lookup_table
from tierline.llm.trie_shards import DIGEST_BYTES, SHARD_NODES_SCHEMA, build_shard_nodes
from tierline.operators.joins import skew_join, union_all
from tierline.sources.scratch import materialize

NODE_KEY = ("conv_id", "depth")
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_BATCH = 10_000
# Caps the conversation length used to size shards. Longer conversations are assumed to be rare.
_MAX_TYPICAL_TURNS = 500


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    `nodes` has one row per node, keyed by `conv_id`, its lowest member id, and `depth`, its number of turns:

        parent_conv_id   the parent's `conv_id`; null for the root, which has depth 0
        n_convs          number of members
        n_children       number of direct children
        n_leaves         number of leaves in its subtree
        saved_tokens     duplicated words in its subtree: the sum of (n_convs - 1) * words over the nodes
        words, digest    word count and digest of its last turn

    `endings` lists the conversations that end at each node, in arrays named `ended`. A very long list
    is split across several rows, each a sorted, non-overlapping run of ids.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn, joined from the trie's source table."""
        texts = turns.select(
            "conv_id",
            _turn_digest().alias("digest"),
            _null_to_empty("role"),
            _null_to_empty("text"),
        )
        return self.nodes.join(
            texts.dropDuplicates(["conv_id", "digest"]), ["conv_id", "digest"], "left"
        )

    def ending_checksums(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids that end there.

        The hash cannot be computed in parallel, so each node's runs are streamed in order through a single task.
        """
        ids = F.array_join(F.col("ended").cast("array<string>"), ",").cast("binary")
        runs = self.endings.select(
            *NODE_KEY, F.col("ended")[0].alias("first"), ids.alias("ids")
        )
        sorted_runs = (
            runs.repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "first")
            .drop("first")
        )
        checksums = map_batches(
            sorted_runs,
            _compute_checksums,
            "conv_id long, depth long, ends_sha256 string",
        )
        return self.nodes.join(checksums, list(NODE_KEY), "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = 500_000,
) -> PrefixTrie:
    """Build the prefix trie of `turns`, which has columns `conv_id`, `turn` (the sort key), `role` and `text`.

    `conversations` may list additional `conv_id` values; those without turns end at the root. A null role
    or text is treated as empty. Null turn numbers sort first and ties are broken by digest, so identical
    conversations get identical paths. A duplicate row counts as an extra turn. Rows with a null `conv_id`
    are dropped, and other columns are ignored. With no conversations the trie is empty, without even a root.

    Each text is read once and reduced to 20 bytes, whatever its length. A conversation's turns form one row.
    """
    paths = materialize(_build_conversation_paths(turns, conversations))
    sharded_paths = paths.repartitionByRange(
        _estimate_shard_count(paths, turns_per_shard), "path", "conv_id"
    )
    shard_nodes = materialize(
        map_batches(
            sharded_paths.withColumn("shard", F.spark_partition_id()),
            _build_node_batches,
            SHARD_NODES_SCHEMA,
        )
    )
    merged_nodes = materialize(
        _merge_shard_nodes(shard_nodes.filter(F.isnotnull("edge")).drop("ended"))
    )
    conv_id_lookup = materialize_lookup_table(
        merged_nodes.select("edge", "conv_id"), F.lit(1 + DIGEST_BYTES // 8)
    )

    def resolve_conv_id(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        return skew_join(
            df, conv_id_lookup.toDF(join_key, "whole"), join_key, "left"
        ).withColumn(id_column, F.coalesce("whole", id_column))

    nodes = resolve_conv_id(
        union_all([shard_nodes.filter(F.isnull("edge")), merged_nodes]),
        "parent_edge",
        "parent_conv_id",
    )
    endings = resolve_conv_id(
        shard_nodes.filter(F.size("ended") > 0), "edge", "conv_id"
    )
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", *COUNT_COLUMNS, "words", "digest"),
        endings.select(*NODE_KEY, "ended"),
    )


def _null_to_empty(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def _turn_digest() -> Column:
    length_prefixed = F.concat_ws(
        ":",
        F.octet_length(_null_to_empty("role")),
        _null_to_empty("role"),
        _null_to_empty("text"),
    )
    return F.unhex(F.substring(F.sha2(length_prefixed, 256), 1, 2 * DIGEST_BYTES))


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's concatenated turn digests as `path` and per-turn word counts as `words`."""
    conv_id = F.col("conv_id").cast("long")
    step = named_struct(
        turn="turn",
        digest=_turn_digest(),
        words=F.regexp_count(_null_to_empty("text"), F.lit(_WORD_PATTERN)),
    )
    rows = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        rows = union_all([rows, conversations.select(conv_id)])
    steps = (
        rows.filter(conv_id.isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )
    path = F.unhex(
        F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    return steps.select(
        "conv_id", path.alias("path"), F.col("steps.words").alias("words")
    )


def _estimate_shard_count(paths: DataFrame, turns_per_shard: int) -> int:
    """Size shards by the turn-weighted mean conversation length, since ranges balance conversations, not turns."""
    size = F.size("words").cast("double") + 1
    n_convs, weighted_mean_size = paths.agg(
        F.count("*"), F.sum(size * size) / F.sum(size)
    ).first()
    n_shards = ceil(
        n_convs * min(weighted_mean_size or 1, _MAX_TYPICAL_TURNS) / turns_per_shard
    )
    return max(n_shards, paths.sparkSession.sparkContext.defaultParallelism)


def _build_node_batches(batches: Batches) -> Batches:
    if shard := [batch for batch in batches if batch.num_rows]:
        yield from build_shard_nodes(pa.Table.from_batches(shard)).to_batches(
            _ROWS_PER_BATCH
        )


def _merge_shard_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Sum the partial counts of nodes that span several shards, correcting for each shard's local view.

    The nodes that a shard shares with earlier shards form a path from the root down to its `seam`.
    The shard counted each of them as a new child, and counted no savings for each one's first member.
    If the seam had no children in earlier shards, those shards also counted it as a leaf.
    """
    shard_with_children = F.when(F.col("n_children") > 0, F.col("shard"))
    first_shards = partial_nodes.groupBy("edge").agg(
        F.min("shard").alias("first_shard"),
        F.min(shard_with_children).alias("branches_in"),
    )
    flagged = skew_join(partial_nodes, first_shards, "edge").withColumn(
        "continues", F.col("shard") > F.col("first_shard")
    )
    was_leaf = ~is_true(F.col("branches_in") < F.col("shard"))
    seam = F.max(
        named_struct(depth="depth", path_words="path_words", was_leaf=was_leaf)
    )
    seams = flagged.filter("continues").groupBy("shard").agg(seam.alias("seam"))
    overcounts = {
        "n_convs": F.lit(0),
        "n_children": (F.col("depth") < F.col("seam.depth")).cast("int"),
        "n_leaves": F.col("seam.was_leaf").cast("int"),
        "saved_tokens": F.col("path_words") - F.col("words") - F.col("seam.path_words"),
    }
    corrected = {
        name: F.col(name) - F.when(F.col("continues"), overcounts[name]).otherwise(0)
        for name in COUNT_COLUMNS
    }
    counts = (F.sum(value).alias(name) for name, value in corrected.items())
    group_keys = ["edge", "parent_edge", "depth", "words", "digest"]
    return (
        skew_join(flagged, seams, "shard", "left")
        .groupBy(*group_keys)
        .agg(F.min("conv_id").alias("conv_id"), *counts)
    )


def _compute_checksums(batches: Batches) -> Batches:
    def hash_runs(runs) -> str:
        digest = sha256(next(runs)[-1])
        for run in runs:
            digest.update(b"," + run[-1])
        return digest.hexdigest()

    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    nodes = (
        (*node_key, hash_runs(runs))
        for node_key, runs in groupby(rows, lambda row: row[:-1])
    )
    while chunk := list(islice(nodes, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=[*NODE_KEY, "ends_sha256"]
        )
