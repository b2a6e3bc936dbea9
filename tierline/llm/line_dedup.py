"""Remove exact and near-duplicate lines across a corpus.

Identical normalised lines are collapsed first, regardless of frequency. Distinct lines land in the same
bucket when they share one of their rarest word n-grams, as similar lines always do, and only lines in
shared buckets are read again. These are compared in tiles of bounded size, skipping pairs that are
already in the same cluster. Line pairs are never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, named_struct
from tierline.llm.batches import map_batches, apply_text_udf
from tierline.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    with_component_root,
)
from tierline.llm.line_buckets import find_candidate_lines, collect_corpus_stats
from tierline.llm.line_tiles import find_spanning_edges, telling_words
from tierline.llm.lines import ENCODED_LINE_SCHEMA, WORD_DTYPE, encode_lines
from tierline.llm.tables import document_key, materialize_lookup_table
from tierline.operators.joins import skew_join, union_all
from tierline.session import configured
from tierline.sources.scratch import materialize

_WORDS_PER_SHARD = 1_000_000
# Each task sorts the keys of its shards. With many more shards per task it would spill a second copy to disk.
_SHARDS_PER_TASK = 4
_PARTITIONS = "spark.sql.shuffle.partitions"
# All tiles of a hot bucket go to one task if their lines total at most this many words.
_WORDS_PER_PARCEL = 4_000_000
# Every step materializes its output, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Two lines match if their word-level edit similarity is at least `similarity`. `tile_lines` does not affect results."""

    similarity: float = 0.8
    tile_lines: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def dedup_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Keep one occurrence per connected component of similar lines: the first in the document with the lowest id.

    Returns one row per input row: `document`, a struct of all input columns with the cleaned `text`, and
    `removed_lines`, the sorted zero-based numbers of the removed lines. Texts are split on line feeds, and
    lines without words are always kept, so null and empty texts are unchanged. Null ids sort last. Rows with
    the same id and text count as one document and are cleaned identically; other ties on id are broken by a
    hash. Empty input yields no rows. Comparing two long lines costs O(length + edits^2).
    """
    texts = docs.select(document_key().alias("key"), "text")
    corpus_stats = collect_corpus_stats(texts)
    weights = corpus_stats.weights
    shards = int(corpus_stats.uses.sum()) // _WORDS_PER_SHARD + 1
    num_partitions = max(
        shards // _SHARDS_PER_TASK, int(docs.sparkSession.conf.get(_PARTITIONS))
    )
    with configured(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF | {_PARTITIONS: str(num_partitions)}
    ):
        candidates = find_candidate_lines(
            texts, weights, shards, settings.similarity, corpus_stats
        )
        words = _get_line_words(texts, candidates.compared)
        clusters_df = _cluster_similar_lines(
            candidates.neighbourhoods, words, weights, shards, settings
        )
        occurrences_df = with_component_root(
            corpus_stats.occurrences, "line", materialize_lookup_table(clusters_df)
        )
        duplicate_roots_df = materialize_lookup_table(
            occurrences_df.groupBy("root").count().filter("count > 1").select("root")
        )
        duplicates_df = skew_join(
            occurrences_df, duplicate_roots_df, "root", "left_semi"
        ).select("root", "place")
        first_occurrences_df = duplicates_df.groupBy("root").agg(
            F.min("place").alias("kept")
        )
        return _remove_lines(
            docs,
            _group_lines_by_document(
                skew_join(duplicates_df, first_occurrences_df, "root").filter(
                    "place != kept"
                )
            ),
        )


def _group_lines_by_document(occurrences_df: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("place.line_no")).alias("lines")
    return materialize_lookup_table(
        occurrences_df.groupBy(F.col("place.key").alias("key")).agg(line_numbers),
        3 + F.size("lines"),
    )


def _cluster_similar_lines(
    members_df: DataFrame,
    words: DataFrame,
    weights: np.ndarray,
    shards: int,
    settings: LineDedupConfig,
) -> DataFrame:
    """Return the same clusters that an all-pairs comparison of the lines would produce.

    Each bucket is one tile unless it is hot (over `tile_lines` lines). A hot bucket is split into several tiles,
    and its minimum line, the `anchor`, is replicated to all of them. This connects a near-duplicate cluster of
    any size, and `split_hot_buckets` builds tiles for the remaining pairs. Those tiles are compared in passes,
    each shuffling at most about half as many words as the corpus contains.
    """

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        num_shards = max(shards, int(tiles_df.sparkSession.conf.get(_PARTITIONS)))
        sharded_df = skew_join(tiles_df, words, "line").withColumn(
            "shard", F.pmod("parcel", F.lit(num_shards))
        )
        return sharded_df.groupBy("shard").applyInArrow(
            lambda lines: find_spanning_edges(lines, settings.similarity), EDGE_SCHEMA
        )

    bucket_stats_df = members_df.groupBy("head").agg(
        _num_chunks(F.count("*"), settings).alias("chunks"),
        F.min("line").alias("anchor"),
    )
    hot_buckets_df = materialize_lookup_table(bucket_stats_df.filter("chunks > 1"))
    joined_df = skew_join(members_df, hot_buckets_df, "head", "left")
    own_chunk = F.array(F.pmod("line", "chunks"))
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    chunks_df = joined_df.withColumn(
        "chunk",
        F.explode(F.when(F.expr("line = anchor"), all_chunks).otherwise(own_chunk)),
    )
    tiles_df = chunks_df.selectExpr(
        "xxhash64(head, chunk) AS tile", "line", "line AS root"
    )
    initial_clusters_df = find_connected_components(
        find_edges(tiles_df.withColumn("parcel", F.col("tile")))
    )
    if hot_buckets_df.isEmpty():
        return initial_clusters_df
    hot_members_df = with_component_root(
        joined_df.filter(F.isnotnull("anchor")).select("anchor", "line").distinct(),
        "line",
        initial_clusters_df,
    )
    tile_batches_df = _batch_tiles(
        split_hot_buckets(hot_members_df, words, weights, settings)
    )
    num_passes = (
        2
        * (tile_batches_df.agg(F.sum("size")).first()[0] or 0)
        // (shards * _WORDS_PER_SHARD)
        + 1
    )
    pass_id = F.pmod(F.xxhash64("parcel"), F.lit(num_passes))
    edge_dfs = (
        materialize(find_edges(tile_batches_df.filter(pass_id == i)))
        for i in range(num_passes)
    )
    return find_connected_components(union_all([initial_clusters_df, *edge_dfs]))


def _batch_tiles(tiles_df: DataFrame) -> DataFrame:
    """Batch tiles for the shuffle, returning one row per line and batch (`parcel`) with the line's tiles in that batch.

    The larger a hot bucket, the more tiles each line joins by chance, so a bucket's tiles share one batch if they fit.
    """
    lines_df = materialize(
        tiles_df.groupBy("line", "anchor", "root", "size").agg(
            F.collect_list("tile").alias("tiles")
        )
    )
    bucket_sizes_df = lines_df.groupBy("anchor").agg(F.sum("size").alias("load"))
    joined_df = skew_join(
        lines_df,
        materialize_lookup_table(
            bucket_sizes_df.filter(F.col("load") > _WORDS_PER_PARCEL)
        ),
        "anchor",
        "left",
    )
    single_batch = F.array(named_struct(parcel="anchor", tile="tiles"))
    batch_per_tile = F.transform(
        "tiles", lambda tile: named_struct(parcel=tile, tile=F.array(tile))
    )
    batch_assignments = F.inline(
        F.when(F.isnull("load"), single_batch).otherwise(batch_per_tile)
    )
    return materialize_lookup_table(
        joined_df.select("line", "root", "size", batch_assignments), 4 + F.size("tile")
    )


def _get_line_words(texts: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return the hash (`line`) and encoded `words` of the distinct lines at the given occurrences."""
    matched_df = skew_join(texts, _group_lines_by_document(occurrences_df), "key")
    split_df = matched_df.select(
        "lines", optimizer_barrier(F.split("text", "\n")).alias("texts")
    )
    lines_df = split_df.select(
        F.explode(F.transform("lines", lambda line_no: F.col("texts")[line_no])).alias(
            "text"
        )
    )
    return materialize(
        lines_df.select(apply_text_udf(encode_lines, ENCODED_LINE_SCHEMA).alias("each"))
        .select("each.*")
        .distinct()
    )


def split_hot_buckets(
    hot_members_df: DataFrame,
    words: DataFrame,
    weights: np.ndarray,
    settings: LineDedupConfig,
) -> DataFrame:
    """Build tiles so that any two similar lines with the same `anchor` and a different `root` share a tile.

    Each hot bucket is split into sub-buckets (`cell`) by its lines' discriminative words. Sub-buckets with a
    single cluster are skipped, and the rest are grouped by their largest cluster (`contest`). If a group does
    not fit in one tile, only the lines outside that cluster are compared with all others, chunk by chunk.
    Each `tile` has one `anchor`, and each `line` comes with its `root` and its `size` in words.
    """
    lines_df = materialize(
        skew_join(words, materialize_lookup_table(hot_members_df), "line")
    )
    anchor_words_df = lines_df.filter("line = anchor").select(
        "anchor", F.col("words").alias("usual")
    )
    size = (F.length("words") / WORD_DTYPE.itemsize).cast("int").alias("size")
    with_anchor_words_df = skew_join(lines_df, anchor_words_df, "anchor").select(
        "anchor", "line", "root", size, "words", "usual"
    )
    extract_keys = partial(
        telling_words, weights=weights, similarity=settings.similarity
    )
    keys_df = map_batches(
        with_anchor_words_df,
        extract_keys,
        "anchor long, line long, root long, size int, telling array<long>",
    )
    exploded_df = keys_df.withColumn("word", F.explode("telling"))
    sub_buckets_df = materialize(
        exploded_df.select(
            F.xxhash64("anchor", "word").alias("cell"), "anchor", "line", "root", "size"
        )
    )

    grouped_cluster_sizes = (
        sub_buckets_df.groupBy("cell", "root").count().groupBy("cell")
    )
    largest_cluster_df = grouped_cluster_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("contest"),
        F.count("*").alias("groups"),
    )
    multi_cluster_df = skew_join(
        sub_buckets_df,
        materialize_lookup_table(
            largest_cluster_df.filter("groups > 1").drop("groups")
        ),
        "cell",
    )
    candidates_df = materialize(
        multi_cluster_df.groupBy("contest", "line", "root", "size").agg(
            F.min("anchor").alias("crowd")
        )
    )
    is_outside_cluster = F.col("root") != F.col("contest")
    line_counts = {
        "outer": F.count_if(is_outside_cluster),
        "inner": F.count_if(~is_outside_cluster),
        "chunks": F.count("*"),
    }
    chunk_count_cols = (
        _num_chunks(count, settings).alias(name) for name, count in line_counts.items()
    )
    chunk_counts_df = candidates_df.groupBy("contest").agg(
        F.min("crowd").alias("anchor"), *chunk_count_cols
    )

    outer_chunks = F.col("outer")
    inner_chunks = F.col("inner")
    fits_one_tile = F.col("chunks") == 1
    chunk = (
        F.when(fits_one_tile, 0)
        .when(is_outside_cluster, F.pmod("line", outer_chunks))
        .otherwise(outer_chunks + F.pmod("line", inner_chunks))
    )
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(fits_one_tile, 1)
        .when(is_outside_cluster, outer_chunks + inner_chunks)
        .otherwise(outer_chunks)
        - 1,
    )
    paired_df = skew_join(candidates_df, chunk_counts_df, "contest").withColumn(
        "partner", F.explode(paired_chunks)
    )
    tile = F.xxhash64(
        "contest", F.least(chunk, "partner"), F.greatest(chunk, "partner")
    )
    return paired_df.select(tile.alias("tile"), "anchor", "line", "root", "size")


def _num_chunks(line_count: Column, settings: LineDedupConfig) -> Column:
    return F.ceil(line_count / settings.tile_lines)


def _remove_lines(docs: DataFrame, removals_df: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    joined_df = skew_join(keyed_df, removals_df, "key", "left")
    split_df = joined_df.withColumn(
        "texts",
        optimizer_barrier(F.when(F.isnotnull("lines"), F.split("document.text", "\n"))),
    )
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("texts") - 1), "lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.col("texts")[line_no]),
        "\n",
    )
    text = F.when(F.isnull("lines"), F.col("document.text")).otherwise(cleaned_text)
    return split_df.withColumn("text", optimizer_barrier(text)).select(
        F.col("document").withField("text", F.col("text")).alias("document"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
