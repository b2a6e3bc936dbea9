"""Ranked lexical search using integer BM25 over an inverted index.

The index is partitioned by document into segments of bounded size, so very common terms do not cause
skew. A search fetches only the posting lists of its query terms. Each task scores one segment against
one block of queries and emits only the top documents for each query.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.batches import flatten_list_column, map_batches, apply_text_udf
from tierline.llm.postings import (
    MATCH_ALL_TERM,
    POSTINGS_SCHEMA,
    segments,
    extract_terms,
)
from tierline.llm.tables import materialize_lookup_table
from tierline.llm.top_scores import ScoredPostingList, find_top_scores
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize, scratch_location

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class RankingConfig:
    """BM25 settings: top `results` documents per query, with k1 = `k1_tenths` / 10 and b = `b_percent` / 100.

    For N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of length n with term frequency tf scores the weight times
    10^9 tf div (1000 tf + k1_tenths * m), where m = 100 - b_percent + (b_percent * n * N) div L.
    Integer arithmetic makes scores independent of summation order.

    `long_share` (the fraction of a segment's documents above which a posting list is traversed with
    skipping instead of fully scanned) and `queries_per_block` affect only performance.
    """

    results: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    long_share: float = 0.2
    queries_per_block: int = 1000

    def __post_init__(self) -> None:
        if (
            self.results < 1
            or self.queries_per_block < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, k1 must not be negative, and b must be from 0 to 100 percent"
            )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index whose `postings` hold the matching documents and term frequencies per segment and term."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, location: str | None = None, segment_bytes: int = 2**24
    ) -> SearchIndex:
        """Index `text` without a shuffle, writing to a new `location` or, by default, the shared checkpoint directory.

        Rows without terms, such as null or empty texts, are not indexed. Every other row counts as a document,
        including duplicates and rows with a null `doc_id`. Other columns are ignored. A text larger than a
        segment is indexed whole, using memory proportional to its size. Empty input produces an empty index.
        """
        location = location or scratch_location(docs.sparkSession, "index")
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        map_batches(
            texts, partial(segments, segment_bytes=segment_bytes), POSTINGS_SCHEMA
        ).write.parquet(location)
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> SearchIndex:
        """Load an existing index."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(location))

    def combined_with(self, *others: SearchIndex) -> SearchIndex:
        """Union this index with others, so that a growing corpus can be indexed incrementally.

        Nothing is rewritten or shuffled. Counts and lengths are aggregated at search time, so scores match
        those of a full rebuild. A document that appears in several indexes is counted once per index.
        """
        indexes = [self, *others]
        renumbered = (
            index.postings.withColumn(
                "segment", F.col("segment") * len(indexes) + offset
            )
            for offset, index in enumerate(indexes)
        )
        return SearchIndex(union_all(renumbered))

    def search(
        self, queries: DataFrame, config: RankingConfig = RankingConfig()
    ) -> DataFrame:
        """Return the top documents for each query's `text` as `query_id`, 1-based `rank`, `doc_id` and `score`.

        Query terms are deduplicated. Only positive scores are returned, so a null, empty or unmatched query
        produces no rows. Ties are broken by ascending `doc_id`, nulls last. Rows with the same `query_id`,
        including null, are merged into a single query. Other columns are ignored.
        """
        query_terms = materialize(_group_query_terms(queries, config.queries_per_block))
        term_width = F.octet_length("term") / 8 + 1
        terms = materialize_lookup_table(
            query_terms.select("term").distinct(), term_width
        )
        matches = skew_join(
            self.postings.select("term", "df", "uses"), terms, "term", "left_semi"
        )
        term_stats = materialize(
            matches.groupBy("term").agg(
                F.sum("df").alias("df"), F.sum("uses").alias("uses")
            )
        )
        num_docs, total_terms = term_stats.filter(
            F.col("term") == MATCH_ALL_TERM
        ).select("df", "uses").first() or (0, 0)

        idf = F.floor(1000 * F.log((2 * num_docs + 2) / (2 * F.col("df") + 1)))
        weighted = skew_join(
            query_terms, term_stats.select("term", idf.alias("weight")), "term"
        )
        postings = skew_join(
            self.postings,
            materialize_lookup_table(weighted, term_width + 2 + F.size("queries")),
            "term",
        )
        hits = (
            postings.drop("df", "uses")
            .groupBy("segment", "block")
            .applyInArrow(
                lambda group: _search_segment(group, num_docs, total_terms, config),
                "query_id long, doc_id long, score long",
            )
        )
        sort_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        ranked = top_n_per_group(
            hits, ["query_id"], sort_order, config.results, rank="rank"
        )
        return ranked.select("query_id", "rank", "doc_id", "score")


def _group_query_terms(queries: DataFrame, queries_per_block: int) -> DataFrame:
    """Collect query IDs into `queries` per `block` and `term`. Every query also includes `MATCH_ALL_TERM`."""
    num_blocks = max(ceil(queries.count() / queries_per_block), 1)
    query_id = F.col("query_id").cast("long").alias("query_id")
    terms = queries.select(
        query_id,
        F.explode(apply_text_udf(_distinct_terms, "array<string>")).alias("term"),
    )
    block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).alias("block")
    return terms.groupBy(block, "term").agg(
        F.collect_set(F.struct("query_id"))["query_id"].alias("queries")
    )


def _distinct_terms(texts: list[str]) -> pa.Array:
    return pa.array(
        [sorted({MATCH_ALL_TERM, *extract_terms(text)}) for text in texts],
        pa.list_(pa.string()),
    )


def _search_segment(
    postings: pa.Table, num_docs: int, total_terms: int, config: RankingConfig
) -> pa.Table:
    match_all_row = postings["term"].to_pylist().index(MATCH_ALL_TERM)
    doc_ids = postings["doc_ids"][match_all_row].as_py()
    doc_lengths = postings["counts"][match_all_row].as_py()
    norms = np.array(
        [
            100 - config.b_percent + config.b_percent * n * num_docs // total_terms
            for n in doc_lengths
        ]
    )

    (docs, doc_freqs), (term_freqs, _) = (
        flatten_list_column(postings[name].combine_chunks())
        for name in ("docs", "counts")
    )
    term_freqs = term_freqs.astype(np.int64)
    starts = np.cumsum(doc_freqs) - doc_freqs
    saturated_tf = (
        10**9 * term_freqs // (1000 * term_freqs + config.k1_tenths * norms[docs])
    )
    scores = np.repeat(postings["weight"].to_numpy(), doc_freqs) * saturated_tf
    spans = zip(
        starts.tolist(),
        (starts + doc_freqs).tolist(),
        np.maximum.reduceat(scores, starts).tolist(),
    )

    postings_by_query = defaultdict(list)
    for row, ((start, end, upper_bound), query_ids) in enumerate(
        zip(spans, postings["queries"].to_pylist())
    ):
        for query_id in query_ids if upper_bound and row != match_all_row else ():
            postings_by_query[query_id].append(
                ScoredPostingList(docs[start:end], scores[start:end], upper_bound)
            )
    hits = [
        {"query_id": query_id, "doc_id": doc_ids[doc], "score": score}
        for query_id, posting_lists in postings_by_query.items()
        for doc, score in find_top_scores(
            posting_lists, len(doc_ids), config.results, config.long_share
        )
    ]
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)
