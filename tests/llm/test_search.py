"""Test ranked search against brute-force scoring of every document."""

import re
from collections import Counter
from math import floor, log
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpus import (
    NO_BROADCASTS,
    make_documents_df,
    random_sentence,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows
from tierline.llm import queries, queries_sql
from tierline.llm.postings import extract_terms
from tierline.llm.search import RankingConfig, SearchIndex
from tierline.llm.top_scores import PostingCursor, ScoredPostingList, find_top_scores
from tierline.session import configured

fast_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=300
)


def reference_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(docs, query_rows, top_k):
    term_freqs = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in docs
        if reference_terms(text)
    ]
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def bm25_score(tf, terms):
        length_norm = 50 + 50 * tf.total() * len(term_freqs) // total_length
        idf = {
            term: floor(
                1000 * log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in terms
        )

    results = Counter()
    for query_id, text in query_rows:
        scored = [
            (bm25_score(tf, set(reference_terms(text))), doc_id)
            for doc_id, tf in term_freqs
        ]
        ranked = sorted(
            (hit for hit in scored if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        results.update(
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:top_k], 1)
        )
    return results


def make_queries_df(spark, query_rows):
    return with_conflicting_columns(
        table(spark, "query_id long, text string", query_rows)
    )


def scored_list(scores):
    doc_ids = sorted(scores)
    return ScoredPostingList(
        np.array(doc_ids, np.int32),
        np.array([scores[doc_id] for doc_id in doc_ids]),
        max(scores.values()),
    )


@fast_settings
@given(some.text(some.characters(max_codepoint=0x3000, exclude_categories=["Cs"])))
def test_extract_terms_matches_regex_reference(text):
    assert extract_terms(text) == reference_terms(text)


@fast_settings
@given(
    some.lists(
        some.dictionaries(some.integers(0, 29), some.integers(0, 6), min_size=1),
        max_size=7,
    ),
    some.integers(1, 35),
    some.sampled_from([0, 0.1, 0.3, 1]),
)
def test_top_scores_match_brute_force_for_any_long_list_threshold(
    posting_lists, top_k, long_list_threshold
):
    totals = sum(map(Counter, posting_lists), Counter())
    expected = sorted(totals.items(), key=lambda hit: (-hit[1], hit[0]))[:top_k]
    assert (
        find_top_scores(
            list(map(scored_list, posting_lists)), 30, top_k, long_list_threshold
        )
        == expected
    )


def test_skips_most_postings_in_long_lists(monkeypatch):
    rng = Random(1)
    visited_docs = []
    original_take = PostingCursor.take
    long_lists = [
        scored_list({doc: rng.randint(1, 20) for doc in range(0, 20_000, step)})
        for step in (1, 2, 3)
    ]
    short_lists = [
        scored_list({rng.randrange(20_000): rng.randint(100, 900) for _ in range(300)})
        for _ in range(5)
    ]
    monkeypatch.setattr(
        PostingCursor,
        "take",
        lambda cursor, doc: visited_docs.append(doc) or original_take(cursor, doc),
    )
    actual = find_top_scores(long_lists + short_lists, 20_000, 10, 0.2)
    assert 40 <= len(visited_docs) < 200
    assert actual == find_top_scores(long_lists + short_lists, 20_000, 10, 1)


@pytest.mark.parametrize(
    ("segment_bytes", "ranking", "joins"),
    [
        (2**24, RankingConfig(), {}),
        (9000, RankingConfig(results=7, queries_per_block=8), NO_BROADCASTS),
    ],
    ids=["one block", "many segments and blocks"],
)
def test_search_matches_brute_force_reference(spark, segment_bytes, ranking, joins):
    rng = Random(2)
    vocabulary = words("vocabulary", 400)

    def sample_text(size):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 401)], k=size)
        )

    duplicate_text = sample_text(30)
    doc_ids = rng.sample(range(5000), 900)
    docs = [
        (doc_id, sample_text(rng.randint(1, 80)) if doc_id % 3 else duplicate_text)
        for doc_id in doc_ids
    ]
    query_rows = [
        (0, duplicate_text),
        (1, vocabulary[0]),
        *((query_id, sample_text(rng.randint(1, 25))) for query_id in range(2, 30)),
    ]
    with configured(spark, joins):
        index = SearchIndex.build(
            make_documents_df(spark, docs).repartition(3), segment_bytes=segment_bytes
        )
        assert rows(
            index.search(make_queries_df(spark, query_rows), ranking)
        ) == reference_search(docs, query_rows, ranking.results)


def test_reopened_index_handles_edge_case_rows(spark, location):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "Größe x_Y"),
        (5, "GRÖßE"),
        (6, "tie"),
        (6, "tie"),
        (None, "tie"),
    ]
    docs += [
        (-7, "tie"),
        (8, f"{random_sentence('long', 60_000)} needle"),
        (9, "z" * 100_000),
    ]
    query_rows = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "größe y y"),
        (5, "Tie"),
        (None, "needle"),
        (6, "z" * 100_000),
    ]
    SearchIndex.build(make_documents_df(spark, docs), location)
    result_df = SearchIndex.open(spark, location).search(
        make_queries_df(spark, [*query_rows, (5, "tie"), (7, "x"), (7, "needle")])
    )
    assert rows(result_df) == reference_search(docs, [*query_rows, (7, "x needle")], 50)
    assert [
        row.doc_id for row in result_df.filter("query_id = 5").orderBy("rank").collect()
    ] == [-7, 6, 6, None]


def test_combined_indexes_rank_like_a_single_index(spark):
    docs = [
        (doc_id, f"{random_sentence(doc_id % 7, 3 + doc_id % 5)} shared")
        for doc_id in range(60)
    ]
    batches = [docs[::2], [], docs[1::2], docs[:3]]
    first, *middle, last = (
        SearchIndex.build(make_documents_df(spark, batch)) for batch in batches
    )
    query_rows = [(1, "shared"), (2, random_sentence(3, 7))]
    result_df = (
        first.combined_with(*middle)
        .combined_with(last)
        .search(make_queries_df(spark, query_rows))
    )
    assert rows(result_df) == reference_search([*docs, *docs[:3]], query_rows, 50)


def test_empty_documents_or_queries_return_no_rows(spark):
    assert (
        SearchIndex.build(make_documents_df(spark, []))
        .search(make_queries_df(spark, [(1, "word")]))
        .collect()
        == []
    )
    assert (
        SearchIndex.build(make_documents_df(spark, [(1, "word")]))
        .search(make_queries_df(spark, []))
        .collect()
        == []
    )


def test_best_matching_documents_matches_reference_sql(spark, sample_extracts):
    corpus = sample_extracts / "sf0.01"
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = db.execute(queries_sql.BEST_MATCHING_DOCUMENTS).fetchall()
    result_df = queries.best_matching_documents(spark, str(corpus))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), expected)
