"""Test SimHash grouping, BK-tree search and connected components against brute-force references."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_documents_df,
    replace_words,
    reference_connected_components,
    random_sentence,
    table,
)
from tests.support import get_physical_plan, rows
from tierline.llm.bk_trees import BKForest
from tierline.llm.components import find_connected_components
from tierline.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    simhash_fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tierline.session import configured


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def make_clustered_fingerprints(seed, count):
    """Generate fingerprints by flipping a few bits of earlier ones, to land just inside or outside the Hamming radius."""
    rng = Random(seed)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    return sorted(map(signed, set(fingerprints)))


def test_groups_match_all_pairs_reference(spark):
    originals = [random_sentence(seed, 400) for seed in range(8)]
    texts = [
        replace_words(text, *range(0, 40 * edits, 40))
        for text in originals
        for edits in range(6)
    ]
    texts += [
        None,
        "",
        " \t\x0b\n",
        "One",
        "oNE",
        "two  words",
        "É a b c",
        "é a b c",
        "a b",
        random_sentence(1, 30_000),
    ]
    fingerprints = list(map(simhash, texts))
    doc_ids = range(len(texts))
    roots = reference_connected_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert len(set(roots.values())) < len(set(fingerprints))
    groups_df = find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert rows(groups_df) == Counter(
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in doc_ids
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third, fourth = (random_sentence(seed, 50) for seed in range(4))
    input_rows = [
        (5, first),
        (5, first),
        (9, first),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
        (7, fourth),
    ]
    docs_df = make_documents_df(spark, [*input_rows, (2, None), (1, "")])
    expected = [(5, first), (5, second), (None, third), (7, fourth), (1, "")]
    assert rows(drop_near_duplicates(docs_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert docs_df.select(simhash_fingerprint(4)).first() == (simhash("a\ufffdb"),)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_splitting_shards_into_many_trees_preserves_components(spark, joins):
    fingerprints = make_clustered_fingerprints(1, 300)
    with configured(spark, joins):
        edges_df = build_fingerprint_edges(
            table(spark, "fingerprint long", zip(fingerprints)),
            NearDedupConfig(tree_size=3),
        )
        actual = reference_connected_components(fingerprints, edges_df.collect())
    assert actual == reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if reference_hamming_distance(*pair) <= 4
        ],
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == (not joins)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_forest_search_matches_brute_force_per_tree(radius):
    trees = [
        make_clustered_fingerprints(seed, count)
        for seed, count in ((1, 700), (2, 6), (3, 90))
    ] + [[-1]]
    probes = [
        [signed(value ^ mask) for value in tree for mask in (0, 1 << 63)]
        for tree in trees
    ]
    forest = BKForest.grow(np.concatenate(trees), np.array(list(map(len, trees))))
    batches = forest.search(
        np.concatenate(probes), np.array(list(map(len, probes))), radius
    )
    expected = [
        (a, b)
        for tree_probes, tree in zip(probes, trees)
        for a in tree_probes
        for b in tree
        if reference_hamming_distance(a, b) <= radius
    ]
    assert Counter(pair for batch in batches for pair in zip(*batch)) == Counter(
        expected
    )


def test_connected_components_across_tasks_match_reference(spark):
    rng = Random(4)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    rng.shuffle(edges)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = find_connected_components(
            table(spark, "one long, other long", edges), links_per_task=100
        )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(components_df) == Counter(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
