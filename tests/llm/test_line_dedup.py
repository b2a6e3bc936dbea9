"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_documents_df,
    replace_words,
    reference_connected_components,
    random_sentence,
    table,
    words,
)
from tests.support import get_physical_plan, rows
from tests.work import measured
from tierline.llm import line_dedup, line_tiles
from tierline.llm.line_buckets import (
    compute_blocking_keys,
    find_candidate_lines,
    collect_corpus_stats,
)
from tierline.llm.line_dedup import LineDedupConfig, split_hot_buckets, dedup_lines
from tierline.llm.lines import TokenizedLines, are_similar, encode_lines
from tierline.llm.words import Words, normalised
from tierline.session import configured

fast_settings = settings(database=None, deadline=None, derandomize=True)
WEIGHTS = np.arange(7, dtype=np.uint8)


def reference_similarity(left, right):
    costs = list(range(len(right) + 1))
    for row, left_token in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_token in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_token != right_token),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    max_length = max(len(left), len(right), 1)
    return (max_length - costs[-1]) / max_length


def get_blocking_keys(lines, similarity=LineDedupConfig().similarity):
    return [
        set(
            compute_blocking_keys(TokenizedLines([line]), WEIGHTS, similarity)[
                0
            ].tolist()
        )
        for line in lines
    ]


def run_line_dedup(spark, input_rows, **settings):
    return rows(
        dedup_lines(make_documents_df(spark, input_rows), LineDedupConfig(**settings)),
        "document.doc_id",
        "document.text",
    )


def neighbourhoods(spark, texts, partitions, shards):
    keyed_df = table(spark, "key long, text string", enumerate(texts)).repartition(
        partitions
    )
    return find_candidate_lines(keyed_df, WEIGHTS, shards, 0.8).neighbourhoods


def pairs_within_groups(memberships):
    lines_by_group = defaultdict(set)
    for group_id, line in memberships:
        lines_by_group[group_id].add(line)
    return {
        pair
        for lines in lines_by_group.values()
        for pair in combinations(sorted(lines), 2)
    }


def get_hot_bucket_pairs(spark, lines, tile_lines):
    bucket_df = table(
        spark,
        "anchor long, line long, root long",
        [(0, index, index) for index in range(len(lines))],
    )
    line_words_df = table(
        spark,
        "line long, words binary",
        enumerate(encode_lines(lines).field("words").to_pylist()),
    )
    return pairs_within_groups(
        rows(
            split_hot_buckets(
                bucket_df,
                line_words_df,
                WEIGHTS,
                LineDedupConfig(tile_lines=tile_lines),
            ),
            "tile",
            "line",
        )
    )


def make_mutated_lines():
    """Return small-vocabulary lines, made by lightly editing earlier ones, and the index pairs of similar lines."""
    rng = Random(3)
    lines = [
        Random(size).choices("aaabbcdefgh", k=size) for size in (4, 5, 9, 10, 15, 20)
    ]
    for _ in range(150):
        line = list(rng.choice(lines))
        position = rng.randrange(1, len(line) + 1)
        line[position : position + rng.randrange(2)] = rng.choices(
            "abcdefghijklmnop", k=rng.randrange(3)
        )
        lines.append(line)
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if reference_similarity(lines[a], lines[b]) >= 0.8
    }
    return [" ".join(line) for line in lines], similar_pairs


@fast_settings
@given(
    some.lists(
        some.tuples(*[some.text("abc", min_size=1, max_size=80)] * 2),
        min_size=1,
        max_size=5,
    )
)
def test_edit_similarity_matches_reference_levenshtein(pairs):
    token_hashes = np.frombuffer(
        "".join(map("".join, pairs)).encode(), np.uint8
    ) * np.uint32(0x9E3779B9)
    sizes = np.array([list(map(len, pair)) for pair in pairs])
    expected_scores = [reference_similarity(*pair) for pair in pairs]
    starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
    for threshold in {
        *expected_scores,
        *(min(score + 1e-9, 1) for score in expected_scores),
    }:
        assert are_similar(token_hashes, starts, sizes, threshold).tolist() == [
            score >= threshold for score in expected_scores
        ]


@fast_settings
@given(some.lists(some.text("aaaaaaaaaaaabé \n,", max_size=60)).map(" ".join))
def test_word_hashes_are_equal_iff_words_are_equal(text):
    normalised_text = normalised(text)
    tokenized = Words(normalised(text))
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(normalised_text.split(), hashes, strict=True)))
        == len(set(hashes))
        == len(set(normalised_text.split()))
    )
    assert tokenized.per_line.tolist() == [
        len(line.split()) for line in normalised_text.split(b"\n")
    ]


@pytest.mark.parametrize(
    ("joins", "tile_lines"),
    [({}, 1000), (NO_BROADCASTS, 3)],
    ids=["broadcast", "shuffled"],
)
def test_dedup_matches_all_pairs_reference(spark, joins, tile_lines):
    rng, lines = Random(2), [
        "echo " * size for size in (1, 2, 4, 5, 8, 10, 13, 30, 33, 40)
    ]
    for seed in range(5):
        # Reversing the words creates a second cluster with the same vocabulary.
        variants = [" ".join(words(seed, 40)[::step]) for step in (1, -1)]
        for i in range(30):
            variants.append(
                replace_words(
                    rng.choice(variants), rng.randrange(40), word=words(i, 1, "xyz")[0]
                )
            )
        lines += variants + variants[:3]
    rng.shuffle(lines)
    line_ids = range(len(lines))
    candidates = list(combinations(line_ids, 2))
    edges = [
        (a, b)
        for a, b in candidates
        if reference_similarity(lines[a].split(), lines[b].split()) >= 0.8
    ]
    retained_ids = set(reference_connected_components(line_ids, edges).values())
    assert len(edges) < len(candidates) and len(retained_ids) < len(set(lines)) / 2

    def make_documents(included_ids):
        return [
            (
                start,
                "\n".join(
                    lines[i] for i in range(start, start + 5) if i in included_ids
                ),
            )
            for start in line_ids[::5]
        ]

    with configured(spark, joins):
        assert run_line_dedup(
            spark, make_documents(line_ids), tile_lines=tile_lines
        ) == Counter(make_documents(retained_ids))


def test_near_duplicate_cluster_needs_one_comparison_per_line(monkeypatch):
    line, comparisons = random_sentence(1, 40), []
    cluster = encode_lines(
        [
            replace_words(line, i % 40, word=words(i, 1, "xyz")[0] * 2)
            for i in range(900)
        ]
    )
    distinct_lines = (
        pa.Table.from_struct_array(cluster).group_by(["line", "words"]).aggregate([])
    )
    tile = pa.table(
        {
            "tile": [0] * len(distinct_lines),
            "root": distinct_lines["line"],
            "words": distinct_lines["words"],
        }
    )
    monkeypatch.setattr(
        line_tiles,
        "are_similar",
        lambda *args: comparisons.extend(args[1]) or are_similar(*args),
    )
    assert (
        len(line_tiles.find_spanning_edges(tile, 0.8))
        == len(comparisons)
        == len(distinct_lines) - 1
    )


def test_splitting_hot_bucket_preserves_all_similar_pairs(spark):
    lines, similar_pairs = make_mutated_lines()
    assert len(similar_pairs) > 100 and similar_pairs <= get_hot_bucket_pairs(
        spark, lines, tile_lines=4
    )


def test_lines_that_only_share_a_template_are_never_paired(spark):
    template_args = [
        [f"{word}{suffix}" for suffix in "xyz"]
        for word in dict.fromkeys(words("filling", 3000))
    ]
    lines = [
        "posted by {} in the {} forum with tag {}".format(*args)
        for args in template_args
    ]
    assert get_hot_bucket_pairs(
        spark, [*lines, replace_words(lines[1], 2)], tile_lines=1000
    ) == {(1, len(lines))}


def test_single_word_edits_share_a_blocking_key_and_unrelated_lines_do_not():
    lines = [random_sentence(seed, 50) for seed in range(300)]
    original_keys = get_blocking_keys(lines)
    edited_keys = get_blocking_keys([replace_words(line, 7) for line in lines])
    assert all(left & right for left, right in zip(original_keys, edited_keys))
    assert not any(left & right for left, right in combinations(original_keys, 2))


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.7, 0.8, 0.9])
def test_similar_lines_always_share_a_blocking_key(similarity):
    rng, similar_count = Random(4), 0
    for seed in range(1500):
        vocabulary = words(seed, rng.choice([2, 5, 100]))
        original = rng.choices(vocabulary, k=rng.randint(1, 32))
        edited = list(original)
        for _ in range(int(len(original) * (1 - similarity)) + rng.randrange(3)):
            position = rng.randrange(len(edited) + 1)
            edited[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        if similarity <= reference_similarity(original, edited) < 1:
            similar_count += 1
            assert set.intersection(
                *get_blocking_keys([" ".join(original), " ".join(edited)], similarity)
            )
    assert similar_count > 300


def test_removes_lines_with_every_fifth_word_replaced_or_deleted(spark):
    lines = [random_sentence(size, size) for size in range(5, 70)]
    edit_positions = [range(2, len(line.split()) - 2, 5) for line in lines]
    for word in ("zzz", ""):
        near_duplicates = [
            replace_words(line, *positions, word=word)
            for line, positions in zip(lines, edit_positions)
        ]
        actual = run_line_dedup(
            spark, [(1, "\n".join(lines)), (2, "\n".join(near_duplicates))]
        )
        assert actual == Counter([(1, "\n".join(lines)), (2, "")])


def test_near_duplicates_share_one_candidate_group_with_many_shards(spark):
    partial_overlap = f"{random_sentence('other', 30)} {' '.join(random_sentence(1, 50).split()[:20])}"
    texts = [
        random_sentence(1, 50),
        replace_words(random_sentence(1, 50), 7),
        random_sentence(2, 50),
        random_sentence(2, 50).upper(),
        partial_overlap,
    ]
    group_sizes = rows(neighbourhoods(spark, texts, partitions=3, shards=2000), "head")
    assert list(group_sizes.values()) == [2]


def test_corpus_stats_count_every_word_and_line(spark):
    texts = [
        f"{random_sentence(seed, 3)}\n\n{random_sentence(-seed, 2)}"
        for seed in range(5000)
    ]
    stats = collect_corpus_stats(
        table(
            spark, "key long, text string", enumerate([*texts, None, ""])
        ).repartition(3)
    )
    slots = (TokenizedLines(texts).words % len(stats.uses)).astype(np.int64)
    assert stats.uses.sum() == 25_000 and np.array_equal(
        stats.uses, np.bincount(slots, minlength=len(stats.uses))
    )
    assert rows(stats.occurrences, "place.*") == Counter(
        (key, line_no) for key in range(5000) for line_no in (0, 2)
    )


def test_exact_duplicates_across_partitions_are_not_compared(spark):
    assert neighbourhoods(
        spark, [random_sentence(1, 50)] * 200, partitions=24, shards=3
    ).isEmpty()


def test_similar_lines_share_a_candidate_group_with_hot_keys(spark):
    lines, similar_pairs = make_mutated_lines()
    hashes = encode_lines(lines).field("line").to_pylist()
    candidate_pairs = pairs_within_groups(
        rows(neighbourhoods(spark, lines, partitions=2, shards=3))
    )
    assert {
        tuple(sorted([hashes[a], hashes[b]]))
        for a, b in similar_pairs
        if lines[a] != lines[b]
    } <= candidate_pairs


def test_shuffle_volume_scales_linearly_with_cluster_size(spark):
    def shuffled_rows_per_line(num_lines):
        texts = [
            replace_words(random_sentence(1, 30), i % 30, word="".join(words(i, 3)))
            for i in range(num_lines)
        ]
        with measured(spark) as metrics:
            assert (
                sum(
                    bool(text)
                    for _, text in run_line_dedup(
                        spark, enumerate(texts), tile_lines=50
                    )
                )
                == 1
            )
        return metrics.shuffled_by() / num_lines

    # A cluster lands in two to four candidate groups by chance, and each group shuffles six rows per line.
    assert shuffled_rows_per_line(1000) < 32 and shuffled_rows_per_line(16_000) < 32


def make_lines_with_shared_passage(count):
    """Return dissimilar lines that share one passage and some random words, and a near-duplicate of every tenth."""
    rng = Random(5)
    vocabulary = words("vocabulary", 3000)
    lines = [
        " ".join([*words("passage", 40), *rng.choices(vocabulary, k=60)])
        for _ in range(count)
    ]
    return lines, [replace_words(line, 70) for line in lines[::10]]


def test_hot_bucket_words_are_not_shuffled_once_per_key_collision(spark):
    lines, near_duplicates = make_lines_with_shared_passage(600)
    with measured(spark) as metrics:
        actual = run_line_dedup(
            spark, enumerate(lines + near_duplicates), tile_lines=200
        )
    assert actual == Counter(enumerate(lines + [""] * len(near_duplicates)))
    assert metrics.shuffled_by("(shard#") < 8 * len(lines)


def test_bucket_too_large_for_one_task_is_compared_in_multiple_passes(
    spark, monkeypatch
):
    lines, near_duplicates = make_lines_with_shared_passage(200)
    encoded = encode_lines(lines + near_duplicates)
    hashes = encoded.field("line").to_pylist()
    line_words_df = spark.createDataFrame(pa.Table.from_struct_array(encoded))
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PARCEL", 1000)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_SHARD", 700_000)
    bucket_df = line_words_df.selectExpr("0L AS head", "line")
    clusters_df = line_dedup._cluster_similar_lines(
        bucket_df, line_words_df, WEIGHTS, 1, LineDedupConfig(tile_lines=70)
    )
    assert rows(clusters_df) == Counter(
        (max(pair), min(pair)) for pair in zip(hashes[:200:10], hashes[200:])
    )


def test_handles_edge_case_rows(spark):
    long_text = random_sentence("long", 30_000)
    cases = [
        (1, "Page 1 of 3\n\n---\nFirst\nfirst!\n", "Page 1 of 3\n\n---\nFirst\n"),
        (2, "«PAGE 2, of 3»\r\n\n---\nSecond", "\n---\nSecond"),
        (3, None, None),
        (4, "", ""),
        (5, "Second\nTwice", "Twice"),
        (5, "Second\nTwice", "Twice"),
        (5, "Same id\nFirst", "Same id"),
        (None, "Nameless\nLast", "Nameless"),
        (6, f"Last\n{long_text}", f"Last\n{long_text}"),
        (7, replace_words(long_text, 5, 20_000), ""),
    ]
    result_df = dedup_lines(
        make_documents_df(spark, [row[:2] for row in cases])
    ).select("document.*")
    assert rows(result_df) == Counter(
        (doc_id, text, *CONFLICTING_COLUMNS) for doc_id, _, text in cases
    )
    assert get_physical_plan(result_df.filter("text != ''")).count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])
