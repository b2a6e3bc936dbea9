"""Test the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    NO_BROADCASTS,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tierline.llm.prefix_trie import COUNT_COLUMNS, NODE_KEY, build_prefix_trie
from tierline.llm.tables import SCHEMAS
from tierline.session import configured

COLUMNS = (*NODE_KEY, "parent_conv_id", *COUNT_COLUMNS, "ends_sha256")


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1].split()) if prefix else 0
            )

    def build_node(prefix, conv_ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        return (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            *counts,
            checksum(terminal_ids),
        )

    return Counter(build_node(*item) for item in ids_by_prefix.items())


def checksum(ids):
    return sha256(ids.encode()).hexdigest()


def make_turns_df(spark, turn_rows):
    return with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], turn_rows)
    ).withColumn("path", F.lit("path"))


def make_trie_df(spark, conversations, **settings):
    turn_rows = [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    Random(0).shuffle(turn_rows)
    return build_prefix_trie(
        make_turns_df(spark, turn_rows),
        table(spark, "conv_id long", zip(conversations)),
        **settings,
    )


def test_small_trie_matches_hand_computed_nodes(spark):
    greeting = ("user", "hello there")
    reply = ("assistant", "how are you")
    other_reply = ("assistant", "yes")
    trie = make_trie_df(
        spark,
        {
            10: [greeting, reply],
            9: [greeting, reply],
            3: [greeting],
            4: [greeting, other_reply],
            5: [other_reply],
            6: [],
        },
    )
    assert rows(trie.ending_checksums(), *COLUMNS) == Counter(
        [
            (3, 0, None, 6, 2, 3, 9, checksum("6")),
            (3, 1, 3, 4, 2, 2, 9, checksum("3")),
            (9, 2, 3, 2, 0, 1, 3, checksum("9,10")),
            (4, 2, 3, 1, 0, 1, 0, checksum("4")),
            (5, 1, 3, 1, 0, 1, 0, checksum("5")),
        ]
    )


@pytest.mark.parametrize(
    ("turns_per_shard", "joins"),
    [(10**6, {}), (150, NO_BROADCASTS)],
    ids=["few", "many shards"],
)
def test_nodes_match_brute_force_reference(spark, turns_per_shard, joins):
    rng, generated = Random(turns_per_shard), [[]]
    turn_pool = [
        (role, random_sentence(size, size))
        for role in ("user", "assistant")
        for size in (1, 4)
    ]
    for _ in range(400):
        base_turns = rng.choice(generated)
        prefix_length = rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        generated.append(
            base_turns[:prefix_length]
            + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 1, 2, 20]))
        )
    conversations = dict(zip(rng.sample(range(-500, 2000), len(generated)), generated))
    with configured(spark, joins):
        actual = rows(
            make_trie_df(
                spark, conversations, turns_per_shard=turns_per_shard
            ).ending_checksums(),
            *COLUMNS,
        )
    assert actual == reference_trie_nodes(conversations)


def test_duplicate_conversations_are_distributed_across_shards(spark):
    common_prefix = [("system", "be brief"), ("user", "hi")]
    conversations = {
        conv_id: common_prefix + [("user", str(conv_id))] * (conv_id % 3)
        for conv_id in range(3000)
    }
    trie = make_trie_df(spark, conversations, turns_per_shard=600)
    run_lengths = [len(row.ended) for row in trie.endings.filter("depth = 2").collect()]
    assert sum(run_lengths) == 1000 and max(run_lengths) < 300
    assert rows(trie.ending_checksums(), *COLUMNS) == reference_trie_nodes(
        conversations
    )


def test_handles_edge_case_rows(spark):
    long_text = random_sentence("long", 50_000)
    turns_df = make_turns_df(
        spark,
        [
            *[
                (1, 0, "user", "b"),
                (1, None, None, None),
                (2, 5, "user", "b"),
                (2, 4, "", ""),
            ],
            *[(3, 0, "a", "x"), (3, 0, "a", "y"), (4, 7, "a", "y"), (4, 7, "a", "x")],
            *[
                (5, 0, "a:", "b"),
                (6, 0, "a", ":b"),
                (7, 0, "user", long_text),
                (7, 0, "user", long_text),
                (8, 0, "user", long_text),
            ],
            (None, 0, "user", "of no conversation"),
        ],
    )
    actual = rows(
        build_prefix_trie(turns_df).with_turns(turns_df),
        *NODE_KEY,
        "n_convs",
        "saved_tokens",
        "role",
        "text",
    )
    tied_rows = [row for row in actual if row[0] == 3]
    assert sorted(row[:4] for row in tied_rows) == [(3, 1, 2, 2), (3, 2, 2, 1)]
    assert actual - Counter(tied_rows) == Counter(
        [
            (1, 0, 8, 50_003, None, None),
            *[
                (1, 1, 2, 1, "", ""),
                (1, 2, 2, 1, "user", "b"),
                (5, 1, 1, 0, "a:", "b"),
                (6, 1, 1, 0, "a", ":b"),
            ],
            *[(7, 1, 2, 50_000, "user", long_text), (7, 2, 1, 0, "user", long_text)],
        ]
    )


def test_long_conversation_does_not_pad_shorter_ones(spark):
    long_conversation = [("user", f"turn {index}") for index in range(5000)]
    trie = make_trie_df(
        spark,
        {
            0: long_conversation,
            1: long_conversation[:4000],
            **{conv_id: [("user", str(conv_id))] for conv_id in range(2, 500)},
        },
    )
    assert trie.nodes.count() == 1 + 5000 + 498
    assert rows(trie.nodes.filter("depth = 0"), *COUNT_COLUMNS) == Counter(
        [(500, 499, 499, 8000)]
    )


def test_handles_input_without_turns(spark):
    assert make_trie_df(spark, {}).ending_checksums().collect() == []
    assert rows(
        make_trie_df(spark, {2: [], 1: []}).ending_checksums(), *COLUMNS
    ) == reference_trie_nodes({1: [], 2: []})
