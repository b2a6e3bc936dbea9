"""Tests for secret scanning. All credentials are synthetic, generated for these tests."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_sentence, table, with_conflicting_columns
from tests.support import rows
from tierline.llm.secret_scan import (
    SecretModel,
    dictionary_coverage,
    find_candidates,
    find_frequent_words,
    scan_secrets,
)

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
DICTIONARY = ("insert", "your", "token", "here", "change", "this", "value")


def finding(seed):
    """Return a labelled secret, or a false positive that differs only in context, path or use of dictionary words."""
    rng = Random(seed)
    value = f"{rng.getrandbits(160):040x}"
    placeholder = "".join(rng.choices(DICTIONARY, k=8))
    path, prefix, value, is_secret = [
        ("app/client.py", 'token = "', value, True),
        ("app/client.py", 'commit = "', value, False),
        ("tests/client.py", 'token = "', value, False),
        ("app/client.py", 'token = "', placeholder, False),
    ][seed % 4]
    return (
        path,
        f"{random_sentence(seed, 3)} {prefix}",
        value,
        f'" {random_sentence(-seed, 3)}',
        is_secret,
    )


def files(spark, records):
    return with_conflicting_columns(
        table(spark, "doc_id long, source string, text string", records)
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    return find_frequent_words(
        files(
            spark,
            [
                (1, None, " ".join(DICTIONARY * 2).title() + " rare a a a"),
                (2, "", None),
            ],
        )
    )


@pytest.fixture(scope="module")
def model(spark, dictionary):
    edge_cases = [
        (None, None, "", None, False),
        ("a", "b", None, "c", True),
        ("a", "b", "c", "d", None),
        finding(0),
    ]
    return SecretModel.fit(
        table(spark, FINDINGS_SCHEMA, [*map(finding, range(400)), *edge_cases]),
        dictionary,
    )


def test_classifier_rejects_unseen_false_positives(spark, model):
    cases = dict(zip(range(1000, 1080), map(finding, range(1000, 1080))))
    findings_df = scan_secrets(
        files(
            spark, [(seed, case[0], "".join(case[1:4])) for seed, case in cases.items()]
        ),
        model,
    )
    expected = [
        (seed, len(case[1]), len(case[2]), f"{case[2][:4]}…", case[4])
        for seed, case in cases.items()
    ]
    assert rows(
        findings_df, "doc_id", "start", "length", "preview", "is_secret"
    ) == Counter(expected)
    assert scan_secrets(files(spark, []), model).collect() == []


def test_finds_all_candidate_spans_in_edge_case_rows(spark):
    token = finding(0)[2]
    blob = "Zm9v" * 20_000 + "=="
    text = f"🙂 {token},{token} extraordinarilylongword\nPassword: hunter!2 {random_sentence(1, 30_000)} {blob}"
    docs_df = files(
        spark,
        [
            (1, "a", text),
            (1, "a", text),
            (None, None, token),
            (2, "a", None),
            (3, "a", ""),
        ],
    )
    matches = re.finditer(f"{token}|hunter!2|(?:Zm9v)+==", text)
    expected = [(1, match.start(), match[0]) for match in matches] + [(None, 0, token)]
    assert rows(find_candidates(docs_df), "doc_id", "start", "value") == Counter(
        expected
    )


def test_coverage_counts_overlapping_words_once(spark, model, dictionary):
    assert {row.word for row in dictionary.collect()} == set(DICTIONARY)
    values_df = table(
        spark, "value string", [("InsertOKEN",), ("12your34",), ("nothing",), ("",)]
    )
    coverage_df = dictionary_coverage(values_df, model.dictionary).join(
        values_df, F.xxhash64("value") == F.col("value_hash")
    )
    assert rows(coverage_df, "value", "coverage") == {
        ("InsertOKEN", 1.0): 1,
        ("12your34", 0.5): 1,
    }


def test_coverage_matches_brute_force_search_for_any_word_length(spark):
    rng = Random(1)
    words = [*DICTIONARY, "internationalisation"]
    values = {
        "".join(rng.choices([*words, "7", "x_", "Q"], k=rng.randint(1, 6)))
        for _ in range(200)
    }

    def get_covered_positions(value):
        return {
            pos
            for word in words
            for match in re.finditer(word, value)
            for pos in range(*match.span())
        }

    model = SecretModel.fit(
        table(spark, FINDINGS_SCHEMA, []), table(spark, "word string", zip(words))
    )
    values_df = table(spark, "value string", zip(values))
    coverage_df = dictionary_coverage(values_df, model.dictionary).join(
        values_df, F.xxhash64("value") == F.col("value_hash")
    )
    expected = {
        (value, len(get_covered_positions(value)) / len(value)): 1
        for value in values
        if get_covered_positions(value)
    }
    assert rows(coverage_df, "value", "coverage") == expected


def test_reports_all_candidates_without_training_data(spark, dictionary):
    untrained_model = SecretModel.fit(table(spark, FINDINGS_SCHEMA, []), dictionary)
    assert rows(
        scan_secrets(files(spark, [(1, None, finding(1)[2])]), untrained_model),
        "is_secret",
    ) == {(True,): 1}
