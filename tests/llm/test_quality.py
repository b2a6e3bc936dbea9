"""Test quality statistics against a pure-Python reference and the label model against known accuracies."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, random_sentence, words
from tests.support import rows
from tierline.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    compute_text_statistics,
)


def reference_statistics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = list(zip(*(tokens[shift:] for shift in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b ",
        "b\n",
        "é🙂\t",
        "#<",
        "\v",
        "\r\n",
        "\n",
        "\xa0",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 13)], k=rng.randrange(80)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        random_sentence(1, 20_000) + " " + random_sentence(1, 100),
        "spam " * 20_000,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(
        compute_text_statistics(make_documents_df(spark, enumerate(texts))), *columns
    )
    assert actual == Counter(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = Random(2)
    good_accuracies = [0.99, 0.9, 0.7, 0.95, 0.5]
    bad_accuracies = [0.6, 0.9, 0.8, 0.7, 0.5]

    def sample_votes(label, accuracies):
        return tuple(
            ABSTAIN if rng.random() < 0.3 else label if rng.random() < p else -label
            for p in accuracies
        )

    pattern_counts = Counter(
        (
            sample_votes(GOOD, good_accuracies)
            if i % 4
            else sample_votes(BAD, bad_accuracies)
        )
        for i in range(60_000)
    )
    model = LabelModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.03
    )


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    texts_by_category = {
        1: [random_sentence(seed, 120) for seed in range(200)],
        2: [random_sentence(seed, 120).rstrip(".") for seed in range(20)],
        3: ["### ".join(words(seed, 120)) for seed in range(15)],
        4: [" | ".join(words(seed, 120)) for seed in range(15)],
        5: [
            None,
            "",
            random_sentence(1, 19),
            f"{random_sentence(1, 16)} {random_sentence(2, 68)} {random_sentence(1, 16)}",
        ],
        None: [random_sentence(1, 20), random_sentence(1, 20)],
    }
    scored_df = score_quality(
        make_documents_df(
            spark,
            [
                (category, text)
                for category, texts in texts_by_category.items()
                for text in texts
            ],
        )
    )
    assert rows(scored_df, "doc_id", "base_failed", "kept") == {
        (category, category == 5, category in (1, 2, None)): len(texts)
        for category, texts in texts_by_category.items()
    }
    assert scored_df.filter("doc_id = 2").first().objections == ["sentence_ends"]


def test_handles_empty_input_and_single_good_document(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, random_sentence(1, 120))]))
        .first()
        .kept
    )
