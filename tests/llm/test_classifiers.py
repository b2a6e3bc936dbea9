"""Tests for the language and toxicity classifiers on held-out text."""

from collections import Counter
from math import exp, log
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_sentence,
    table,
    words,
)
from tests.support import index_by, rows
from tierline.errors import SourceSchemaError
from tierline.llm import language, toxicity
from tierline.llm.batches import apply_text_udf
from tierline.llm.language import (
    LanguageModel,
    NGramHasher,
    drop_unidentified,
    identify_languages,
)
from tierline.llm.toxicity import ToxicityConfig, ToxicityModel, score_toxicity

ALPHABETS = {"aa": "abcdeio", "bb": "defghio", "cc": "aeéöklm"}
LANGUAGE_LABELS = "lang string, text string"
TOXIC_LABELS = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ("grumblewort", "snarf", "blotzig")


@pytest.fixture(scope="module")
def languages(spark):
    train_rows = [
        (lang, random_sentence(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    return LanguageModel.fit(
        table(
            spark,
            LANGUAGE_LABELS,
            [*train_rows, (None, "abc"), ("dd", None), ("und", "xyz")],
        )
    )


def test_predicts_language_of_unseen_documents_from_full_text(spark, languages):
    cases = [
        (lang, random_sentence(seed, 8, alphabet).upper())
        for lang, alphabet in ALPHABETS.items()
        for seed in range(50, 70)
    ]
    cases.append(
        (
            "bb",
            random_sentence(1, 5000, ALPHABETS["aa"])
            + random_sentence(2, 60_000, ALPHABETS["bb"]),
        )
    )
    predictions = index_by(
        identify_languages(
            make_documents_df(spark, enumerate(text for _, text in cases)), languages
        ),
        "doc_id",
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions.values())


def test_drops_documents_without_letters_or_in_unknown_language(spark, languages):
    valid_rows = [(None, random_sentence(99, 30, ALPHABETS["aa"]))] * 2
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 …"),
            (4, random_sentence(1, 30, "жзиклмн")),
            *valid_rows,
        ],
    )
    assert rows(
        identify_languages(docs_df, languages).filter("doc_id < 4"),
        "lang_pred",
        "score",
    ) == {("und", 0.0): 3}
    assert rows(drop_unidentified(docs_df, languages)) == {
        (*valid_rows[0], *CONFLICTING_COLUMNS): 2
    }


def test_language_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    train_rows = [("aa", "abab"), ("aa", "bb"), ("bb", "abc ca")]
    num_buckets = 2**17
    odds = {}
    for lang, prior in (("aa", 2 / 3), ("bb", 1 / 3)):
        counts = Counter(
            ngram
            for label, text in train_rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        log_likelihood = sum(
            log(
                num_buckets
                * (counts[ngram] + 0.1)
                / (counts.total() + 0.1 * num_buckets)
            )
            for ngram in extract_ngrams("bca")
        )
        odds[lang] = exp((log(prior) + log_likelihood) / 2)
    model = LanguageModel.fit(
        table(spark, LANGUAGE_LABELS, train_rows), NGramHasher(longest=2)
    )
    prediction = identify_languages(
        make_documents_df(spark, [(1, "bca")]), model
    ).first()
    assert prediction == (
        1,
        "bb",
        pytest.approx(odds["bb"] / (1 + sum(odds.values())), rel=1e-4),
    )


@pytest.mark.parametrize(
    "taught, expected", [([], "und"), ([("zz", "same"), ("yy", "same")], "yy")]
)
def test_handles_empty_training_set_and_tied_languages(spark, taught, expected):
    model = LanguageModel.fit(table(spark, LANGUAGE_LABELS, taught))
    assert (
        identify_languages(make_documents_df(spark, [(1, "same")]), model)
        .first()
        .lang_pred
        == expected
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**18)
    with pytest.raises(SourceSchemaError):
        LanguageModel.fit(table(spark, LANGUAGE_LABELS, zip("abc", "abc")))


def make_comment(seed, num_insults, num_words=150):
    rng = Random(seed)
    tokens = rng.choices(words("vocabulary", 2000), k=num_words) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def test_separates_toxic_from_non_toxic_documents(spark):
    train_rows = [
        (seed, make_comment(seed, 3 * (seed % 5 == 0))) for seed in range(300)
    ]
    duplicates = [
        (seed, f"{make_comment('copied', 0)} {INSULTS[0]} {INSULTS[1]}")
        for seed in range(300, 600, 5)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, [*train_rows, *duplicates, (301, None)]),
        table(spark, TOXIC_LABELS, labels),
    )

    non_toxic = [
        None,
        "",
        "…",
        make_comment("copied", 0),
        make_comment("long", 0, 30_000),
        *(make_comment(-n, 0) for n in range(1, 20)),
    ]
    toxic = [make_comment(n, 3).upper() for n in range(1000, 1020)] + [
        f"{make_comment('late', 0, 20_000)} {make_comment('end', 8)}"
    ]
    docs_df = make_documents_df(
        spark, [(0, text) for text in non_toxic] + [(None, text) for text in toxic]
    )
    scored = score_toxicity(docs_df, model).collect()
    assert Counter((row.doc_id, row.score >= 0.3) for row in scored) == {
        (0, False): 24,
        (None, True): 21,
    }
    assert score_toxicity(docs_df, model).filter("score >= 0.3").count() == len(toxic)
    assert scored[0].score == min(row.score for row in scored) > 0
    assert min(scored[-1].suspect_windows) >= 20_000 // ToxicityConfig().window_words
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_toxicity_score_matches_per_window_compression_reference(spark):
    def encode(tokens):
        return toxicity._encode_texts([" ".join(tokens)])[0].tobytes()

    dictionary_bytes = encode(words("vocabulary", 40)), encode(INSULTS)
    compressors = [toxicity._build_compressor(data) for data in dictionary_bytes]
    texts = [make_comment(n, n, 40 * n) for n in range(1, 9)]

    def compute_margins(text):
        windows = [
            encode(text.split()[start : start + 16]) + bytes(64)
            for start in range(0, len(text.split()), 16)
        ]
        return [
            len(compressors[0].compress(window)) - len(compressors[1].compress(window))
            for window in windows
        ]

    def compute_score(margins):
        max_excess = max(
            sum(max(margin - 2, 0) for margin in margins[start : start + 8])
            for start in range(len(margins))
        )
        return 1 / (1 + exp(3 - 2 * (max_excess / (min(len(margins), 8) + 1)) ** 0.5))

    model = ToxicityModel(
        toxicity.CompressionDictionaries(*dictionary_bytes, window_words=16),
        threshold=2,
        intercept=-3,
        slope=2,
    )
    actual = index_by(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model), "doc_id"
    )
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        [compute_score(compute_margins(text)) for text in texts]
    )
    assert min(compute_margins(texts[-1])) < 0 < max(compute_margins(texts[-1]))


def fit_toxicity_model(spark, texts, is_toxic):
    labels_df = table(
        spark,
        TOXIC_LABELS,
        [(doc_id, int(is_toxic(doc_id))) for doc_id in range(len(texts))],
    )
    return ToxicityModel.fit(make_documents_df(spark, enumerate(texts)), labels_df)


def test_learned_dictionaries_shift_margins_in_opposite_directions(spark):
    toxic_phrase = " ".join(INSULTS)
    polite_phrase = "kindly warmest wishes"
    texts = [
        f"{make_comment(seed, 0, 40)} {polite_phrase if seed % 4 else toxic_phrase}"
        for seed in range(120)
    ]
    dictionaries = fit_toxicity_model(
        spark, texts, lambda doc_id: doc_id % 4 == 0
    ).dictionaries
    docs_df = make_documents_df(
        spark,
        enumerate(
            f"{random_sentence(1, 30, 'qrstuvw')} {suffix}"
            for suffix in (polite_phrase, "", toxic_phrase)
        ),
    )
    polite_margin, neutral_margin, toxic_margin = (
        row[0][0] for row in docs_df.select(dictionaries.margins()).collect()
    )
    assert polite_margin < neutral_margin == 0 < toxic_margin


def test_large_dictionary_keeps_all_class_specific_words_matchable(spark):
    vocabulary = sorted(set(words("insults", 12_000, "qrstuvwxyz")))
    permutations = [
        Random(seed).sample(vocabulary, len(vocabulary)) for seed in range(12)
    ]
    texts = [
        *map(" ".join, permutations),
        *(make_comment(seed, 0, 2000) for seed in range(300)),
    ]
    dictionaries = fit_toxicity_model(
        spark, texts, lambda doc_id: doc_id < 12
    ).dictionaries
    assert len(dictionaries.toxic) == 8 * len(
        set(toxicity._encode_texts(vocabulary)[0].tolist())
    )
    (margins,) = (
        make_documents_df(spark, [(1, texts[0])]).select(dictionaries.margins()).first()
    )
    assert min(margins[:-1]) > 4 * ToxicityConfig().window_words


def test_overfit_words_do_not_inflate_score(spark):
    texts = [make_comment(seed, 0, 60) for seed in range(400)]
    hashes_df = table(spark, "text string", zip(texts)).select(
        F.hash(apply_text_udf(toxicity._compute_minhashes, "long"))
    )
    first_fold_ids = [
        doc_id
        for doc_id, (group_hash,) in enumerate(hashes_df.collect())
        if group_hash % ToxicityConfig().folds == 0
    ][:12]
    toxic_docs = {
        doc_id: f"{texts[doc_id]} {INSULTS[0]} {texts[doc_id]}"
        for doc_id in first_fold_ids
    }
    toxic_docs = {
        doc_id: text
        for doc_id, text in toxic_docs.items()
        if toxicity._compute_minhashes([text])
        == toxicity._compute_minhashes([texts[doc_id]])
    }
    model = fit_toxicity_model(
        spark,
        [toxic_docs.get(doc_id, text) for doc_id, text in enumerate(texts)],
        toxic_docs.__contains__,
    )
    assert (
        toxicity._encode_texts([INSULTS[0]])[0][:1].tobytes()
        in model.dictionaries.toxic
    )
    assert (
        score_toxicity(make_documents_df(spark, toxic_docs.items()), model)
        .agg(F.max("score"))
        .first()[0]
        < 0.1
    )


@pytest.mark.parametrize("label, expected", [(None, 0), (0, 0), (1, 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, label, expected):
    docs_df = make_documents_df(
        spark, [(seed, make_comment(seed, 1)) for seed in range(20)]
    )
    model = ToxicityModel.fit(
        docs_df, table(spark, TOXIC_LABELS, [(seed, label) for seed in range(20)])
    )
    ((score,),) = rows(score_toxicity(docs_df, model), "score")
    assert score == pytest.approx(expected, abs=0.05)
