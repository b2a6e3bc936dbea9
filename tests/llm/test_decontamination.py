"""Tests for benchmark leak detection against a brute-force reference that fingerprints and compares every window."""

import re
from collections import Counter
from math import log1p
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_documents_df,
    replace_words,
    random_sentence,
    table,
)
from tests.support import index_by, rows
from tierline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tierline.session import configured

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"\w+", text.lower())


def count_shingles(found):
    return Counter(zip(*(found[shift:] for shift in range(min(len(found), 3)))))


def bits(found):
    hashes = np.array([xxh64_intdigest(word.encode(), 42) for word in found], np.uint64)
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) > len(
        found
    )


def reference_best_windows(text, items):
    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))

    def sum_idf_weights(counts):
        return sum(
            count * log1p(len(items) / max(doc_freq[shingle], 1))
            for shingle, count in counts.items()
        )

    tokens = split(text)
    for item_id, item in enumerate(items):
        leaks, item_shingles = [], count_shingles(item)
        for start in range(len(tokens) - len(item) + 1):
            window = tokens[start : start + len(item)]
            similarity = round(
                sum_idf_weights(count_shingles(window) & item_shingles)
                / sum_idf_weights(count_shingles(window) | item_shingles),
                9,
            )
            if (
                distance := (bits(window) != bits(item)).sum()
            ) <= 11 and similarity >= 0.7:
                leaks.append((item_id, similarity, distance, start, len(item)))
        if leaks:
            yield max(leaks, key=lambda leak: leak[1])


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_leaks_match_brute_force_search(spark, joins):
    rng = Random(3)
    template = random_sentence("template", 12)
    items = [random_sentence(size, size) for size in (5, 14, 30, 60, 90)] + [
        f"{template} {random_sentence(n, 25)}" for n in "abc"
    ]
    items.append("echo " * 20)
    texts = [
        template,
        random_sentence("clean", 200),
        " ".join(items),
        "echo " * 19 + "end",
    ]
    for item in items:
        size = len(item.split())
        for positions in (
            (),
            (0,),
            (size - 1, size - 2),
            (size // 2,),
            rng.sample(range(size), 3),
            range(size // 9),
        ):
            prefix, suffix = (
                random_sentence(rng.random(), rng.choice([0, 1, 20])) for _ in range(2)
            )
            texts.append(f"{prefix} {replace_words(item, *positions)} {suffix}")
    expected = [
        list(reference_best_windows(text, list(map(split, items)))) for text in texts
    ]
    assert (
        sum(leak[1] < 1 for leaks in expected for leak in leaks) > 10
        and expected.count([]) > 10
    )
    with configured(spark, joins):
        actual = index_by(
            find_leaks(
                make_documents_df(spark, enumerate(texts)),
                table(spark, BENCHMARK_SCHEMA, enumerate(items)),
            ),
            "doc_id",
        )
    assert [
        list(map(tuple, actual[doc_id].leaks)) for doc_id in range(len(texts))
    ] == expected
    assert all(row.contaminated == bool(row.leaks) for row in actual.values())


def test_handles_edge_case_rows(spark):
    question = random_sentence("question", 20, "abßé")
    answer = random_sentence("answer", 30)
    null_id_text = random_sentence("nameless", 15)
    items = [
        (1, f"{question}\n{answer}"),
        (1, f"{question}\n{answer}"),
        (None, null_id_text),
        (2, None),
        (3, "very short"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "short, very"),
        (4, random_sentence(4, 40)),
        (4, random_sentence(4, 40)),
        (None, random_sentence(5, 40)),
    ]
    contaminated_rows = [
        (4, question.upper().replace(" ", " | ")),
        (None, null_id_text),
        (None, null_id_text),
        (5, "A VERY short item"),
        (6, f"{random_sentence('long', 30_000)} {answer}"),
    ]
    result_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows),
        table(spark, BENCHMARK_SCHEMA, items),
    )
    assert rows(result_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_flags_single_word_edits_but_not_shuffled_items(spark):
    rng = Random(4)
    items = [random_sentence(seed, 20 + seed % 41) for seed in range(246)]
    edited = [
        replace_words(item, rng.randrange(3, len(item.split()) - 3)) for item in items
    ]
    shuffled = [" ".join(rng.sample(item.split(), len(item.split()))) for item in items]
    docs_df = make_documents_df(
        spark,
        enumerate(
            f"{random_sentence('head', 9)} {text} {random_sentence('tail', 9)}"
            for text in edited + shuffled
        ),
    )
    flagged_df = find_leaks(
        docs_df, table(spark, BENCHMARK_SCHEMA, enumerate(items))
    ).filter("contaminated")
    flagged_counts = rows(flagged_df.selectExpr(f"doc_id < {len(items)}"))
    assert flagged_counts[(True,)] >= 0.97 * len(items) and not flagged_counts[(False,)]


def test_drops_cleaned_documents_that_retain_part_of_original_leak(spark):
    lines = [random_sentence(seed, 10) for seed in range(3)]
    originals = [
        (doc_id, "\n".join([random_sentence("own", 20), *lines])) for doc_id in (1, 2)
    ] + [(3, lines[1])]
    cleaned = [
        (1, f"{lines[0]}\n{lines[2]}"),
        (2, random_sentence("own", 20)),
        (3, lines[1]),
    ]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "\n".join(lines))])
    result_df = drop_contaminated(
        make_documents_df(spark, cleaned),
        benchmark_df,
        originals=make_documents_df(spark, originals),
    )
    assert rows(result_df, "doc_id") == {(2,): 1, (3,): 1}


def test_handles_empty_inputs(spark):
    single_row = [(1, random_sentence(1, 20))]
    assert (
        find_leaks(
            make_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, single_row)
        ).collect()
        == []
    )
    assert find_leaks(
        make_documents_df(spark, single_row), table(spark, BENCHMARK_SCHEMA, [])
    ).collect() == [(1, False, [])]


def test_hamming_join_finds_all_fingerprints_within_radius(spark):
    rng = Random(5)
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in range(15)
        for _ in range(40)
    ]
    fingerprints = (np.array(bit_masks, np.uint64).view(np.int64) ^ -12345).tolist()
    windows_df = table(
        spark,
        "window long, fingerprint long, size int",
        [(*row, 9) for row in enumerate(fingerprints)],
    )
    passages_df = table(
        spark,
        "passage long, fingerprint long, size int",
        [(1, -12345, 9), (2, -12345, 10)],
    )
    expected = [
        (window, 1, mask.bit_count())
        for window, mask in enumerate(bit_masks)
        if mask.bit_count() <= 11
    ]
    assert rows(join_within_hamming_radius(windows_df, passages_df, 11)) == Counter(
        expected
    )
