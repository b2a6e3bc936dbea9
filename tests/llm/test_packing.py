"""Test sequence packing against a list-based best-fit reference and the tokenizers library's token IDs."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, random_sentence
from tierline.llm.packing import (
    OpenBins,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tierline.llm.queries import tokenizer_file
from tierline.llm.tokens import encoder


def reference_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(str(tokenizer_path or tokenizer_file()))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = Random(1)
    tokenizer_path = Path(tokenizer_file()).with_name(name)
    fragments = [
        *"aeinrst   \n\t\r\x00\x1c\x85\xa0'.-019éß語🙂́",
        "'s",
        "'LL",
        "tion",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["a" * 20_000, " " * 400_000 + "x", "\n" * 1_100_000]
    encode = encoder(tokenizer_path.read_text("utf-8"))
    assert [encode(text).tolist() for text in texts] == reference_token_ids(
        texts, tokenizer_path
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_use_best_fit_and_evict_fullest_bin(limit):
    rng, bins, free_spaces, used_by_bin = (
        Random(limit),
        OpenBins(20, limit),
        [],
        Counter(),
    )
    for length in rng.choices(range(1, 21), k=2000):
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20:
            free_spaces.remove(best_fit)
        if best_fit > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == limit :],
                best_fit - length,
            ]
        bin_id, offset = bins.place(length)
        assert offset == 20 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_packed_sequences_round_trip_every_document(spark):
    input_rows = [(seed, random_sentence(seed, seed % 45)) for seed in range(200)]
    input_rows += [
        (200, None),
        (201, ""),
        (202, " a" * 63),
        (203, " a" * 64),
        (None, random_sentence("long", 5000)),
    ]
    input_rows.append((204, "a <|endoftext|> b"))
    config = PackingConfig(capacity=64, open_bins=32, buffer_tokens=4000)
    packed_df = pack_documents(
        make_documents_df(spark, input_rows).coalesce(3), tokenizer_file(), config
    ).coalesce(1)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert chunk.start == len(restored[chunk.doc_id]) and (
            chunk.length == 64 or chunk.piece == 0
        )
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    ids, texts = zip(*input_rows)
    assert restored == {
        doc_id: [*tokens, 0] for doc_id, tokens in zip(ids, reference_token_ids(texts))
    }
    lengths = [row.length for row in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(
        map(len, restored.values())
    ) > 0.97 * 64 * len(lengths)


def test_duplicate_rows_are_all_packed_and_empty_input_returns_no_sequences(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a b")] * 2).coalesce(1), tokenizer_file()
    )
    assert packed_df.select("doc_id", "length", "offset").collect() == [
        (1, 3, 0),
        (1, 3, 3),
    ]
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), tokenizer_file())
        ).collect()
        == []
    )


def test_sequence_ids_are_unique_across_tasks(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [(doc_id, "a") for doc_id in range(40)]),
        tokenizer_file(),
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == 40
