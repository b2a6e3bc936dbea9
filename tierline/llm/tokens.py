"""Encode text as token IDs using a tokenizer file."""

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex for byte-level BPE. The group lets the leading alternatives run as one automaton.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# tiktoken's regex engine overflows its stack on a run of about a million whitespace characters.
_MAX_FAST_TEXT_LENGTH = 500_000


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-token-IDs function from a `tokenizers` JSON definition. No special tokens are added.

    Special token strings in the input are encoded as those tokens, matching the library's default.
    Standard byte-level BPE uses tiktoken, which produces the same IDs about five times as fast.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(tokenizer.to_str()))

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding and len(text) <= _MAX_FAST_TEXT_LENGTH:
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    return encode


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a standard byte-level BPE whose IDs follow merge order to a tiktoken encoding, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or not required_options.items() <= pre_tokenizer.items()
    ):
        return None
    added_tokens = definition["added_tokens"]
    if len(added_tokens) > 1 or any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ):
        return None
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not vocab.keys() >= {*char_to_byte, *merged_tokens} or merged_tokens != sorted(
        merged_tokens, key=vocab.get
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
