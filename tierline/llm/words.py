"""Text normalisation and vectorised word hashing that avoids allocating a Python object per word."""

import re
import string

import numpy as np

from tierline.llm.bits import splitmix64

_ASCII_SEPARATORS = (
    string.punctuation + "".join(map(chr, range(32))).replace("\n", "")
).encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII_SEPARATORS + string.digits.encode(),
    b" " * len(_ASCII_SEPARATORS) + b"0" * 10,
)
# Whitespace and punctuation from Latin-1, the Unicode General Punctuation block and CJK text.
_NON_ASCII_SEPARATORS = re.compile("[ -©«-±¶·»¿ -⁯　-〃，]")


def normalised(text: str) -> bytes:
    """Lowercase the text, replacing digits with zeros and punctuation with spaces. Newlines are preserved."""
    lowered = text.lower()
    return (
        (lowered if text.isascii() else _NON_ASCII_SEPARATORS.sub(" ", lowered))
        .encode()
        .translate(_NORMALIZATION_TABLE)
    )


class Words:
    """A normalised text tokenised into words. `per_line` holds the word count of each line."""

    def __init__(self, text: bytes):
        padded = b" " + text + b" " * 8
        characters = np.frombuffer(padded, np.uint8)
        boundaries = np.flatnonzero(np.diff(characters > ord(" "))) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        words_before_newline = np.searchsorted(
            self._starts, np.flatnonzero(characters == ord("\n"))
        )
        self.per_line = np.diff(
            words_before_newline, prepend=0, append=len(self._starts)
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self._starts, np.minimum(self._lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the position-weighted sum of the hashes of its 8-byte chunks."""
        hashes = splitmix64(self.prefixes(8))
        long_words = np.flatnonzero(self._lengths > 8)
        extra_chunks = (self._lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_chunks)
        first_chunks = np.cumsum(extra_chunks) - extra_chunks
        offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(first_chunks, extra_chunks) + 1
        )
        chunks = self._read(
            self._starts[word_indices] + offsets,
            np.minimum(self._lengths[word_indices] - offsets, 8),
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(chunks) * (offsets + 1).view(np.uint64), first_chunks
        )
        return hashes

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_from[offsets] << (64 - 8 * sizes).view(np.uint64)
