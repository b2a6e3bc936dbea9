"""Bloom filters that drop non-matching rows at scan time, before a join shuffles them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.sizing import is_large_job

# Maximum filter size in 64-bit words (16 MB). The false positive rate is about 1% for up to ten million keys.
MAX_WORDS = 2**21
_WORDS_PER_KEY = 2
# Offsets in the key's hash from which its bit positions are read. The low bits select the word.
_BIT_FIELDS = (34, 40, 46, 52, 58)


class BloomFilter:
    """A bounded-size Bloom filter over the rows of `keys`, with no false negatives regardless of row count.

    Spark only injects its own runtime filters for a small table with a selective predicate and a simple join key.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        word_index = _word_index(keys.columns, max_words).alias("word")
        bitmask = F.bit_or(_bits(keys.columns)).alias("bits")
        nonzero_words = keys.groupBy(word_index).agg(bitmask).toArrow()
        self._is_empty = not len(nonzero_words)
        self._size = min(
            max_words, 1 << (_WORDS_PER_KEY * len(nonzero_words)).bit_length()
        )
        words = np.zeros(self._size, np.int64)
        np.bitwise_or.at(
            words,
            nonzero_words["word"].to_numpy() & (self._size - 1),
            nonzero_words["bits"].to_numpy(),
        )
        self._words = keys.sparkSession.createDataFrame(pa.table({"words": [words]}))

    def might_contain(self, *key: str) -> Column:
        """Return false if the key is definitely absent. `key` holds SQL expressions whose types must match the key columns."""
        if self._is_empty:
            return F.lit(False)
        return (
            F.bitwise_not(
                F.get(self._words.scalar(), _word_index(key, self._size))
            ).bitwiseAND(_bits(key))
            == 0
        )


def screened(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the rows whose `key` occurs in `keys_df`, without a join. May include false positives."""
    return df.filter(BloomFilter(keys_df.select(key)).might_contain(key))


def prefilter_if_large(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply a Bloom filter to `df` before a join with `keys_df` in a large job; otherwise return it unchanged."""
    return (
        screened(df, keys_df.select(F.col(key).cast(df.schema[key].dataType)), key)
        if is_large_job()
        else df
    )


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows. A large job shuffles the `key` column alone, and full rows only where the key may be duplicated."""
    if not is_large_job():
        return df.distinct()
    maybe_duplicate = BloomFilter(
        df.groupBy(key).count().filter("count > 1").select(key)
    ).might_contain(key)
    return df.filter(~maybe_duplicate).unionByName(
        df.filter(maybe_duplicate).distinct()
    )


def _word_index(key: Sequence[str], num_words: int) -> Column:
    return F.expr(f"int(xxhash64({', '.join(key)}) & {num_words - 1})")


def _bits(key: Sequence[str]) -> Column:
    hash_expr = f"xxhash64({', '.join(key)})"
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in _BIT_FIELDS
        )
    )
