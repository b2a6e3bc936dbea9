"""Bucket lines by prefix filtering so that every pair of similar lines shares a bucket.

An edit changes at most three word trigrams, so similar lines share a known minimum number of n-grams.
Under a global n-gram order, the first few shared n-grams fall in the prefix of both lines, so only a line's
prefix n-grams are needed as blocking keys. A line with too few key collisions is a false positive and is
pruned. Any order finds every pair, but rarest first minimizes collisions between dissimilar lines.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import Batches, to_list_array, map_batches, iter_text_chunks
from tierline.llm.bits import splitmix64
from tierline.llm.lines import TokenizedLines, max_allowed_edits
from tierline.llm.tables import materialize_lookup_table
from tierline.operators.joins import skew_join
from tierline.sources.scratch import materialize

_MAX_NGRAM_WORDS = 3
_WORD_HASH_BUCKETS = 2**17
_WORDS_PER_BATCH = 800_000
# An n-gram's rank is the sum of its word weights, followed by some hash bits as a tiebreaker.
_WEIGHT_BITS, _TIE_BITS = 7, 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each required collision costs a line one extra key. Longer lines collide by chance more often, so they require more.
_FEWEST_MEETINGS = 3
_WORDS_PER_MEETING = 20
_MOST_MEETINGS = 100

# One key occurrence: 24 key bits above the line's tag, plus quantized word counts before the key and from the key onward.
_ENTRY_DTYPE = np.dtype([("mark", "<u8"), ("before", "u1"), ("after", "u1")])
# A tag is a truncated line hash. Lines that share a tag only incur extra comparisons. The top bit flags a proxy.
_TAG_BITS = 40
_PROXY_FLAG = 2 ** (_TAG_BITS - 1)
# Each code represents the range of counts from `_LEAST` to `_MOST`. The last code is a wildcard for any count.
_CODE_STARTS = np.unique(np.append(0, 1.05 ** np.arange(240)).astype(np.int64))
_LEAST = np.append(_CODE_STARTS, 0)
_MOST = np.append(_CODE_STARTS[1:] - 1, [2**40, 2**40])
_CODES = (
    np.searchsorted(_CODE_STARTS, np.arange(_CODE_STARTS[-1] + 1), "right") - 1
).astype(np.uint8)
_ANYWHERE = len(_CODE_STARTS)
# A key with more occurrences than this is hot. Its lines are bucketed together and skip the position filter.
_RARE_WORD_THRESHOLD = 16
# The tag of a line in a bucket or under a proxy, and the fraction of its required collisions that this contributes.
_COLLISION_DTYPE = np.dtype([("head", "<i8"), ("line", "<i8"), ("share", "<f4")])


@dataclass(frozen=True)
class CorpusStats:
    """Line occurrences and word frequencies of a corpus.

    `occurrences` has a row per line with at least one word: its hash (`line`) and `place` (text `key` and `line_no`).
    `uses` holds word counts, indexed by the low bits of the word hash.
    """

    occurrences: DataFrame
    uses: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Log word frequencies, scaled so that the sum over an n-gram fits in `_WEIGHT_BITS` bits."""
        max_weight = (2**_WEIGHT_BITS - 2) // _MAX_NGRAM_WORDS
        log_counts = np.log2(self.uses + 1)
        return (max_weight * log_counts / log_counts.max(initial=1)).astype(np.uint8)


@dataclass(frozen=True)
class LineCandidates:
    """Near-duplicate candidates found in one pass over the texts.

    `compared` has the first `place` of each line that may have a near duplicate.
    `neighbourhoods` holds candidate sets as rows of `head` (the set id) and `line`. Any two similar lines
    share a set. Buckets with the same minimum member are merged, so near duplicates produce few sets.
    """

    compared: DataFrame
    neighbourhoods: DataFrame


def collect_corpus_stats(texts: DataFrame) -> CorpusStats:
    """Compute corpus statistics in a full scan of `key` and `text`. Only per-task word counts are shuffled."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, line_no int, line long, uses array<long>"
    stats_df = materialize(map_batches(texts, _emit_lines_and_word_counts, schema))
    partial_counts_df = stats_df.select(
        F.posexplode("uses").alias("slot", "uses")
    ).filter("uses > 0")
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    )
    word_counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    word_counts[totals["slot"].to_numpy()] = totals["uses"].to_numpy()
    return CorpusStats(
        stats_df.filter(F.isnotnull("line")).select(
            "line", F.struct("key", "line_no").alias("place")
        ),
        word_counts,
    )


def find_candidate_lines(
    texts: DataFrame,
    weights: np.ndarray,
    shards: int,
    similarity: float,
    corpus_stats: CorpusStats | None = None,
) -> LineCandidates:
    """Find near-duplicate candidates in a table of `key` and `text`, computing `corpus_stats` if not provided.

    Nearly all n-grams occur in only one line, so they are shuffled as packed binary per shard instead of as
    rows. An n-gram that is hot within a map-side batch is shuffled once, under a proxy for all its lines there.
    """
    occurrences_df = (corpus_stats or collect_corpus_stats(texts)).occurrences
    emit_keys = partial(
        _emit_sharded_keys, weights=weights, similarity=similarity, shards=shards
    )
    sharded_keys_df = map_batches(
        texts.select("text"), emit_keys, "shard long, entries binary, deputies binary"
    )
    shard_collisions_df = sharded_keys_df.groupBy("shard").applyInArrow(
        lambda shard: _find_collisions(shard, similarity),
        "head long, line long, share float, is_deputy boolean",
    )
    grouped_by_pair = shard_collisions_df.groupBy(
        "head", F.col("line").alias("tag"), "is_deputy"
    )
    collisions_df = materialize(grouped_by_pair.agg(F.sum("share").alias("share")))

    # Allow the sum of the shares to fall slightly below 1 because of floating-point rounding.
    candidate_tags_df = materialize_lookup_table(
        collisions_df.groupBy("tag")
        .agg(F.sum("share").alias("met"))
        .filter("met > 0.999")
        .select("tag")
    )
    tag = F.col("line").bitwiseAND(_PROXY_FLAG - 1).alias("tag")
    matched_df = skew_join(
        occurrences_df.select("*", tag), candidate_tags_df, "tag", "left_semi"
    )
    candidates_df = materialize(
        matched_df.groupBy("line").agg(F.min("place").alias("place"))
    )
    members_df = skew_join(
        _resolve_bucket_members(
            skew_join(collisions_df, candidate_tags_df, "tag", "left_semi")
        ),
        candidates_df.select("line", tag),
        "tag",
    )
    return LineCandidates(
        candidates_df, materialize(members_df.select("head", "line").distinct())
    )


def _resolve_bucket_members(collisions_df: DataFrame) -> DataFrame:
    """Return the tags under each `head`, expanding every proxy into the tags it represents."""
    direct_df = collisions_df.filter("NOT is_deputy").select(
        "head", F.col("tag").alias("member")
    )
    proxies_df = collisions_df.filter("is_deputy").select(
        F.col("head").alias("member"), "tag"
    )
    return skew_join(direct_df, proxies_df, "member", "left").select(
        "head", F.coalesce("tag", "member").alias("tag")
    )


def compute_blocking_keys(
    lines: TokenizedLines, weights: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of the distinct lines and one entry per key. `weights` holds log word frequencies by hash."""
    words = lines.words
    sizes = lines.size
    is_first = np.zeros(len(lines.size), bool)
    is_first[np.unique(lines.hash, return_index=True)[1]] = True
    distinct_sizes, size_indices = np.unique(sizes, return_inverse=True)
    key_counts = np.array(
        [_key_counts(size, similarity) for size in distinct_sizes.tolist()], np.int64
    )
    word_weights = weights.take(words.astype(np.uint32) % len(weights))

    keys, line_indices, positions = (
        [np.empty(0, np.uint64)],
        [np.empty(0, np.int64)],
        [np.empty(0, np.int64)],
    )
    for width, prefix_lengths in enumerate(
        key_counts.reshape(-1, _MAX_NGRAM_WORDS)[size_indices].T * is_first, 1
    ):
        if len(selected := np.flatnonzero(prefix_lengths)):
            word_mask = np.repeat(prefix_lengths > 0, sizes)
            ngrams, ngram_lines, ngram_positions = _select_prefix_ngrams(
                words[word_mask],
                word_weights[word_mask],
                sizes[selected],
                prefix_lengths[selected],
                width,
            )
            keys, line_indices, positions = (
                [*keys, ngrams],
                [*line_indices, selected[ngram_lines]],
                [*positions, ngram_positions],
            )

    keys, line_indices, positions = map(np.concatenate, (keys, line_indices, positions))
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["mark"] = (
        keys << _TAG_BITS
        | (lines.hash.view(np.uint64) & (_PROXY_FLAG - 1))[line_indices]
    )
    entries["before"], entries["after"] = (
        _CODES.take(num_words, mode="clip")
        for num_words in (positions, sizes[line_indices] - positions)
    )
    return keys, entries


def _select_prefix_ngrams(
    words: np.ndarray,
    word_weights: np.ndarray,
    sizes: np.ndarray,
    prefix_lengths: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, line index and position of each line's `prefix_lengths` lowest-ranked n-grams, including ties."""
    ngrams = words.copy()
    ngram_weights = word_weights.copy()
    ends = np.cumsum(sizes)
    for offset in range(1, width):
        ngrams *= _ODD_MULTIPLIER
        ngrams[:-offset] += words[offset:]
        ngram_weights[:-offset] += word_weights[offset:]
    for offset in range(1, width):
        ngram_weights[ends - offset] = 2**_WEIGHT_BITS - 1
    ranks = np.repeat(np.arange(len(sizes), dtype=np.uint64) << _WEIGHT_BITS, sizes)
    ranks |= ngram_weights
    ranks <<= _TIE_BITS
    ranks |= ngrams & (2**_TIE_BITS - 1)
    prefix_indices = np.flatnonzero(
        ranks <= np.repeat(np.sort(ranks)[ends - sizes + prefix_lengths - 1], sizes)
    )
    line_indices = (ranks[prefix_indices] >> _WEIGHT_BITS + _TIE_BITS).view(np.int64)
    return (
        ngrams[prefix_indices],
        line_indices,
        prefix_indices - (ends - sizes)[line_indices],
    )


def _prefix_filter_params(
    size: int, similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram width, maximum changed n-grams and required collisions for each size of the longer line in a pair.

    The longer line determines the edit budget, and therefore the largest width at which an n-gram must remain intact.
    """
    longer_sizes = np.arange(size, int(size / similarity) + 2)
    longer_sizes = longer_sizes[
        (size / longer_sizes >= similarity)
        & (max_allowed_edits(longer_sizes, similarity) > 0)
    ]
    max_edits = max_allowed_edits(longer_sizes, similarity)
    width = np.minimum(_MAX_NGRAM_WORDS, longer_sizes // (max_edits + 1))
    max_changed = width * max_edits - (longer_sizes - size)
    return (
        width,
        max_changed,
        np.minimum(
            size - width + 1 - max_changed,
            _FEWEST_MEETINGS + longer_sizes // _WORDS_PER_MEETING,
        ),
    )


@cache
def _key_counts(size: int, similarity: float) -> list[int]:
    """Return how many keys of each n-gram width a line needs to match a similar line of any size."""
    width, max_changed, min_collisions = _prefix_filter_params(size, similarity)
    return [
        (max_changed + min_collisions)[width == n].max(initial=0)
        for n in range(1, _MAX_NGRAM_WORDS + 1)
    ]


@cache
def _collision_weights(similarity: float) -> np.ndarray:
    """Return, by line size, the reciprocal of the minimum collisions required for a line of at least that size."""
    sizes = range(1, _WORDS_PER_MEETING * _MOST_MEETINGS)
    min_collisions = np.array(
        [
            1,
            *(
                _prefix_filter_params(size, similarity)[2].min(initial=_MOST_MEETINGS)
                for size in sizes
            ),
        ]
    )
    return 1 / np.minimum.accumulate(min_collisions[::-1])[::-1]


def _emit_lines_and_word_counts(batches: Batches) -> Batches:
    """Yield one row per line, then a final row with the partition's word counts."""
    word_counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    null_counts = partial(pa.nulls, type=pa.list_(pa.int64()))
    for batch in batches:
        text_keys = batch["key"]
        for chunk in iter_text_chunks(batch["text"]):
            lines = TokenizedLines(chunk)
            np.add.at(
                word_counts, lines.words.view(np.int64) & (_WORD_HASH_BUCKETS - 1), 1
            )
            occurrences = pa.record_batch(
                {
                    "key": text_keys.take(lines.text),
                    "line_no": lines.line_no,
                    "line": lines.hash,
                }
            )
            yield occurrences.append_column("uses", null_counts(len(occurrences)))
            text_keys = text_keys[len(chunk) :]
    if word_counts.any():
        null_columns = {
            field.name: pa.nulls(1, field.type) for field in occurrences.schema
        }
        yield pa.record_batch(
            null_columns
            | {"uses": to_list_array(word_counts, np.array([_WORD_HASH_BUCKETS]))}
        )


def _emit_sharded_keys(
    batches: Batches, weights: np.ndarray, similarity: float, shards: int
) -> Batches:
    buffer, num_words = [], 0
    for batch in batches:
        for lines in map(TokenizedLines, iter_text_chunks(batch["text"])):
            buffer.append(compute_blocking_keys(lines, weights, similarity))
            num_words += len(lines.words)
            if num_words > _WORDS_PER_BATCH:
                yield _pack_by_shard(*zip(*buffer), shards, similarity)
                buffer, num_words = [], 0
    if num_words:
        yield _pack_by_shard(*zip(*buffer), shards, similarity)


def _pack_by_shard(
    keys: tuple, entries: tuple, shards: int, similarity: float
) -> pa.RecordBatch:
    """Pack buffered entries into one row per shard. Proxy memberships are passed through, split evenly across the rows."""
    keys, order = _sort_by_high_bits(np.concatenate(keys))
    entries = np.frombuffer(
        b"".join(chunk.data for chunk in entries), _ENTRY_DTYPE
    ).take(order)
    starts, counts = _runs(keys ^ entries["mark"] >> _TAG_BITS)
    is_hot = counts > _RARE_WORD_THRESHOLD
    is_emitted = np.repeat(~is_hot, counts)
    hot_entries = entries.compress(~is_emitted)
    starts = starts[is_hot]
    counts = counts[is_hot]
    min_tags = np.minimum.reduceat(
        _extract_tags(hot_entries), np.cumsum(counts) - counts
    )
    proxy_tags = splitmix64(min_tags.view(np.uint64)) % _PROXY_FLAG + _PROXY_FLAG
    proxy_marks = entries["mark"][starts] >> _TAG_BITS << _TAG_BITS | proxy_tags
    for field, value in {
        "mark": proxy_marks,
        "before": _ANYWHERE,
        "after": _ANYWHERE,
    }.items():
        entries[field][starts] = value
    is_emitted[starts] = True

    shard_ids = ((keys[is_emitted] >> 32) * np.uint64(shards) >> 32).view(np.int64)
    split_points = _runs(shard_ids)[0][1:]
    proxy_members = _sum_collisions(
        np.repeat(proxy_tags.view(np.int64), counts), hot_entries, similarity
    )
    column_parts = np.split(entries.compress(is_emitted), split_points), np.array_split(
        proxy_members, len(split_points) + 1
    )
    packed = ([part.tobytes() for part in parts] for parts in column_parts)
    columns = [
        np.append(shard_ids.min(initial=shards - 1), shard_ids[split_points]),
        *packed,
    ]
    return pa.record_batch(columns, names=["shard", "entries", "deputies"])


def _find_collisions(shard: pa.Table, similarity: float) -> pa.Table:
    """Return a shard's bucket members keyed by the bucket's minimum tag, and its proxied lines keyed by their proxy."""
    entries = np.frombuffer(b"".join(shard["entries"].to_numpy()), _ENTRY_DTYPE)
    keys, order = _sort_by_high_bits(entries["mark"] >> _TAG_BITS << _TAG_BITS)
    _, counts = _runs(keys)
    counts = np.repeat(counts, counts)
    is_hot = (counts > _RARE_WORD_THRESHOLD) | (entries["before"] == _ANYWHERE)[order]
    is_shared = is_hot | (counts > 1)
    shared_entries = entries.take(order[is_shared])
    members = shared_entries.compress(
        _position_filter_mask(shared_entries, is_hot[is_shared], similarity)
    )

    starts, sizes = _runs(members["mark"] >> _TAG_BITS)
    min_tags, max_tags = (
        ufunc.reduceat(_extract_tags(members), starts)
        for ufunc in (np.minimum, np.maximum)
    )
    # Copies of a single line do not count as a collision, no matter how many tasks emitted that line.
    has_multiple_lines = np.repeat(
        (min_tags < max_tags) | (min_tags >= _PROXY_FLAG), sizes
    )
    collisions = _sum_collisions(
        np.repeat(min_tags, sizes)[has_multiple_lines],
        members.compress(has_multiple_lines),
        similarity,
    )
    combined = np.frombuffer(
        b"".join([collisions.data, *shard["deputies"].to_numpy()]), _COLLISION_DTYPE
    )
    columns = {name: combined[name].copy() for name in _COLLISION_DTYPE.names}
    return pa.table(
        columns | {"is_deputy": np.arange(len(combined)) >= len(collisions)}
    )


def _sum_collisions(
    heads: np.ndarray, entries: np.ndarray, similarity: float
) -> np.ndarray:
    """Sum the collision shares into one `_COLLISION_DTYPE` record per head and line."""
    shares = _collision_weights(similarity).take(
        _LEAST[entries["before"]] + _LEAST[entries["after"]], mode="clip"
    )
    collisions = pa.table(
        [heads, _extract_tags(entries), shares], _COLLISION_DTYPE.names
    )
    summed = collisions.group_by(["head", "line"], use_threads=False).aggregate(
        [("share", "sum")]
    )
    return np.rec.fromarrays(
        [summed[name].to_numpy() for name in ("head", "line", "share_sum")],
        _COLLISION_DTYPE,
    )


def _sort_by_high_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packing the index into the low bits is far faster than `argsort`."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
    return packed & ~index_mask, (packed & index_mask).view(np.int64)


def _position_filter_mask(
    entries: np.ndarray, is_hot: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of the entries that are hot or share their key with another line at a nearby position.

    Each extra or missing word on either side of the key costs an edit, so positions are close in similar lines.
    """
    has_match = is_hot.copy()
    active = np.flatnonzero(~is_hot)
    keys = entries["mark"] >> _TAG_BITS
    tags = _extract_tags(entries)
    for offset in range(1, _RARE_WORD_THRESHOLD):
        active = active[active + offset < len(entries)]
        active = active[keys[active] == keys[active + offset]]
        candidates = active[
            (tags[active] != tags[active + offset])
            & ~(has_match[active] & has_match[active + offset])
        ]
        codes = np.array(
            [
                [entries[side][rows] for side in ("before", "after")]
                for rows in (candidates, candidates + offset)
            ]
        )
        min_words, max_words = _LEAST[codes], _MOST[codes]
        min_edits = np.maximum(min_words.max(axis=0) - max_words.min(axis=0), 0).sum(
            axis=0
        )
        matched = candidates[
            min_edits
            <= max_allowed_edits(max_words.sum(axis=1).max(axis=0), similarity)
        ]
        has_match[matched] = has_match[matched + offset] = True
    return has_match


def _extract_tags(entries: np.ndarray) -> np.ndarray:
    return (entries["mark"] & (2**_TAG_BITS - 1)).view(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))
