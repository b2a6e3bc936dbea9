"""Detect benchmark contamination in documents using only DataFrame functions.

Any sliding window of a document with the same word count as a benchmark item is a potential leak. Windows
and items are fingerprinted with SimHash, multi-index hashing on bit blocks finds all pairs within a Hamming
radius, and each candidate pair is verified by the exact weighted similarity of its shingles.

There is one window per word and item size, far too many to fingerprint. However, shingles absent from the
benchmark have the maximum weight, so a window can reach similarity s only if at least a fraction s of its
shingles occurs in items of its size. Other windows are pruned without affecting the result.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, named_struct
from tierline.llm.tables import materialize_lookup_table
from tierline.operators.bloom import screened
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize

# Summing hashes under this mask counts three bit positions at once, each in its own 21-bit lane.
_LANE_BITS, _LANES = 21, 1 | 1 << 21 | 1 << 42
_BLOCKS, _BLOCK_BITS = 4, 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds: a window leaks an item if their SimHashes are within `radius` bits and they reach `similarity`.

    Similarity is the weighted Jaccard index over multisets of shingles of `shingle_words` words. Shingles
    that occur in more items get lower weights, so a shared prompt template contributes little.
    Questions often leak without their answers, so each line of an item with at least `line_words` words
    is also matched separately. The defaults still detect a twenty-word item with one word changed.
    """

    shingle_words: int = 3
    similarity: float = 0.7
    radius: int = 11
    line_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (the best window per matched item) for each input row.

    `benchmark` has `item_id` and `text` columns. Each leak contains the `item_id`, `similarity`, Hamming `distance`,
    and the window's `first_word` (zero-based) and `size`. Similarity ties go to the longest window, then
    the earliest. Words are case-insensitive runs of letters and digits. Null or empty text is never
    contaminated. An item with no words matches nothing, and one shorter than a shingle is a single shingle.
    Duplicate rows and null ids in either input get no special handling. Other columns are ignored.
    Cost is linear in text length. Empty input returns no rows, and an empty benchmark produces no leaks.
    """
    leak = F.struct("item_id", "similarity", "distance", "first_word", "size")
    order_by = [F.desc("similarity"), F.desc("size"), "first_word", "distance"]
    best_matches = top_n_per_group(
        _find_verified_matches(docs, benchmark, settings),
        ["digest", "item_id"],
        order_by,
        1,
    )
    leaks_by_digest = best_matches.groupBy("digest").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    digests = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    return skew_join(digests, leaks_by_digest, "digest", "left").select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns.

    Text cleaning can fragment a leaked item. If `originals` is provided, a row is therefore also dropped when
    its original (joined on `doc_id`) leaked an item and the row still contains one of that item's shingles.
    """
    corpus = (
        docs
        if originals is None
        else docs.select("text").union(originals.select("text"))
    )
    leaks = materialize_lookup_table(
        _find_verified_matches(corpus, benchmark, settings)
        .select("digest", "passage")
        .distinct()
    )
    if originals is not None:
        leaks = materialize_lookup_table(
            leaks.select("digest").union(
                _find_residual_leaks(docs, originals, leaks, benchmark, settings)
            )
        )
    keyed_docs = docs.select(
        F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    return skew_join(keyed_docs, leaks, "digest", "left_anti").select("row.*")


def compute_simhashes(passages: DataFrame, key: str) -> DataFrame:
    """Compute the `size` and 64-bit SimHash `fingerprint` of each row's `words`. The `key` column must be unique."""
    word_hashes = passages.select(key, F.explode("words").alias("word")).select(
        key, F.xxhash64("word").alias("hash")
    )
    lane_sums = [
        F.sum(F.shiftrightunsigned("hash", shift).bitwiseAND(_LANES))
        for shift in range(_LANE_BITS + 1)
    ]
    bit_counts = word_hashes.groupBy(key).agg(
        F.count("*").cast("int").alias("size"), F.array(*lane_sums).alias("lanes")
    )

    def majority_bit(bit: int) -> Column:
        lane_offset = min(bit // _LANE_BITS, 2) * _LANE_BITS
        num_ones = F.shiftright(
            F.col("lanes")[bit - lane_offset], lane_offset
        ).bitwiseAND(2**_LANE_BITS - 1)
        return F.shiftleft((2 * num_ones > F.col("size")).cast("long"), bit)

    octets = [
        reduce(Column.bitwiseOR, map(majority_bit, range(start, start + 8)))
        for start in range(0, 64, 8)
    ]
    return bit_counts.select(
        key, "size", reduce(Column.bitwiseOR, octets).alias("fingerprint")
    )


def join_within_hamming_radius(
    windows: DataFrame, passages: DataFrame, radius: int
) -> DataFrame:
    """Return each `window` and `passage` pair of equal `size` with fingerprints within `radius`, and its `distance`.

    A matching pair differs by at most a quarter of the radius in at least one of the four blocks. Each passage
    block is indexed with all its variants within that distance, so a window needs only four exact lookups.
    """

    def explode_blocks(df: DataFrame) -> DataFrame:
        block_keys = [
            F.shiftleft(F.col("size").cast("long") * _BLOCKS + block, _BLOCK_BITS)
            + F.shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
            for block in range(_BLOCKS)
        ]
        return df.withColumn("block", F.explode(F.array(*block_keys)))

    bit_masks = [1 << bit for bit in range(_BLOCK_BITS)]
    flip_masks = [
        sum(masks)
        for num_flips in range(radius // _BLOCKS + 1)
        for masks in combinations(bit_masks, num_flips)
    ]
    variants = explode_blocks(passages).withColumn("flip", F.explode(F.lit(flip_masks)))
    index = variants.select(
        "passage",
        F.col("fingerprint").alias("indexed"),
        F.expr("block ^ flip").alias("block"),
    )
    candidates = skew_join(
        explode_blocks(windows), materialize_lookup_table(index), "block"
    )
    distances = candidates.select(
        "window",
        "passage",
        F.bit_count(F.expr("fingerprint ^ indexed")).alias("distance"),
    )
    return distances.filter(F.col("distance") <= radius).distinct()


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return all verified windows, keyed by text `digest`. Duplicate windows are fingerprinted and verified once."""
    item_passages = materialize(_get_benchmark_passages(benchmark, settings))
    passages = item_passages.select("passage", "words").distinct()
    shingles = materialize(
        _count_shingles(passages.withColumn("size", F.size("words")), settings)
    )
    occurrences = materialize(_find_candidate_windows(docs, shingles, settings))
    windows = materialize(occurrences.select("window", "words").distinct())
    candidates = join_within_hamming_radius(
        compute_simhashes(windows, "window"),
        compute_simhashes(passages, "passage"),
        settings.radius,
    )
    scored = _with_similarity(
        skew_join(candidates, windows, "window"), shingles, passages.count(), settings
    )
    verified = skew_join(
        occurrences.drop("words"),
        scored.filter(F.col("similarity") >= settings.similarity),
        "window",
    )
    return skew_join(verified, item_passages.select("passage", "item_id"), "passage")


def _find_residual_leaks(
    docs: DataFrame,
    originals: DataFrame,
    leaks: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig,
) -> DataFrame:
    """Return the `digest` of each text that still contains a shingle from a passage leaked by its original."""
    digest = F.xxhash64("text").alias("digest")
    original_leaks = materialize_lookup_table(
        skew_join(originals.select("doc_id", digest), leaks, "digest")
        .drop("digest")
        .distinct()
    )
    candidate_docs = skew_join(docs.select("doc_id", "text"), original_leaks, "doc_id")
    doc_shingles = _explode_shingles(
        candidate_docs.select(digest, "passage", _words("text").alias("words")),
        settings.shingle_words,
    )
    item_shingles = _explode_shingles(
        _get_benchmark_passages(benchmark, settings), settings.shingle_words
    ).select("shingle", "passage")
    return (
        skew_join(
            doc_shingles,
            materialize_lookup_table(item_shingles.distinct()),
            item_shingles.columns,
            "left_semi",
        )
        .select("digest")
        .distinct()
    )


def _words(text_col: str) -> Column:
    casefolded = F.replace(F.lower(text_col), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _get_benchmark_passages(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    text_and_lines = F.concat(F.array("text"), F.split("text", "\n"))
    parts = benchmark.select(
        "item_id", F.posexplode(text_and_lines).alias("part", "text")
    )
    min_words = F.when(F.col("part") > 0, settings.line_words).otherwise(1)
    eligible_parts = parts.withColumn("words", _words("text")).filter(
        F.size("words") >= min_words
    )
    return eligible_parts.select(
        "item_id", F.xxhash64("words").alias("passage"), "words"
    ).distinct()


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode `words` into one row per `shingle` and `position`. Fewer than `width` words yield a single shingle."""
    exploded = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    shingle_starts = exploded.filter(
        F.col("position") <= F.greatest(F.size("words") - width, F.lit(0))
    )
    shingle = F.xxhash64(
        "word",
        *(F.get("words", F.col("position") + offset) for offset in range(1, width))
    )
    return shingle_starts.withColumn("shingle", shingle).drop("words", "word")


def _count_shingles(df: DataFrame, settings: DecontaminationConfig) -> DataFrame:
    shingles = _explode_shingles(df, settings.shingle_words).drop("position")
    return shingles.groupBy(*shingles.columns).count()


def _find_candidate_windows(
    docs: DataFrame, item_shingles: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return the item-sized windows with enough benchmark shingles to reach the similarity threshold."""
    texts = docs.select(F.xxhash64("text").alias("digest"), "text")
    shingle_lookup = materialize_lookup_table(
        item_shingles.select("shingle", "size").distinct()
    )
    short_sizes = (
        item_shingles.filter(F.col("size") < settings.shingle_words)
        .select("size")
        .distinct()
        .collect()
    )
    tokenized = texts.select("digest", _words("text").alias("words"))
    shingles = union_all(
        _explode_shingles(tokenized, width)
        for (width,) in [(settings.shingle_words,), *short_sizes]
    )
    prefiltered = screened(
        shingles.withColumn("shingle", optimizer_barrier(F.col("shingle"))),
        item_shingles,
        "shingle",
    )
    hits = skew_join(prefiltered, shingle_lookup, "shingle").groupBy("digest", "size")
    hits = hits.agg(F.sort_array(F.collect_set("position")).alias("hits"))

    shingles_per_window = F.greatest(
        F.col("size") - settings.shingle_words + 1, F.lit(1)
    )
    min_hits = F.ceil(F.round(shingles_per_window * settings.similarity, 6)).cast("int")

    def get_start_range(first_hit: Column, index: Column) -> Column:
        last_required_hit = F.get("hits", index + min_hits - 1)
        previous_hit = F.coalesce(F.get("hits", index - 1), F.lit(-1))
        earliest = F.when(
            last_required_hit.isNotNull(),
            F.greatest(last_required_hit - shingles_per_window, previous_hit) + 1,
        )
        return named_struct(size="size", earliest=earliest, latest=first_hit)

    ranges = hits.select(
        "digest", F.explode(F.transform("hits", get_start_range)).alias("starts")
    )
    ranges = ranges.filter("starts.earliest <= starts.latest").groupBy("digest")
    range_lookup = materialize_lookup_table(
        ranges.agg(F.collect_list("starts").alias("ranges")), 1 + 3 * F.size("ranges")
    )
    candidate_texts = skew_join(texts, range_lookup, "digest").distinct()
    tokenized_candidates = candidate_texts.select(
        "digest", "ranges", optimizer_barrier(_words("text")).alias("all_words")
    )
    starts = tokenized_candidates.select("digest", "all_words", F.inline("ranges"))
    starts = starts.withColumn(
        "first_word", F.explode(F.sequence("earliest", "latest"))
    )
    words = F.slice("all_words", F.col("first_word") + 1, F.col("size"))
    full_windows = starts.filter(
        F.col("first_word") + F.col("size") <= F.size("all_words")
    )
    return full_windows.select(
        "digest",
        "first_word",
        "size",
        F.xxhash64(words).alias("window"),
        words.alias("words"),
    )


def _with_similarity(
    pairs: DataFrame,
    item_shingles: DataFrame,
    num_passages: int,
    settings: DecontaminationConfig,
) -> DataFrame:
    """Compute each pair's weighted Jaccard index, using IDF weights normalized to a maximum of 1."""
    idf = F.log1p(num_passages / F.count("*")) / F.log1p(F.lit(num_passages))
    weights = materialize_lookup_table(
        item_shingles.groupBy("shingle").agg(idf.alias("weight"))
    )
    total_weight = F.sum(F.col("count") * F.col("weight"))
    passage_totals = (
        skew_join(item_shingles, weights, "shingle")
        .groupBy("passage")
        .agg(total_weight.alias("in_passage"))
    )
    passage_counts = materialize_lookup_table(
        item_shingles.select("passage", "shingle", F.col("count").alias("their_count"))
    )

    window_counts = skew_join(
        _count_shingles(pairs.repartition("window", "passage"), settings),
        weights,
        "shingle",
        "left",
    )
    joined = skew_join(
        window_counts, passage_counts, ["passage", "shingle"], "left"
    ).fillna({"weight": 1.0, "their_count": 0})
    intersection_weight = F.sum(F.least("count", "their_count") * F.col("weight"))
    pair_totals = joined.groupBy("window", "passage", "distance").agg(
        total_weight.alias("in_window"), intersection_weight.alias("shared")
    )
    similarity = F.round(F.expr("shared / (in_window + in_passage - shared)"), 9)
    return skew_join(pair_totals, passage_totals, "passage").select(
        "window", "passage", "distance", similarity.alias("similarity")
    )
