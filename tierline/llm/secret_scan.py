"""Scan text for credentials using only DataFrame functions and Spark ML.

A high-recall regex finds candidate credentials. A random forest trained on labelled findings then
filters out false positives such as checksums, identifiers and placeholders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, named_struct
from tierline.llm.tables import document_key, materialize_lookup_table
from tierline.operators.joins import skew_join
from tierline.sources.scratch import materialize, scratch_location

_CREDENTIAL_NAME_PATTERN = "(?i:password|passwd|pwd|secret|token|key|credential)"
_TOKEN_CHARS = "A-Za-z0-9+/_-"
_ASSIGNED_VALUE_PATTERN = rf"""(?<=[=:"' ])(?<=[=:"']|[=:] )(?<={_CREDENTIAL_NAME_PATTERN}["']? ?[=:] ?["']?)[^\s"',;]{{6,}}+"""
_LONG_TOKEN_PATTERN = rf"(?=[{_TOKEN_CHARS}]{{16}})(?=[{_TOKEN_CHARS}]*?(?:[0-9]|[a-z][A-Z]))[{_TOKEN_CHARS}]++={{0,2}}"
# A value assigned to a credential-like name, or a run of 16 or more token characters that is not a plain word.
CANDIDATE_PATTERN = (
    rf"(?<![{_TOKEN_CHARS}])(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
)

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
_CONTEXT_CHARS = 48
_SHORTEST_WORD = 4
_LONGEST_WORD = 16
# Keywords common in the surrounding text and file paths of real credentials and of false positives.
_CONTEXT_PATTERNS = (
    "passw|pwd|secret|token|key|credential|bearer|auth",
    r"commit|sha\d|md5|checksum|digest|hash|uuid|etag|\bid\b|_id\b",
    "(?<![.@])example|sample|dummy|placeholder|fake",
)
_PATH_PATTERNS = (
    "test|spec|fixture|mock",
    r"example|sample|docs?/|readme|\.md$",
    r"\.env|conf|settings|secret|deploy",
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Random forest settings: number of `trees`, maximum `depth`, and maximum `sample_size` of labelled findings."""

    sample_size: int = 20_000
    trees: int = 40
    depth: int = 10
    seed: int = 7


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the hashed dictionary for its features. If `forest` is None, every candidate is flagged."""

    forest: RandomForestClassificationModel | None
    dictionary: DataFrame

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        words: DataFrame,
        settings: SecretScanConfig = SecretScanConfig(),
    ) -> SecretModel:
        """Train on findings (`path`, `before`, `value`, `after`, `is_secret`) and a dictionary with a `word` column.

        Findings with a null value or label are dropped, and the rest are deduplicated. No forest is trained
        unless both classes are present, so that scans favour false positives over missed secrets.
        """
        dictionary = materialize_lookup_table(_hash_words(words))
        columns = ["path", "before", "value", "after", "is_secret"]
        labelled = (
            findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
        )
        sample = materialize(
            labelled.orderBy(F.xxhash64(*columns)).limit(settings.sample_size)
        )
        if sample.select("is_secret").distinct().count() < 2:
            return cls(None, dictionary)
        # The forest samples rows per partition, so fix the row order to make training deterministic.
        ordered = (
            _with_features(sample, dictionary)
            .orderBy(*columns)
            .limit(settings.sample_size)
        )
        training_data = materialize(
            ordered.select("features", F.col("is_secret").cast("double").alias("label"))
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
        )
        # Save and reload to drop the training summary, which references the session and is not always serializable.
        location = scratch_location(training_data.sparkSession, "forest")
        classifier.setMaxMemoryInMB(32).fit(training_data).save(location)
        return cls(RandomForestClassificationModel.load(location), dictionary)


def find_frequent_words(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """Build a dictionary of standalone words of four or more ASCII letters that occur at least `min_count` times."""
    words = F.regexp_extract_all(
        "text",
        F.lit(
            f"(?<![{_TOKEN_CHARS}])[A-Za-z]{{{_SHORTEST_WORD},}}+(?![{_TOKEN_CHARS}])"
        ),
        0,
    )
    counts = (
        docs.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return counts.filter(F.col("count") >= min_count).select("word")


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return `doc_id`, `path`, `start`, `before`, `value` and `after` for each match of `CANDIDATE_PATTERN`.

    `start` is a 0-based offset in code points. Null and empty texts produce no rows. Input rows with the
    same ID, path and text are reported once.
    """
    matched = docs.select(
        document_key().alias("key"),
        F.col(path_col).alias("path"),
        "text",
        optimizer_barrier(
            F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        ).alias("values"),
    )
    with_gaps = matched.filter(F.size("values") > 0).withColumn(
        "gaps", optimizer_barrier(F.split("text", CANDIDATE_PATTERN))
    )

    def with_context(value: Column, index: Column) -> Column:
        gap = F.col("gaps")[index]
        next_gap = F.col("gaps")[index + 1]
        width = F.lit(_CONTEXT_CHARS)
        context = {"before": F.right(gap, width), "after": F.left(next_gap, width)}
        return named_struct(
            number=index,
            advance=F.length(gap) + F.length(value),
            value=value,
            **context,
        )

    candidates = with_gaps.select(
        "key", "path", F.inline(F.transform("values", with_context))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy("key", "path").orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return candidates.select("key.doc_id", "path", start, "before", "value", "after")


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `path`, `start`, `length`, a masked `preview`, `probability` and `is_secret` per candidate.

    A candidate is flagged if its probability is at least `threshold`. Raw values are never returned; use the
    span to locate them. A null path is scored as empty, and null IDs are preserved. See also `find_candidates`.
    Long texts are scanned in full. Other columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(find_candidates(docs, path_col))
    if model.forest is None:
        scored = candidates.withColumn("probability", F.lit(1.0))
    else:
        scored = model.forest.transform(_with_features(candidates, model.dictionary))
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    preview_length = F.least(F.lit(4), (F.length("value") / 6).cast("int"))
    return scored.select(
        "doc_id",
        "path",
        "start",
        F.length("value").cast("long").alias("length"),
        F.concat(F.left("value", preview_length), F.lit("…")).alias("preview"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
    )


def dictionary_coverage(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the fraction of each `value` covered by hashed dictionary words, by `value_hash`, omitting zeros."""
    values = findings.select("value").distinct()
    normalized = values.select(
        F.xxhash64("value").alias("value_hash"),
        optimizer_barrier(F.lower("value").cast("binary")).alias("letters"),
    )
    starts = normalized.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("letters")))
    )
    spans = starts.withColumn(
        "size", F.explode(F.lit(list(range(_SHORTEST_WORD, _LONGEST_WORD + 1))))
    )
    substrings = spans.filter("start + size - 1 <= length(letters)").selectExpr(
        "value_hash",
        "length(letters) AS total",
        "start",
        "size",
        "xxhash64(substring(letters, start, size)) AS word",
    )
    words = skew_join(substrings, dictionary, "word", "left_semi")
    positions = words.select(
        "value_hash",
        "total",
        F.explode(F.expr("sequence(start, start + size - 1)")).alias("place"),
    )
    covered = positions.groupBy("value_hash", "total").agg(
        F.count_distinct("place").alias("covered")
    )
    return covered.select(
        "value_hash", (F.col("covered") / F.col("total")).alias("coverage")
    )


def _hash_words(words: DataFrame) -> DataFrame:
    """Hash dictionary words, splitting any longer than `_LONGEST_WORD` bytes into sliding windows of that size."""
    normalized = words.select(F.lower("word").cast("binary").alias("letters"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("letters") - _LONGEST_WORD + 1, F.lit(1))
    )
    substring = F.substring("letters", F.col("start"), _LONGEST_WORD)
    return (
        normalized.withColumn("start", F.explode(starts))
        .select(F.xxhash64(substring).alias("word"))
        .distinct()
    )


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    hashed = findings.withColumn("value_hash", F.xxhash64("value"))
    with_coverage = skew_join(
        hashed, dictionary_coverage(findings, dictionary), "value_hash", "left"
    )
    length = F.length("value")
    path, before, after = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("path", "before", "after")
    )
    before, after = F.substring_index(before, "\n", -1), F.substring_index(
        after, "\n", 1
    )
    preceding_words = F.regexp_extract(before, r"(?:\w++\W*+){1,2}$", 0)

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.greatest(length, F.lit(1))

    features = [
        length,
        F.coalesce("coverage", F.lit(0.0)),
        *(
            match_ratio(f"{first}(?={second})")
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        ),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9a-fA-F]"),
        *(path.rlike(pattern) for pattern in _PATH_PATTERNS),
        *(
            context.rlike(pattern)
            for context in (preceding_words, before, after)
            for pattern in _CONTEXT_PATTERNS
        ),
        before.rlike("""[=:] ?["']?$"""),
    ]
    return with_coverage.withColumn(
        "features", array_to_vector(F.array(*(col.cast("double") for col in features)))
    )
