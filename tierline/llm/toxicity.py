"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic (ordinary) text. A window
that compresses better with the toxic dictionary is closer to toxic text; its *margin* is the bytes saved.

Toxic documents consist mostly of ordinary words. The built-in zstandard trainer picks each class's most
frequent passages, so its dictionaries would differ mainly by noise. Instead, each dictionary is built from
the terms that discriminate its class from the other. Words are encoded as fixed-width codes before
compression, so a match is always a whole stem or word rather than an accidental substring.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import to_list_array, apply_text_udf
from tierline.llm.bits import splitmix64
from tierline.llm.tables import materialize_lookup_table
from tierline.llm.words import Words, normalised
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize

_STEM_BYTES, _CODE_BYTES = 5, 8
# Zstandard stores a block uncompressed unless it saves a few bytes; zero padding guarantees that saving.
_PADDING = bytes(64)
_WINDOWS_PER_SPAN = 8
_THRESHOLDS = (0, 2, 4, 6, 8, 12, 16, 24, 32)


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. Texts are compressed in windows of `window_words`; at most `sample_size` labelled ids are used.

    A dictionary contains every stem and word that occurs in multiple texts and is at least `contrast` times as
    frequent in its class. For the toxic dictionary, the log-likelihood ratio must exceed the log of the vocabulary
    size. The ordinary dictionary scales that cutoff by `ordinary_doubt`, since a spurious code there cannot cause
    a false positive. Calibration uses cross-validation: each of the `folds` is scored by dictionaries of the others.
    """

    window_words: int = 64
    sample_size: int = 20_000
    contrast: float = 8.0
    ordinary_doubt: float = 0.35
    folds: int = 5


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the ordinary and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes
    window_words: int

    def margins(self) -> Column:
        """Return, per window of `text`, the compressed size with the ordinary dictionary minus that with the toxic one."""
        return apply_text_udf(self._margins, "array<int>")

    def _margins(self, texts: list[str]) -> pa.Array:
        ordinary = _build_compressor(self.ordinary)
        toxic = _build_compressor(self.toxic)
        codes, code_counts = _encode_texts(texts)
        stride, margins = 2 * self.window_words, []
        for doc_codes in np.split(codes, np.cumsum(code_counts)[:-1]):
            windows = (
                doc_codes[start : start + stride].tobytes() + _PADDING
                for start in range(0, len(doc_codes), stride)
            )
            margins.extend(
                len(ordinary.compress(window)) - len(toxic.compress(window))
                for window in windows
            )
        return to_list_array(pa.array(margins, pa.int32()), -(-code_counts // stride))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the dictionaries, the margin threshold for flagging a window, and the logistic coefficients."""

    dictionaries: CompressionDictionaries
    threshold: int
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicityConfig = ToxicityConfig(),
    ) -> ToxicityModel:
        """Fit a model on `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

        Rows with a null id or label are ignored, and an id with conflicting labels counts as toxic. Unless both
        classes are present, every text scores near the fraction of toxic labels, or near 0 if there are none.
        """
        sample = _sample_training_texts(docs, labels, settings)
        *out_of_fold_dictionaries, dictionaries = _train_dictionaries(sample, settings)
        out_of_fold_margins = union_all(
            sample.filter(F.col("fold") == fold).select(
                "toxic", fold_dictionaries.margins().alias("margins")
            )
            for fold, fold_dictionaries in enumerate(out_of_fold_dictionaries)
        )
        rows = out_of_fold_margins.select(
            "toxic", *(_max_span_evidence(F.col("margins"), t) for t in _THRESHOLDS)
        ).collect()
        data = np.array(sorted(rows), float).reshape(-1, 1 + len(_THRESHOLDS))
        fits = [
            (*_fit_logistic_regression(evidence, data[:, 0]), t)
            for evidence, t in zip(data.T[1:], _THRESHOLDS)
        ]
        _, intercept, slope, threshold = min(fits)
        return cls(dictionaries, threshold, intercept, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_windows` and the indices of `suspect_windows` for each input row.

    The score is based on the most toxic span of the text. A text that is null or has no words has no windows
    and gets the minimum score. Identical texts get identical scores regardless of id. Time and memory
    are linear in text length, other columns are ignored, and empty input produces empty output.
    """
    margins = F.col("margins")
    suspect_indices = F.transform(
        margins, lambda margin, index: F.when(margin > model.threshold, index)
    )
    logit = model.intercept + model.slope * _max_span_evidence(margins, model.threshold)
    return docs.select("doc_id", model.dictionaries.margins().alias("margins")).select(
        "doc_id",
        (1 / (1 + F.exp(-logit))).alias("score"),
        F.size(margins).alias("n_windows"),
        F.array_compact(suspect_indices).alias("suspect_windows"),
    )


def _max_span_evidence(margins: Column, threshold: int) -> Column:
    """Return the square root of the per-window margin above `threshold` in the most toxic span.

    Taking the maximum over spans keeps surrounding text from diluting it; the square root stabilises the variance.
    """

    def sum_span_excess(_: Column, index: Column) -> Column:
        span = F.slice(margins, index + 1, _WINDOWS_PER_SPAN)
        return F.aggregate(
            span,
            F.lit(0),
            lambda acc, margin: acc + F.greatest(margin - threshold, F.lit(0)),
        )

    max_excess = F.coalesce(
        F.array_max(F.transform(margins, sum_span_excess)), F.lit(0)
    )
    return F.sqrt(max_excess / (F.least(F.size(margins), F.lit(_WINDOWS_PER_SPAN)) + 1))


def _encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of interleaved stem and word codes, and the number of codes in each text."""
    words = Words(b"\n".join(normalised(text).replace(b"\n", b" ") for text in texts))
    codes = np.stack(
        [splitmix64(words.prefixes(_STEM_BYTES), seed=1), words.hashes()], axis=1
    )
    return codes.ravel(), 2 * words.per_line


def _compute_minhashes(texts: list[str]) -> pa.Array:
    """Return each text's MinHash over word trigrams, which near-duplicates almost always share."""
    codes, code_counts = _encode_texts(texts)
    words_per_text = np.split(codes[1::2], np.cumsum(code_counts // 2)[:-1])
    trigram_hashes = (
        splitmix64(words + 3 * np.roll(words, 1) + 5 * np.roll(words, 2))
        for words in words_per_text
    )
    return pa.array(
        [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in trigram_hashes],
        pa.int64(),
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, whose words would otherwise all look typical of their class."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = materialize_lookup_table(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_size)
    )
    labelled = skew_join(docs.select("doc_id", "text"), sampled_labels, "doc_id")
    texts = top_n_per_group(labelled, ["doc_id"], [F.xxhash64("text")], 1).withColumn(
        "family", apply_text_udf(_compute_minhashes, "long")
    )
    fold = F.pmod(F.hash("family"), F.lit(settings.folds)).alias("fold")
    return materialize(
        top_n_per_group(texts, ["toxic", "family"], ["doc_id"], 1).select(
            "toxic", fold, "text"
        )
    )


def _train_dictionaries(
    sample: DataFrame, settings: ToxicityConfig
) -> list[CompressionDictionaries]:
    """Return the dictionaries trained with each fold held out, followed by those trained on the full sample."""
    counts = _out_of_fold_counts(sample, settings.folds)
    total_count = F.col("uses")
    toxic_count = F.col("toxic")
    toxic_share = F.col("share")
    totals = counts.groupBy("without").agg(
        (F.sum(toxic_count) / F.sum(total_count)).alias("share"),
        F.count("*").alias("codes"),
    )
    two_class_totals = F.broadcast(totals.filter((toxic_share > 0) & (toxic_share < 1)))

    class_stats = (
        (toxic_count, toxic_share),
        (total_count - toxic_count, 1 - toxic_share),
    )
    llr = sum(
        F.when(count > 0, count * F.log(count / (total_count * prior))).otherwise(0.0)
        for count, prior in class_stats
    )
    toxic_rate, ordinary_rate = (count / prior for count, prior in class_stats)
    is_toxic = (toxic_rate >= settings.contrast * ordinary_rate) & (
        llr > F.log("codes")
    )
    is_ordinary = (ordinary_rate >= settings.contrast * toxic_rate) & (
        llr > settings.ordinary_doubt * F.log("codes")
    )
    selected_terms = (
        counts.filter("texts > 1")
        .join(two_class_totals, "without")
        .filter(is_toxic | is_ordinary)
    )

    contents = defaultdict(bytearray)
    for held_out, label, _, code in sorted(
        selected_terms.select("without", is_toxic, llr, "code").collect()
    ):
        contents[held_out, label] += np.int64(code).tobytes()
    return [
        CompressionDictionaries(
            bytes(contents[held_out, False]),
            bytes(contents[held_out, True]),
            settings.window_words,
        )
        for held_out in range(settings.folds + 1)
    ]


def _out_of_fold_counts(sample: DataFrame, num_folds: int) -> DataFrame:
    """Count `texts`, `uses` and `toxic` uses per code and held-out fold (`without`). Index `num_folds` holds out nothing."""
    terms = sample.select(
        "fold",
        "toxic",
        F.inline(
            apply_text_udf(_damped_term_counts, "array<struct<code: long, uses: int>>")
        ),
    )
    term_counts = terms.withColumns(
        {"texts": F.lit(1), "toxic": F.col("toxic") * F.col("uses")}
    )
    sums = [F.sum(name).alias(name) for name in ("texts", "uses", "toxic")]
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_folds)), F.col("fold"))
    )
    by_fold = (
        term_counts.groupBy("code", "fold")
        .agg(*sums)
        .withColumn("without", other_folds)
    )
    return materialize(by_fold.groupBy("code", "without").agg(*sums))


def _damped_term_counts(texts: list[str]) -> pa.Array:
    """Return each text's codes with their number of distinct preceding words, so a repeated passage counts once.

    Word occurrences are bursty, so the counts are log-scaled: each doubling adds one.
    """

    def count_terms(doc_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        previous_words = np.repeat(np.roll(doc_codes[1::2], 1), 2)
        _, first_indices = np.unique(doc_codes + 3 * previous_words, return_index=True)
        return np.unique(doc_codes[first_indices], return_counts=True)

    codes, code_counts = _encode_texts(texts)
    unique_codes, term_counts = zip(
        *map(count_terms, np.split(codes.view(np.int64), np.cumsum(code_counts)[:-1]))
    )
    _, log_counts = np.frexp(np.concatenate(term_counts))
    damped_counts = pa.StructArray.from_arrays(
        [np.concatenate(unique_codes), log_counts], ["code", "uses"]
    )
    return to_list_array(
        damped_counts, np.array([len(doc_codes) for doc_codes in unique_codes])
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose window and match tables are sized so that the whole dictionary can be matched."""
    padding = b"\xff" * _CODE_BYTES
    bits = max(len(content).bit_length() + 1, 16)
    size_params = {"window_log": bits + 1, "hash_log": bits, "chain_log": bits - 1}
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=1, **size_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _fit_logistic_regression(
    feature: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method and return (loss, intercept, slope). A small L2 penalty keeps weights finite on separable data."""
    design = np.stack([np.ones(len(feature)), feature], axis=1)
    prior = np.array([-4.0, 0.0])
    penalty = 0.05
    weights = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty * (weights - prior)
        )
    weights[1] = max(weights[1], 0.0)
    return float(np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()), *map(
        float, weights
    )
