"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.errors import SourceSchemaError
from tierline.llm.batches import Batches, map_batches, apply_text_udf, iter_text_chunks
from tierline.sources.scratch import materialize

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25

_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes lowercased character n-grams of length 1 to `longest` into `bits` bits."""

    longest: int = 4
    bits: int = 17

    def buckets(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix for each n, as every n-gram's bucket and each text's start offset.

        An n-gram that would run past the end of its text goes to a sentinel bucket after the real ones.
        """
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, padded)])
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(self.longest):
            shifted = code_points[shift:]
            hashes[: len(shifted)] += shifted
            hashes *= _GOLDEN_RATIO
            buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
            for offset_from_end in range(1, shift + 1):
                buckets[np.maximum(offsets[1:] - offset_from_end, 0)] = 2**self.bits
            yield buckets, offsets[:-1]
            hashes ^= hashes >> np.uint32(15)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities, relative to a uniform distribution over the buckets."""

    ngrams: NGramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: NGramHasher = NGramHasher(),
        smoothing: float = 0.1,
    ) -> LanguageModel:
        """Train on rows with a non-null `text` and a `lang` other than `und`. Duplicate rows are counted each time."""
        labelled_df = (
            docs.select("lang", "text").dropna().filter(F.col("lang") != UNDETERMINED)
        )
        partial_counts_df = map_batches(
            labelled_df,
            partial(_count, ngrams=ngrams),
            "lang string, bucket long, count long",
        )
        totals_df = materialize(
            partial_counts_df.groupBy("lang", "bucket").agg(
                F.sum("count").alias("count")
            )
        )
        sentinel_bucket = 2**ngrams.bits
        max_languages = MAX_MODEL_CELLS >> ngrams.bits
        languages = sorted(
            row.lang
            for row in totals_df.filter(F.col("bucket") == sentinel_bucket).take(
                max_languages + 1
            )
        )
        if len(languages) > max_languages:
            raise SourceSchemaError(
                f"a model of over {max_languages} languages is too large to broadcast; hash to fewer bits"
            )
        table = totals_df.toArrow()
        counts = np.zeros((len(languages), sentinel_bucket + 1))
        language_indices = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_indices, table["bucket"].to_numpy()] = table["count"].to_numpy()
        doc_counts = counts[:, sentinel_bucket]
        smoothed = counts[:, :sentinel_bucket] + smoothing
        log_ratios = np.log(smoothed / smoothed.mean(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            ngrams,
            languages,
            np.log(doc_counts / doc_counts.sum()),
            np.pad(log_ratios, [(0, 0), (0, 1)]),
        )

    def prediction(self) -> Column:
        """Return a struct of `lang_pred`, the most likely language of the whole `text`, and its posterior `score`.

        The uniform distribution acts as a background class, so text unlike any trained language scores
        near 0. Ties go to the first language by name. Text that is null or has no letters is `und` with
        score 0, as is all text if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: broadcast_model.value._predict(texts),
            "struct<lang_pred string, score double>",
        )

    def _predict(self, texts: list[str]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            logits = np.tile(self.log_priors[:, None], len(valid_indices))
            for buckets, starts in self.ngrams.buckets(
                [texts[i] for i in valid_indices]
            ):
                logits += [
                    np.add.reduceat(row.take(buckets), starts)
                    for row in self.log_probabilities
                ]
            # Each character appears in n-grams of every length, so rescale to avoid counting them as independent evidence.
            logits /= self.ngrams.longest
            labels[valid_indices] = np.array(self.languages, object)[
                logits.argmax(axis=0)
            ]
            scores[valid_indices] = np.exp(
                logits.max(axis=0) - np.logaddexp.reduce(logits, axis=0, initial=0.0)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row. See `LanguageModel.prediction`."""
    return docs.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose predicted language has a posterior of at least `min_score`, which must be positive."""
    return docs.filter(model.prediction()["score"] >= min_score)


def _count(batches: Batches, ngrams: NGramHasher) -> Batches:
    """Count a partition's n-grams by language and bucket. The sentinel bucket holds each language's document count."""
    sentinel_bucket = 2**ngrams.bits
    counts = defaultdict(lambda: np.zeros(sentinel_bucket + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            totals = counts[language.as_py()]
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                totals[sentinel_bucket] += len(texts)
                for buckets, _ in ngrams.buckets(texts):
                    totals[:sentinel_bucket] += np.bincount(
                        buckets, minlength=sentinel_bucket
                    )[:sentinel_bucket]
    for label, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(label, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": totals[nonzero_buckets],
            }
        )
