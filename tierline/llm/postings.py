"""Build inverted index segments from a stream of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tierline.llm.batches import Batches, to_list_array, iter_texts

POSTINGS_SCHEMA = "segment long, term string, df long, uses long, docs array<int>, counts array<int>, doc_ids array<long>"
# Sentinel that never occurs in a text. Its row lists all documents in a segment, with their ids and lengths (`counts`).
MATCH_ALL_TERM = ""

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ROWS_PER_BATCH = 20_000
_BYTES_PER_DOCUMENT = 128


def extract_terms(text: str) -> list[str]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lower-casing only A-Z."""
    return [term.decode() for term in _normalize_text(text).split()]


def segments(batches: Batches, segment_bytes: int) -> Batches:
    """Index one task's `doc_id` and `text` rows as `POSTINGS_SCHEMA` batches, about `segment_bytes` per segment."""
    for segment_id, documents in enumerate(
        _group_into_segments(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        yield from _build_inverted_index(segment_id, documents).to_batches(
            _ROWS_PER_BATCH
        )


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE).strip()


def _group_into_segments(
    batches: Batches, segment_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    documents, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), map(_normalize_text, iter_texts(batch["text"]))
        ):
            if text:
                documents.append((doc_id, text))
                buffered_bytes += len(text) + _BYTES_PER_DOCUMENT
            if buffered_bytes >= segment_bytes:
                yield documents
                documents, buffered_bytes = [], 0
    if documents:
        yield documents


def _build_inverted_index(
    segment_id: int, documents: list[tuple[int | None, bytes]]
) -> pa.Table:
    """Build one segment. Documents are numbered in id order, nulls last, so score ties go to the first one seen."""
    doc_ids, texts = zip(
        *sorted(documents, key=lambda document: (document[0] is None, document[0] or 0))
    )
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    doc_lengths = tokens.value_lengths().to_numpy()
    terms = tokens.flatten().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    n_docs = len(doc_ids)
    postings, term_freqs = np.unique(
        term_ids * np.int64(n_docs) + np.repeat(np.arange(n_docs), doc_lengths),
        return_counts=True,
    )
    doc_freqs = np.append(n_docs, np.bincount(postings // n_docs))
    return pa.table(
        {
            "segment": np.full(len(doc_freqs), segment_id),
            "term": pa.concat_arrays([pa.array([MATCH_ALL_TERM]), terms.dictionary]),
            "df": doc_freqs,
            "uses": np.append(len(term_ids), np.bincount(term_ids)),
            "docs": to_list_array(
                np.concatenate([np.arange(n_docs), postings % n_docs], dtype=np.int32),
                doc_freqs,
            ),
            "counts": to_list_array(
                np.concatenate([doc_lengths, term_freqs], dtype=np.int32), doc_freqs
            ),
            "doc_ids": to_list_array(
                pa.array(doc_ids, pa.int64()), n_docs * (np.arange(len(doc_freqs)) == 0)
            ),
        }
    )
