"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenises and packs its own partition in a streaming pass, so no tokens are shuffled and memory
is bounded by the settings. The trade-off is about one underfilled sequence per partition.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier
from tierline.llm.batches import Batches, iter_texts, map_batches
from tierline.llm.tokens import encoder
from tierline.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
_PIECES_PER_BATCH = 1024
# Each buffered piece counts as at least this many tokens, to account for its fixed memory overhead.
_MIN_BUFFERED_TOKENS = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold `capacity` tokens, and every document ends with `end_id`.

    At most `open_bins` sequences accept pieces at a time. Pieces are buffered until they total
    `buffer_tokens` and are then placed longest first, so that the short ones fill the gaps.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 4096
    buffer_tokens: int = 2**24


class OpenBins:
    """A bounded pool of bins with free space. Bit f of the bitset is set if some bin has exactly f tokens free."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._bitset = 0
        self._by_free_space = defaultdict(list)
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one if none fits, and return the bin id and offset."""
        if candidates := self._bitset >> length << length:
            bin_id, free_space = self._take_fullest(candidates)
        else:
            bin_id = next(self._numbers)
            free_space = self._capacity
        if remaining := free_space - length:
            if not self._vacancies:
                self._take_fullest(self._bitset)
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidates: int) -> tuple[int, int]:
        free_space = (candidates & -candidates).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space


class _Piece(NamedTuple):
    partition: int
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and its `offset` there.

    `ids` are little-endian unsigned 32-bit integers. Only documents longer than a sequence are split,
    with the remainder in the first piece. A null or empty text yields only the end token. Every row is
    packed, even if its id is null or duplicated, and pieces of equal length are placed in input order.
    Long texts are tokenised whole. Other columns are ignored, and empty input produces no rows.
    The tokenizer file is read on the driver and broadcast, so executors do not need a copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    # Without the barrier, the optimiser would evaluate the partition id of a local relation as 0 for every row.
    texts = docs.select(
        optimizer_barrier(F.col("doc_id").cast("long")).alias("doc_id"), "text"
    )
    texts = texts.withColumn("partition", F.spark_partition_id())
    return map_batches(
        texts,
        partial(_pack_batches, definition=definition, settings=settings),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, their `length`, and the `doc_ids` and `offsets` of its pieces.

    The pieces are materialised first, because a retried task may read rows in another order and pack them differently.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        materialize(pieces)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_batches(
    batches: Batches, definition: Broadcast, settings: PackingConfig
) -> Batches:
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, _PIECES_SCHEMA.split(","))
    )
    bins = OpenBins(settings.capacity, settings.open_bins)
    for buffer in _buffer_pieces(
        _split_into_pieces(batches, definition.value, settings), settings.buffer_tokens
    ):
        buffer.sort(key=lambda piece: -piece.length)
        for batch_start in range(0, len(buffer), _PIECES_PER_BATCH):
            rows = []
            for piece in buffer[batch_start : batch_start + _PIECES_PER_BATCH]:
                bin_id, offset = bins.place(piece.length)
                rows.append((*piece[1:], piece.partition << 32 | bin_id, offset))
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _split_into_pieces(
    batches: Batches, definition: str, settings: PackingConfig
) -> Iterator[_Piece]:
    encode = encoder(definition)
    capacity = settings.capacity
    for batch in batches:
        texts = iter_texts(batch["text"])
        for partition, doc_id, text in zip(
            batch["partition"].to_pylist(), batch["doc_id"].to_pylist(), texts
        ):
            ids = np.append(encode(text), settings.end_id).astype("<u4")
            for piece_index, end in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(end - capacity, 0)
                yield _Piece(
                    partition,
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    ids[start:end].tobytes(),
                )


def _buffer_pieces(
    pieces: Iterator[_Piece], flush_threshold: int
) -> Iterator[list[_Piece]]:
    buffer, buffered_tokens = [], 0
    for piece in pieces:
        buffer.append(piece)
        buffered_tokens += max(piece.length, _MIN_BUFFERED_TOKENS)
        if buffered_tokens >= flush_threshold:
            yield buffer
            buffer.clear()
            buffered_tokens = 0
    yield buffer
