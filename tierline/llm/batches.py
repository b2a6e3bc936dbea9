"""Helpers for running Python code on text in bounded chunks, independent of Spark's Arrow batch size."""

import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName

Batches = Iterator[pa.RecordBatch]

# Small enough for a chunk's per-word arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about `CHUNK_BYTES`. Null becomes "" and invalid UTF-8 becomes U+FFFD."""
    texts = texts.fill_null("").cast(pa.large_binary())
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield [text.decode(errors="replace") for text in texts[start:end].to_pylist()]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over the individual texts from `iter_text_chunks`."""
    return chain.from_iterable(iter_text_chunks(texts))


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It takes a chunk of texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    _add_package_to_pythonpath()
    return F.arrow_udf(apply, return_type)(text)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `transform` to each partition with `mapInArrow`, making this package importable on local workers."""
    _add_package_to_pythonpath()
    return df.mapInArrow(transform, schema)


def flatten_list_column(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return (
        list_array.flatten().to_numpy(),
        list_array.value_lengths().to_numpy().astype(np.int64),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of `flatten_list_column`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def limit_worker_memory(spark: SparkSession) -> None:
    """Reduce memory use of Python workers that are reused across operators, without overriding existing settings.

    Caps Arrow batches at 4 MB instead of 64 MB and switches Arrow to the system allocator, so it reuses
    memory freed by numpy instead of keeping its own pool.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def _add_package_to_pythonpath() -> None:
    """Let local workers import an uninstalled checkout. On a cluster, the package is shipped with --py-files."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
