"""Scale a job's parallelism with its input size, so that the data each task sorts or aggregates stays bounded.

Spark only coalesces shuffle partitions, and does so by compressed size. A task that runs a chain of sorts
holds several uncompressed copies of its partition, so it needs many times that size in memory.
Adding partitions cannot spread a hot join key, so a skewed partition is split once it exceeds the per-task
size. Spark splits only at map task boundaries, and a key's rows may be clustered in the input, so file
scans use the same parallelism.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tierline.sources.scratch import materialize

ROWS_PER_TASK = 250_000
BYTES_PER_TASK = 16 * 2**20
VALUES_PER_TASK = 3_000_000

_FILES_PER_TASK = 10
_PARTITIONS = "spark.sql.shuffle.partitions"
_MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_MOST_SKEW = 2
_task_count: ContextVar[int] = ContextVar("tasks", default=0)
_LOCK = Lock()


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[int]:
    """Size the block's scans and shuffles for the largest of `tables`, and yield the required task count.

    Session settings that already give smaller partitions are preserved. A nested block reuses the outer
    block's task count without counting rows.
    """
    if _task_count.get():
        yield _task_count.get()
        return
    tasks = max(table.count() for table in tables) // ROWS_PER_TASK + 1
    token = _task_count.set(tasks)
    try:
        with (
            _min_parallelism(tables[0].sparkSession, tasks)
            if tasks > 1
            else nullcontext()
        ):
            yield tasks
    finally:
        _task_count.reset(token)


def is_large_job() -> bool:
    """Return whether the enclosing `bounded_tasks` needs multiple tasks.

    At that size, running a small extra job to avoid a shuffle is worth the cost.
    """
    return _task_count.get() > 1


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the task count for a chain of sorts over wide rows, where every column uses memory even if null."""
    return df.count() * len(df.columns) // VALUES_PER_TASK + 1


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` in a large job, so it runs with the tuned shuffle settings and the planner knows its size."""
    return materialize(df) if is_large_job() else df


def materialize_for_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that may be scanned and shuffled after the enclosing `bounded_tasks` has exited.

    A task that writes more than 200 shuffle partitions buffers all its rows in memory, and a 128 MB input
    split can hold millions of rows. Spark assigns each file a 4 MB open cost, so writing small files limits
    each scan task to a few times `ROWS_PER_TASK`.
    """
    return materialize(
        df, ROWS_PER_TASK // _FILES_PER_TASK + 1 if is_large_job() else None
    )


class _ParallelismRequests:
    """Track a session's active parallelism requests. Requests from different threads may end in any order."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._conf = spark.conf
        self._open = []
        self._own = {}

    def add(self, tasks: int) -> None:
        if not self._open:
            overridden_keys = (
                _PARTITIONS,
                _MIN_PARTITIONS_KEY,
                _MERGED_SIZE,
                _SKEW_THRESHOLD_KEY,
                _SKEW_FACTOR,
            )
            self._own = {name: self._conf.get(name, None) for name in overridden_keys}
        self._open.append(tasks)
        self._conf.set(_PARTITIONS, max(tasks, int(self._conf.get(_PARTITIONS))))
        self._conf.set(
            _MIN_PARTITIONS_KEY,
            max(
                tasks,
                int(
                    self._conf.get(_MIN_PARTITIONS_KEY)
                    or self._context.defaultParallelism
                ),
            ),
        )
        self._conf.set(
            _SKEW_FACTOR, str(min(_MOST_SKEW, float(self._conf.get(_SKEW_FACTOR))))
        )
        for name in (_MERGED_SIZE, _SKEW_THRESHOLD_KEY):
            self._conf.set(
                name,
                min(
                    BYTES_PER_TASK, _parse_bytes(self._own[name] or str(BYTES_PER_TASK))
                ),
            )

    def remove(self, tasks: int) -> None:
        self._open.remove(tasks)
        if self._open:
            return
        for name, value in self._own.items():
            if value is None:
                self._conf.unset(name)
            else:
                self._conf.set(name, value)


_get_parallelism_requests = cache(_ParallelismRequests)


@contextmanager
def _min_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise parallelism to at least `tasks`. Unlike `configured`, this does not block other threads."""
    with _LOCK:
        _get_parallelism_requests(spark).add(tasks)
    try:
        yield
    finally:
        with _LOCK:
            _get_parallelism_requests(spark).remove(tasks)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)(\w?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
