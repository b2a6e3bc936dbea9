"""Helpers for reading source streams and publishing micro-batch results exactly once.

The feeds contain duplicates and deliver some rows months late, and late data must not be dropped. Jobs
therefore set no watermark, and results are independent of batch boundaries and arrival order.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierline.errors import StaleRunError
from tierline.session import configured
from tierline.sources.schemas import SCHEMAS
from tierline.sources.scratch import scratch_location, scratch_scope
from tierline.sources.store import StagedSnapshot
from tierline.sources.tables import Sources

# Snapshot metadata keys published with each micro-batch.
STREAM_ID_KEY = "stream_id"
LAST_BATCH_ID_KEY = "last_batch"


def read_source_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of a source table.

    `maxFileAge` is raised because, by default, Spark ignores files more than a week older than the newest one seen.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def replay(sources: Sources, table: str, batches: int = 3) -> Iterator[DataFrame]:
    """Replay a full source table as a stream of micro-batches, in arbitrary order, to rebuild results.

    Spark never coalesces state store partitions and checkpoints each one in every micro-batch. The shuffle
    partition count is therefore set to the table's partition count or the default parallelism, whichever is
    larger. A query started in the block keeps that count permanently.
    """
    spark = sources.spark
    df = sources.table(table)
    folder = scratch_location(sources.spark, "replay")
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    df.repartition(batches * files_per_batch).write.parquet(folder)
    num_partitions = max(files_per_batch, spark.sparkContext.defaultParallelism)
    with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        yield read_source_stream(spark, table, folder, files_per_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how late a duplicate arrives.

    Unlike a batch job, a streaming query shuffles all duplicates of a row to one task before comparing them.
    Each Arrow batch is therefore deduplicated before the shuffle, so a heavily duplicated row doesn't cause skew.
    """

    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, indices = np.unique(record_batch[key].to_numpy(), return_index=True)
            yield record_batch.take(indices)

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under `location`.

    The query runs at `trigger_interval`, such as "5 minutes". Without one, it processes all available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{location}/checkpoint"
    ).start()


def publish_batches(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[StagedSnapshot, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch and publish its writes and the batch ID as one version of `location`.

    Spark may redeliver the last micro-batch after a restart. If it is already published, it is written to
    the noop sink so that upstream stateful operators can still commit their state. The query runs in update
    mode, so for an aggregation each micro-batch contains only the groups that received rows.
    """
    spark = stream.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = StagedSnapshot(spark, location)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if staged.notes.setdefault(STREAM_ID_KEY, stream_id) != stream_id:
            raise StaleRunError(
                f"the tables at {location} were written by a stream whose checkpoint is gone"
            )
        if batch_id <= staged.notes.get(LAST_BATCH_ID_KEY, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            process_batch(staged, batch_df)
        staged.notes[LAST_BATCH_ID_KEY] = batch_id
        staged.publish()

    return start(
        stream.writeStream.outputMode("update").foreachBatch(publish_batch),
        location,
        trigger_interval,
    )
