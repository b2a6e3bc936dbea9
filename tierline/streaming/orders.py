"""Per-order streaming state for the bonus calculation: each order's latest version and first two payments.

A micro-batch accesses only the state of the orders it contains, so feed history is never rescanned.
The state is a Spark aggregation that stores a few values for each event that passes the map-side top-N filter.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, named_struct
from tierline.functions.times import to_micros
from tierline.operators.joins import union_all
from tierline.operators.renewals import SLOTS, filter_valid_payments

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RANKING_COLUMNS = ("order_id", "is_payment", "time", "tie_break")
# Local property that exposes the current micro-batch ID to tasks.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def track_order_changes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return a change stream with one row per known order that has a relevant change in the micro-batch.

    `latest` is the order's version from the most recent batch that contained one; within a batch, the latest
    `status_ts` wins. `payments` holds its first two valid payments, followed by any displaced by late data,
    since stored trackings may still reference those. `placements` holds its distinct account and order time pairs.
    `revision` increases with every change. Duplicates and payments after the first two produce no output.
    The stream must be written in update mode.
    """
    row = F.struct("*")
    latest_first = -F.coalesce(to_micros("status_ts"), F.lit(0))
    order_events = orders.select(
        "order_id",
        F.lit(0),
        latest_first,
        F.xxhash64(F.to_json(row, _JSON_TIMESTAMP_OPTIONS)),
        row,
    )
    payment_events = filter_valid_payments(payments).select(
        "order_id", F.lit(1), to_micros("payment_ts"), "payment_id", "payment_ts"
    )
    events = union_all(
        [
            order_events.toDF(*_RANKING_COLUMNS, "version"),
            payment_events.toDF(*_RANKING_COLUMNS, "created_ts"),
        ]
    )
    schema_with_batch = events.withColumn("batch", F.lit(0).cast("long")).schema

    is_payment = F.col("is_payment") == 1
    placement = named_struct(
        customer_id="version.customer_id", order_ts="version.order_ts"
    )
    version = named_struct(
        batch="batch", time="time", digest="tie_break", placement=placement
    )
    precedence = named_struct(age=-F.col("batch"), time="time", digest="tie_break")
    payment = named_struct(
        created_ts="created_ts", payment_id="tie_break", batch="batch"
    )
    state = (
        events.mapInArrow(_make_top_n_filter(len(SLOTS)), schema_with_batch)
        .groupBy("order_id")
        .agg(
            F.max("batch").alias("revision"),
            F.min_by("version", F.when(~is_payment, precedence)).alias("latest"),
            F.collect_set(F.when(~is_payment, version)).alias("versions"),
            F.collect_set(F.when(is_payment, payment)).alias("paid"),
        )
    )
    known_orders = (
        state.filter(F.isnotnull("latest"))
        .withColumn(
            "versions",
            optimizer_barrier(_get_first_version_per_batch(F.sort_array("versions"))),
        )
        .withColumn(
            "paid",
            optimizer_barrier(
                _get_top_n_payments_on_arrival(F.sort_array("paid"), len(SLOTS))
            ),
        )
    )
    revision, (current, previous) = F.col("revision"), (
        F.try_element_at("versions", F.lit(index)) for index in (-1, -2)
    )
    is_new_version = (current["batch"] == revision) & ~current["digest"].eqNullSafe(
        previous["digest"]
    )
    has_new_payment = F.array_contains("paid.batch", revision)
    payments = F.transform(
        "paid",
        lambda x: named_struct(payment_id=x["payment_id"], created_ts=x["created_ts"]),
    )
    placements = F.array_distinct("versions.placement")
    return known_orders.filter(is_new_version | has_new_payment).select(
        "order_id",
        "revision",
        "latest",
        placements.alias("placements"),
        payments.alias("payments"),
    )


def to_source_tables(latest_orders: DataFrame) -> dict[str, DataFrame]:
    """Convert `track_order_changes` output, one row per order, to the order and valid payment tables that a load reads."""
    payments = latest_orders.select("order_id", F.inline("payments"))
    return {
        "member_orders": latest_orders.select("latest.*"),
        "recurring_payments": payments.withColumns(
            {"status": F.lit("SUCCESS"), "reverted": F.lit(False)}
        ),
    }


def _make_top_n_filter(n: int) -> Callable:
    """Build a map-side filter that keeps the top `n` distinct events per order and event type, to limit shuffle skew.

    It also adds the micro-batch ID as `batch`, which unlike wall-clock time is monotonic and stable across restarts.
    """

    def filter_top_n(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        for record_batch in record_batches:
            keys = np.column_stack(
                [record_batch[name].to_numpy() for name in _RANKING_COLUMNS]
            )
            unique_keys, indices = np.unique(keys, axis=0, return_index=True)
            exceeds_limit = (unique_keys[n:, :2] == unique_keys[:-n, :2]).all(axis=1)
            top_rows = record_batch.take(
                np.delete(indices, np.flatnonzero(exceeds_limit) + n)
            )
            yield top_rows.append_column("batch", pa.repeat(batch_id, len(top_rows)))

    return filter_top_n


def _get_first_version_per_batch(versions: Column) -> Column:
    return _filter_with_accumulator(
        versions, lambda acc, x: ~F.array_contains(acc["batch"], x["batch"])
    )


def _get_top_n_payments_on_arrival(payments: Column, n: int) -> Column:
    """Return the distinct payments that ranked among the first `n` as of the end of the batch they arrived in."""

    def should_keep(acc: Column, payment: Column) -> Column:
        preceding = F.filter(acc, lambda other: other["batch"] <= payment["batch"])
        return (F.size(preceding) < n) & ~F.exists(
            acc, lambda other: payment_key(other) == payment_key(payment)
        )

    def payment_key(payment: Column) -> Column:
        return named_struct(
            created_ts=payment["created_ts"], payment_id=payment["payment_id"]
        )

    return _filter_with_accumulator(payments, should_keep)


def _filter_with_accumulator(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Filter an array with a predicate that receives the elements kept so far and the current element."""
    empty_array = F.slice(items, 1, 0)
    return F.aggregate(
        items,
        empty_array,
        lambda acc, x: F.when(predicate(acc, x), F.concat(acc, F.array(x))).otherwise(
            acc
        ),
    )
