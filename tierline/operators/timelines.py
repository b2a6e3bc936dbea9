"""Skew-resistant as-of lookups, for when one key, or one day of a key, holds a large share of the probe rows.

Events and probes are unioned and sorted once. Each hot partition key is split into time slices at
quantiles of its probe timestamps, so bursts get as many slices as they need and low-volume keys get
just one. Each slice receives one extra carry-over row that aggregates the events of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName
from tierline.functions.times import SECOND, time_bucket
from tierline.operators.joins import union_all
from tierline.operators.ordered import RunningAggregate
from tierline.sizing import estimate_sort_tasks

SLICE_COLUMN = "time_slice"

# Slices are hash-partitioned across tasks, so each task needs many slices for the load to even out.
_SLICES_PER_TASK = 64
_MAX_SLICES = 2**19
_EVENT, _PROBE = 0, 1


@dataclass(frozen=True)
class UnboundedAggregate:
    """The `F.max` or `F.min` of a column over all events of a key, regardless of event time."""

    aggregate: Callable[[ColumnOrName], Column]
    source: str


class Timelines:
    """Per-key events for min/max lookups relative to a probe row: `agg_before`, `agg_after` or `UnboundedAggregate`.

    Events and probes must both have the `order_by` columns, the first of which is a timestamp. An event
    that ties with a probe on those columns counts as before it.
    """

    def __init__(
        self,
        events: DataFrame,
        key: str,
        order_by: Sequence[str],
        **lookups: RunningAggregate | UnboundedAggregate,
    ):
        self._events = events.filter(F.isnotnull(key))
        self._key = key
        self._lookups = lookups
        self.order = list(order_by)

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Add one column per lookup to `probes`."""
        return join_timelines(probes, [self], self._key, probes.columns).drop(
            SLICE_COLUMN
        )

    def event_rows(self, partition_key: str) -> DataFrame:
        """Project the events for the union with the probes, with one column per lookup."""
        value_columns = (
            F.col(lookup.source).alias(name) for name, lookup in self._lookups.items()
        )
        return self._events.select(
            *self._keys(partition_key),
            *self.order,
            F.lit(_EVENT).alias("_kind"),
            *value_columns,
        )

    def carried_rows(self, sliced_df: DataFrame, partition_key: str) -> DataFrame:
        """Return one carry-over row per key and non-empty slice, aggregating the key's events in other slices."""
        keys = self._keys(partition_key)
        lookups = self._lookups.items()
        slice_aggregates = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
            *(lookup.aggregate(name).alias(name) for name, lookup in lookups)
        )
        return slice_aggregates.withColumns(self._scanned(keys, [SLICE_COLUMN]))

    def answers(self, partition_key: str) -> dict[str, Column]:
        """Return the window expression of each lookup within a slice. The carry-over row sorts first in both directions.

        The partition key leads the sort key: Spark compares the first column without fetching rows, and most slice ids are 0.
        """
        return self._scanned(
            [*self._keys(partition_key), SLICE_COLUMN],
            [*self.order, "_kind"],
            leading=["_is_own"],
        )

    def _scanned(
        self, keys: Sequence[str], order_by: Sequence[str], leading: Sequence[str] = ()
    ) -> dict[str, Column]:
        base_window = Window.partitionBy(*keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        lookback = base_window.orderBy(*leading, *order_by)
        lookahead = base_window.orderBy(*leading, *map(F.desc, order_by))
        unbounded = lookback.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def get_window(lookup: RunningAggregate | UnboundedAggregate) -> WindowSpec:
            return (
                unbounded
                if isinstance(lookup, UnboundedAggregate)
                else lookahead if lookup.looks_ahead else lookback
            )

        return {
            name: lookup.aggregate(name).over(get_window(lookup))
            for name, lookup in self._lookups.items()
        }

    def _keys(self, partition_key: str) -> list[str]:
        return list(dict.fromkeys([partition_key, self._key]))


def join_timelines(
    probes: DataFrame,
    timelines: Sequence[Timelines],
    partition_key: str,
    id_columns: Sequence[str],
    min_partitions: int = 1,
) -> DataFrame:
    """Add the lookups of timelines that share an `order` to `probes`, in one shuffle on `partition_key` and `SLICE_COLUMN`.

    Each timeline key must map to a single partition key, as orders and accounts do to a user.
    `id_columns` identify a probe row. A few probe columns are scanned several times. Slices start on
    whole seconds, so all rows with the same partition key and clock second stay together.
    If `min_partitions` is greater than one, the shuffle is sized for probes and events combined, with one
    column per lookup, and Spark never coalesces its partitions, regardless of when it runs.
    """
    event_dfs = (timeline.event_rows(partition_key) for timeline in timelines)
    combined_df = union_all([probes.withColumn("_kind", F.lit(_PROBE)), *event_dfs])
    spark = probes.sparkSession
    partition_args = (
        [
            max(
                min_partitions,
                estimate_sort_tasks(combined_df),
                spark.sparkContext.defaultParallelism,
            )
        ]
        if min_partitions > 1
        else []
    )
    num_tasks = max(
        [*partition_args, int(spark.conf.get("spark.sql.shuffle.partitions"))]
    )
    num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES)
    second_bucket = time_bucket(timelines[0].order[0], SECOND)
    boundaries = F.broadcast(
        _compute_slice_boundaries(
            probes, partition_key, second_bucket, id_columns, num_slices
        )
    )
    sliced_df = _with_slice(
        combined_df.join(boundaries, partition_key, "left").withColumn(
            "_second", second_bucket
        ),
        num_slices,
    )

    carryover_dfs = (
        timeline.carried_rows(sliced_df.filter(F.isnotnull("_cuts")), partition_key)
        for timeline in timelines
    )
    partitioned_df = union_all(
        [sliced_df.drop("_cuts", "_second"), *carryover_dfs]
    ).repartition(*partition_args, partition_key, SLICE_COLUMN)
    lookup_columns = {
        name: column
        for timeline in timelines
        for name, column in timeline.answers(partition_key).items()
    }
    result_df = partitioned_df.withColumn("_is_own", F.isnotnull("_kind")).withColumns(
        lookup_columns
    )
    return result_df.filter(F.col("_kind") == _PROBE).select(
        *probes.columns, SLICE_COLUMN, *lookup_columns
    )


def _compute_slice_boundaries(
    probes: DataFrame,
    partition_key: str,
    second_bucket: Column,
    id_columns: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Return the start second of each slice for keys that need splitting, about `num_slices` boundaries in total.

    Boundaries come from a deterministic sample of the probes. Sampling affects load balance but never the results.
    """
    sample_interval = probes.agg(F.floor(F.count("*") / num_slices) + 1).scalar()
    sample = probes.filter(F.pmod(F.xxhash64(*id_columns), sample_interval) == 0)
    return (
        sample.groupBy(partition_key)
        .agg(F.sort_array(F.collect_set(second_bucket)).alias("_cuts"))
        .filter(F.size("_cuts") > 2)
    )


def _with_slice(df: DataFrame, num_slices: int) -> DataFrame:
    """Add the slice id by binary search over the boundaries. Avoiding a lambda saves copying the array for each row."""
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for step in (2**power for power in reversed(range(num_slices.bit_length()))):
        df = df.withColumn(
            SLICE_COLUMN,
            F.expr(
                f"{SLICE_COLUMN} + if(get(_cuts, {SLICE_COLUMN} + {step - 1}) <= _second, {step}, 0)"
            ),
        )
    return df
