"""Skew-resistant ranking and running aggregates that never send a whole group to one task.

A window partitioned by a business key sorts all rows of that key in a single task, and one sponsor,
customer or order may account for a third of a table. These functions compute the same results from
bounded slices of each group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a column over the rows preceding or following the current row."""

    source: str
    aggregate: Callable[[ColumnOrName], Column]
    looks_ahead: bool

    def frame(
        self, keys: Sequence[ColumnOrName], order_by: Sequence[str]
    ) -> WindowSpec:
        """Return the window spec as a growing frame, since Spark recomputes a shrinking frame for every row."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
        return {F.max: F.greatest, F.min: F.least}[self.aggregate](left, right)


def agg_before(
    aggregate: Callable[[ColumnOrName], Column], source: str
) -> RunningAggregate:
    """Define a running `F.max`, `F.min` or `F.sum` of a column over the preceding rows."""
    return RunningAggregate(source, aggregate, looks_ahead=False)


def agg_after(
    aggregate: Callable[[ColumnOrName], Column], source: str
) -> RunningAggregate:
    """Define a running `F.max`, `F.min` or `F.sum` of a column over the following rows."""
    return RunningAggregate(source, aggregate, looks_ahead=True)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in the column named by `rank`, if given.

    For limits up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    rank_column = rank or "_rank"
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n).drop("_rank")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: ColumnOrName,
    **totals: RunningAggregate
) -> DataFrame:
    """Add aggregates over the rows that strictly precede or follow each row in its group.

    `slice_by` splits each group into slices. It must be non-null and non-decreasing along `order_by`,
    such as a timestamp truncated to the hour. Each slice is scanned independently, and the other slices'
    contribution comes from a second scan over one row per slice. `df` is read twice, and `keys` must
    not be null.
    """
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", to_column(slice_by))
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(spec.aggregate(spec.source).alias(name) for name, spec in totals.items())
    )
    cross_slice_totals = slice_totals.select(
        *slice_keys,
        *(
            spec.aggregate(name).over(spec.frame(keys, ["_slice"])).alias(name)
            for name, spec in totals.items()
        ),
    )
    merged_columns = {
        name: spec.merge(
            F.col(name),
            spec.aggregate(spec.source).over(spec.frame(slice_keys, order_by)),
        )
        for name, spec in totals.items()
    }
    return (
        sliced.join(cross_slice_totals, slice_keys)
        .withColumns(merged_columns)
        .drop("_slice")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: ColumnOrName,
    number_column: str,
    size: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, and add the group size in the column named by `size`, if given.

    See `with_running_aggregates` for the requirements on `keys` and `slice_by`.
    """
    count_specs = {number_column: agg_before(F.sum, "_one")} | (
        {size: agg_after(F.sum, "_one")} if size else {}
    )
    counted = with_running_aggregates(
        df.withColumn("_one", F.lit(1)), keys, order_by, slice_by, **count_specs
    ).drop("_one")
    numbered = counted.withColumn(number_column, F.col(number_column) + 1)
    return (
        numbered.withColumn(size, F.col(size) + F.col(number_column))
        if size
        else numbered
    )
