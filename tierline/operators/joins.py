"""Skew-resistant joins and related DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tierline import sizing
from tierline.sources.scratch import materialize

# Salt buckets (lanes) are assigned to tasks by hash, so each task needs many of them to balance the load.
_LANES_PER_TASK, _SAMPLED_PER_LANE = 64, 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on identically named keys in a way that lets Spark split a hot or null key across many tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Joining rows to their own aggregates,
    or grouping by the key afterwards, silently breaks those conditions. XORing the first join key with a
    bit mask matches the same rows but forces dedicated shuffles for the join. Spark still broadcasts a
    side that is small enough.

    For non-inner joins only `left` can be split, so `right` should have few rows per key.
    `where` is an additional join condition.
    """
    right_aliases = {
        key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    first_key = next(iter(right_aliases))
    mask = crc32(" ".join([how, *left.columns, *right.columns]).encode())
    predicates = [f"`{key}` = `{alias}`" for key, alias in right_aliases.items()]
    key_types = [df.schema[first_key].dataType for df in (left, right)]
    if all(isinstance(dtype, IntegralType) for dtype in key_types):
        predicates[0] = (
            f"(`{first_key}` ^ {mask}) = (`{right_aliases[first_key]}` ^ {mask})"
        )
    elif key_types[0].simpleString() == key_types[1].simpleString():
        predicates.append(
            f"(xxhash64(`{first_key}`) ^ {mask}) = (xxhash64(`{right_aliases[first_key]}`) ^ {mask})"
        )
    elif all(isinstance(dtype, NumericType) for dtype in key_types):
        # Cast to a common type so that equal numbers produce the same hash.
        predicates.append(
            f"(xxhash64(`{first_key}`::double) ^ {mask}) = (xxhash64(`{right_aliases[first_key]}`::double) ^ {mask})"
        )
    keys_match = F.expr(" AND ".join(predicates))
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], id_column: str
) -> DataFrame:
    """Run an inner `skew_join` that, in large jobs, salts the hot keys of `left` with a hash of `id_column`.

    Spark splits a partition by compressed size, and rows sharing a key compress so well that one split can hold
    several tasks' worth of rows. Salt buckets are sized by row count, and the key's `right` rows are replicated to
    each bucket. Hot keys are detected from a deterministic sample of `left`, which affects balance but never results.
    """
    if not sizing.is_large_job():
        return skew_join(left, right, on)
    join_keys = list(on)
    sample_modulus = max(
        1, sizing.ROWS_PER_TASK // (_LANES_PER_TASK * _SAMPLED_PER_LANE)
    )
    sample = left.filter(F.pmod(F.xxhash64(id_column), sample_modulus) == 0).dropna(
        subset=join_keys
    )
    salt_counts = sample.groupBy(join_keys).agg(
        F.floor(F.count_distinct(id_column) / _SAMPLED_PER_LANE).alias("_lanes")
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter("_lanes > 1")))
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_left = left.join(hot_keys, join_keys, "left").select(
        *left.columns, F.pmod(F.hash(id_column), num_salts).alias("_lane")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lane")
    replicated_right = right.join(hot_keys, join_keys, "left").select(
        *right.columns, all_salts
    )
    return skew_join(salted_left, replicated_right, [*join_keys, "_lane"]).drop("_lane")


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None, key: str) -> DataFrame:
    """Keep the rows whose `key` appears in `keys_df`, or all rows if `keys_df` is None."""
    return (
        df
        if keys_df is None
        else skew_join(df, keys_df.select(key).distinct(), key, "left_semi")
    )


def absent_from(
    df: DataFrame, stored: DataFrame | None, key: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose unique `key` is not in `stored`, or all rows if that table does not exist yet."""
    return df if stored is None else df.join(stored, key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame from literal structs, such as the headings that a report must show even when empty."""
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))


def create_id_df(
    spark: SparkSession, column_name: str, ids: Iterable[int]
) -> DataFrame:
    """Create a small single-column DataFrame from the given IDs."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ids)).cast("array<long>")).alias(column_name)
    )
