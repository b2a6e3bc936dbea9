"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only DataFrame functions.

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to
maintain. Growing from n to m shards moves a fraction 1 - n/m of the keys, and only into the new shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column, named_struct
from tierline.operators.ordered import number_rows

# The multiplier of the algorithm's linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. The probability that any of the 2^64 keys exceeds this limit is below 10^-30.
_MAX_JUMPS = 128
# Each shard's slots are numbered in 2^10 independent slices.
_SLICE_BITS = 10


def jump_hash(seed: Column, shards: int) -> Column:
    """Map a 64-bit seed to a shard, matching the published algorithm bit for bit."""
    if not 0 < shards < 2**31:
        raise ValueError("the number of shards must be positive and below 2^31")

    def jump(state: Column, _: Column) -> Column:
        factor = 2.0**31 / (F.shiftrightunsigned(state["random"], 33) + 1)
        target = ((state["target"] + 1) * factor).cast("long")
        next_state = named_struct(
            shard=state["target"],
            target=target,
            random=_next_lcg_state(state["random"]),
        )
        return F.when(state["target"] < shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        max_jumps_error = F.raise_error("a key needs more jumps than are allowed for")
        return F.when(state["target"] < shards, max_jumps_error).otherwise(
            state["shard"].cast("int")
        )

    zero = F.lit(0).cast("long")
    initial_state = named_struct(shard=zero, target=zero, random=_next_lcg_state(seed))
    return F.aggregate(
        F.array_repeat(zero, min(shards, _MAX_JUMPS)),
        initial_state,
        jump,
        extract_shard,
    )


def shard_for_key(key: ColumnOrName, shards: int) -> Column:
    """Return a key's shard. The seed is the XXH64 of the key cast to string, so 7 and "7" share a shard."""
    return jump_hash(F.xxhash64(to_column(key).cast("string")), shards)


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a `shard` and `slot`, nesting the input columns in a `row` struct to avoid name collisions.

    Slots number a shard's rows consecutively from 0, ordered by a hash of the `key` and `tie_break`
    columns, which gives a reproducible pseudorandom order. Null keys are treated as one key. Rows with the
    same key go to the same shard, where `tie_break` orders them and spreads them across tasks; rows that
    still tie get adjacent slots. Texts of any length are passed through unchanged. Empty input returns no rows.
    """
    key_cols = [key, *tie_break]
    sharded = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, shards).alias("shard"),
        F.xxhash64(F.lit("slot"), *key_cols).alias("position"),
        F.struct(*key_cols).alias("identity"),
    )
    slice_id = F.shiftright("position", 64 - _SLICE_BITS)
    numbered = number_rows(
        sharded, ["shard"], ["position", "identity"], slice_id, "number"
    )
    return numbered.select("row", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(
    assigned: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory, in `shard=S/part=P` partitions of consecutive slots."""
    partitioned = assigned.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(location)


def find_rows_to_reshard(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return each `row` that moves when the shard count changes, with its `shard` and `new_shard`. Needs no shuffle."""
    old_shard = shard_for_key(key, shards).alias("shard")
    new_shard = shard_for_key(key, new_shards).alias("new_shard")
    return df.select(F.struct("*").alias("row"), old_shard, new_shard).filter(
        "shard != new_shard"
    )


def _next_lcg_state(state: Column) -> Column:
    """Compute (state * multiplier + 1) mod 2^64 in 32-bit halves, because Spark raises on integer overflow."""
    multiplier_high = round(_LCG_MULTIPLIER / 2**32)
    multiplier_low = _LCG_MULTIPLIER - multiplier_high * 2**32
    state_high = F.shiftright(state, 32)
    state_low = state.bitwiseAND(2**32 - 1)
    result_low = state_low * multiplier_low + 1
    result_high = (
        state_high * multiplier_low
        + state_low * multiplier_high
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(2**32 - 1))
