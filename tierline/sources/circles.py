"""Partition-pruned reads of the tables written by `ingest`, for queries about a few sponsors or users.

Every ingested row is owned by a user and stored in that owner's hash partition (the `home` column). Users
recruited by the same sponsor mostly share a partition. A user's *network* is everyone whose rows can affect
their bonus, in one of two roles:

- members: users they referred or recruited, including recruits who have since moved to another sponsor;
- earners: the user, and anyone whose ledger entry reverses one of theirs.

Two small partitioned lookup tables map a sponsor to their user (`sponsor_users`) and a user to the
partitions of their network (`circles`). Dynamic partition pruning then scans only those partitions.
"""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot

OWNER, HOME = "owner_id", "home"
SPONSOR_USERS = "sponsor_users"
CIRCLES = "circles"
# Snapshot metadata key that stores the number of hash partitions.
HASH_PARTITIONS = "homes"

MEMBER, EARNER = "member", "earner"
# Tables partitioned by owner, mapped to the network roles whose rows are needed from each.
OWNED_TABLES = {
    "user_profiles": (MEMBER, EARNER),
    "promoters": (MEMBER, EARNER),
    "customer_accounts": (MEMBER,),
    "member_orders": (MEMBER,),
    "recurring_payments": (MEMBER,),
    "product_changes": (MEMBER,),
    "card_transactions": (MEMBER,),
    "commission_ledger": (EARNER,),
}


def hash_partition_id(num_partitions: int, *key: ColumnOrName) -> Column:
    """Return the hash partition id for the given key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(num_partitions)).cast("int")


def make_network_reader(
    snapshot: Snapshot, ids_df: DataFrame
) -> Callable[[str], DataFrame]:
    """Return a function that reads an ingested table, filtered to the networks of the given sponsors or users.

    `ids_df` must have a `sponsor_id` or `user_id` column. Each filtered table is materialized on request and has
    the same lifetime as an intermediate table created now. Tables not in `OWNED_TABLES` are returned unfiltered.
    """

    def lookup(table_name: str, keys_df: DataFrame, key: str) -> DataFrame:
        partitioned_keys_df = keys_df.select(F.col(key).cast("long")).withColumn(
            HOME, hash_partition_id(snapshot.notes[HASH_PARTITIONS], key)
        )
        return _filter_with_partition_pruning(
            snapshot.table(table_name), partitioned_keys_df, key
        )

    users_df = (
        ids_df
        if "user_id" in ids_df.columns
        else lookup(SPONSOR_USERS, ids_df, "sponsor_id")
    )
    network_df = materialize(
        lookup(CIRCLES, users_df, "user_id").select(
            OWNER, F.col("owner_home").alias(HOME), "role"
        )
    )
    context = copy_context()

    def read_table(table_name: str) -> DataFrame:
        if table_name not in OWNED_TABLES:
            return snapshot.table(table_name)
        owners_df = network_df.filter(F.col("role").isin(*OWNED_TABLES[table_name]))
        return context.copy().run(
            materialize,
            _filter_with_partition_pruning(
                snapshot.table(table_name), owners_df, OWNER
            ),
        )

    return read_table


def _filter_with_partition_pruning(
    df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`, scanning only the matching partitions.

    Only the distinct partition ids are broadcast, so the broadcast size is bounded by the partition count.
    Spark applies dynamic partition pruning only if the other side of the join has a filter.
    """
    partition_ids_df = F.broadcast(
        keys_df.filter(F.col(HOME) >= 0).select(HOME).distinct()
    )
    return df.join(partition_ids_df, HOME, "left_semi").join(
        keys_df.select(key), key, "left_semi"
    )
