"""Assign each source row to a landing partition. See `tierline.sources.circles` for the layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import equals_any
from tierline.operators.bloom import drop_duplicate_rows
from tierline.operators.joins import skew_join, union_all
from tierline.rules import TENANT
from tierline.sources.circles import (
    CIRCLES,
    EARNER,
    HOME,
    MEMBER,
    OWNER,
    SPONSOR_USERS,
    hash_partition_id,
)
from tierline.sources.schemas import id_column
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

# Maximum fraction of an average partition that one sponsor's users may fill. Larger groups are salted across several.
_MAX_PARTITION_SHARE = 0.25


class OwnerPartitioning:
    """Assigns an owner and a partition to every source row. Each row is stored only once."""

    def __init__(self, sources: Sources, count: int):
        self._sources, self._count = sources, count
        self._positions = materialize(
            sources.promoters.groupBy("promoter_id").agg(
                F.min("user_id").alias("user_id")
            )
        )
        self._links = materialize(self._member_links())
        self._of_users = materialize(self._user_homes())
        self._of_orders = materialize(self._order_homes())
        promoter_owners = self._positions.withColumnRenamed("user_id", OWNER)
        self._of_positions = skew_join(promoter_owners, self._of_users, OWNER)

    def placed(self, table_name: str) -> DataFrame:
        """Deduplicate a table and add `OWNER` and its partition, `HOME`. Unowned rows are hash-partitioned by ID."""
        df = drop_duplicate_rows(self._sources.table(table_name), id_column(table_name))
        if "user_id" in df.columns:
            assigned = skew_join(
                df.withColumn(OWNER, F.col("user_id")), self._of_users, OWNER, "left"
            )
        elif table_name == "card_transactions":
            assigned = self._by_route(df)
        elif "order_id" in df.columns:
            assigned = skew_join(df, self._of_orders, "order_id", "left")
        else:
            assigned = skew_join(df, self._of_positions, "promoter_id", "left")
        return assigned.select(
            *df.columns,
            OWNER,
            F.coalesce(
                HOME, hash_partition_id(self._count, id_column(table_name))
            ).alias(HOME)
        )

    def directories(self) -> dict[str, DataFrame]:
        """Build the sponsor-to-user and user-to-circle lookup tables, each hash-partitioned by its first column."""
        earners = self._positions.select(
            "user_id", F.col("user_id").alias(OWNER)
        ).unionByName(self._reversers())
        links_by_role = {MEMBER: self._links, EARNER: earners}
        related_users = union_all(
            df.select("user_id", OWNER, F.lit(role).alias("role"))
            for role, df in links_by_role.items()
        )
        lookup_tables = {
            SPONSOR_USERS: self._positions.toDF("sponsor_id", "user_id"),
            CIRCLES: skew_join(
                related_users.distinct(),
                self._of_users.withColumnRenamed(HOME, "owner_home"),
                OWNER,
            ),
        }
        return {
            name: df.withColumn(HOME, hash_partition_id(self._count, df.columns[0]))
            for name, df in lookup_tables.items()
        }

    def _member_links(self) -> DataFrame:
        """Map each `user_id` to their members. `way` is 0 for a recruit, 1 for a former recruit, 2 for a referral."""
        sponsors = F.posexplode(F.array("sponsor_id", "previous_sponsor_id")).alias(
            "way", "promoter_id"
        )
        recruits = self._sources.promoters.select(
            F.col("user_id").alias(OWNER), sponsors
        )
        referrals = self._sources.accounts.filter(
            F.col("user_id") != F.col("sponsor_user_id")
        )
        return (
            skew_join(recruits, self._positions, "promoter_id")
            .select("user_id", OWNER, "way")
            .union(referrals.select("sponsor_user_id", "user_id", F.lit(2)))
        )

    def _reversers(self) -> DataFrame:
        """Map each `user_id` to the other users whose ledger entries reverse one of that user's entries."""
        ledger = self._sources.ledger
        reversals = (
            ledger.filter(F.col("reverses_id") > 0)
            .select("reverses_id", "promoter_id")
            .toDF("entry_id", "by")
        )
        cross_promoter_reversals = skew_join(
            reversals, ledger.select("entry_id", "promoter_id"), "entry_id"
        ).filter("by != promoter_id")
        reversals_with_user = skew_join(
            cross_promoter_reversals, self._positions, "promoter_id"
        )
        return skew_join(
            reversals_with_user, self._positions.toDF("by", OWNER), "by"
        ).select("user_id", OWNER)

    def _user_homes(self) -> DataFrame:
        """Co-locate users by primary sponsor. Users without a sponsor are partitioned by their own ID."""
        tables = (self._sources.users, self._sources.promoters, self._sources.accounts)
        all_users = union_all(df.select("user_id") for df in tables)
        self_links = all_users.withColumns({OWNER: F.col("user_id"), "way": F.lit(3)})
        primary_sponsor = F.min(F.struct("way", "user_id"))["user_id"].alias("head")
        primary_sponsors = materialize(
            self._links.unionByName(self_links).groupBy(OWNER).agg(primary_sponsor)
        )
        users_per_salt = max(
            primary_sponsors.count() / self._count * _MAX_PARTITION_SHARE, 1
        )
        salt_counts = primary_sponsors.groupBy("head").agg(
            F.ceil(F.count("*") / users_per_salt).alias("spread")
        )
        partition_id = hash_partition_id(
            self._count, "head", F.pmod(F.xxhash64(OWNER), "spread")
        )
        return skew_join(primary_sponsors, salt_counts, "head").select(
            OWNER, partition_id.alias(HOME)
        )

    def _order_homes(self) -> DataFrame:
        """Return one row per order of a known account, with its owner, partition and `is_of_member` flag."""
        sources = self._sources
        members = sources.users.filter(equals_any("tenant", TENANT)).select(
            "user_id", F.lit(True).alias("is_of_member")
        )
        accounts = skew_join(
            sources.accounts.select("customer_id", "user_id"),
            members,
            "user_id",
            "left",
        )
        account_partitions = skew_join(
            accounts.withColumnRenamed("user_id", OWNER), self._of_users, OWNER
        )
        orders = skew_join(
            sources.orders.select("order_id", "customer_id"),
            account_partitions,
            "customer_id",
        )
        return orders.drop("customer_id").dropDuplicates(["order_id"])

    def _by_route(self, transactions: DataFrame) -> DataFrame:
        """Assign each transaction to the member whose order it references, falling back to its billing record's owner.

        Only transactions with no matching order are shuffled by billing record. Both uses of `by_order` share one shuffle.
        """
        has_order_id = F.isnotnull("order_id")
        by_order = skew_join(
            transactions.filter(has_order_id),
            self._of_orders.filter("is_of_member"),
            "order_id",
            "left",
        )
        unmatched = (
            by_order.filter(F.isnull(HOME))
            .select(*transactions.columns)
            .union(transactions.filter(~has_order_id))
        )
        by_payer = skew_join(unmatched, self._of_positions, "promoter_id", "left")
        return union_all([by_order.filter(F.isnotnull(HOME)), by_payer])
