"""Access to the source tables that jobs read."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_lit
from tierline.sources.circles import HASH_PARTITIONS, OWNED_TABLES, make_network_reader
from tierline.sources.schemas import SCHEMAS
from tierline.sources.store import Snapshot

# Tables that a catalog may split into a bucketed table and a hot-key table, and the name suffixes of the two.
ORDER_TABLES = ("member_orders", "recurring_payments")
BUCKETED, BUSY = "_bucketed", "_busy"


def extract_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within an extract."""
    return f"{folder}/{table}.parquet"


def _table_property(name: str) -> property:
    return property(lambda sources: sources.table(name), doc=f"The {name} table.")


class Sources:
    """A set of source tables, each loaded lazily on first access."""

    users = _table_property("user_profiles")
    promoters = _table_property("promoters")
    accounts = _table_property("customer_accounts")
    orders = _table_property("member_orders")
    payments = _table_property("recurring_payments")
    product_changes = _table_property("product_changes")
    transactions = _table_property("card_transactions")
    ledger = _table_property("commission_ledger")
    stored_trackings = _table_property("stored_trackings")
    products = _table_property("products")
    ledger_types = _table_property("ledger_types")
    promotions = _table_property("promotions")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> Sources:
        """Read a Parquet extract with the declared schemas."""
        return Sources(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                extract_path(folder, name)
            ),
        )

    @staticmethod
    def from_catalog(spark: SparkSession, database: str) -> Sources:
        """Read the tables or views of a database in the session's catalog, cast to the declared schemas."""
        return _CatalogSources(spark, database)

    @staticmethod
    def from_store(spark: SparkSession, location: str) -> Sources:
        """Read the tables published by the ingest and campaign jobs."""
        return _LandedSources(Snapshot(spark, location))

    def around(self, ids_df: DataFrame) -> Sources:
        """Return sources with all rows needed to compute the bonus for a column of `sponsor_id` or `user_id` values.

        Landed sources prune most other rows; see `tierline.sources.circles`. Other sources are returned unchanged.
        """
        return self

    def per_order(self, job: Callable[[Sources], DataFrame]) -> DataFrame:
        """Run a job that processes each order and its payments independently of other orders.

        The job runs on each of the `order_pieces` and the results are unioned, which avoids shuffling bucketed data.
        """
        return reduce(DataFrame.unionByName, map(job, self.order_pieces()))

    def order_pieces(self) -> list[Sources]:
        """Split the sources into disjoint sets of orders, each with the corresponding payments."""
        return [self]

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return sources with the named tables overridden. Layout optimizations survive only lookup table overrides."""
        if unknown_tables := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"not source tables: {', '.join(sorted(unknown_tables))}")
        overridden = _TransformedSources(
            self,
            lambda base, name: tables[name] if name in tables else base.table(name),
        )
        return (
            Sources(self.spark, overridden.table)
            if tables.keys() & OWNED_TABLES.keys()
            else overridden
        )

    def as_of(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view of the sources, for backfilling missed runs.

        Orders and payments that arrived after `cutoff` are filtered out. Later cancellations, payment
        reversals and sponsor changes are rolled back. The sources keep no history of other changes.
        """
        return _TransformedSources(
            self,
            lambda base, name: _table_as_of(
                name, base.table(name), timestamp_ntz_lit(cutoff)
            ),
        )


class _TransformedSources(Sources):
    """Wraps other sources with a transformation that preserves their partitioning and bucketing."""

    def __init__(self, base: Sources, transform: Callable[[Sources, str], DataFrame]):
        super().__init__(base.spark, lambda name: transform(base, name))
        self._base, self._change = base, transform

    def around(self, ids_df: DataFrame) -> Sources:
        pruned = self._base.around(ids_df)
        return (
            self if pruned is self._base else _TransformedSources(pruned, self._change)
        )

    def order_pieces(self) -> list[Sources]:
        return [
            _TransformedSources(split, self._change)
            for split in self._base.order_pieces()
        ]


class _LandedSources(Sources):
    def __init__(self, landed: Snapshot):
        super().__init__(
            landed.spark, lambda name: landed.table(name).select(*SCHEMAS[name].names)
        )
        self._landed = landed

    def around(self, ids_df: DataFrame) -> Sources:
        if HASH_PARTITIONS not in self._landed.notes:
            return self
        read_table = make_network_reader(self._landed, ids_df)
        return Sources(
            self.spark, lambda name: read_table(name).select(*SCHEMAS[name].names)
        )


class _CatalogSources(Sources):
    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, self._typed)
        self._database = database

    def order_pieces(self) -> list[Sources]:
        if not all(
            self.spark.catalog.tableExists(f"{self._database}.{name}{BUCKETED}")
            for name in ORDER_TABLES
        ):
            return [self]
        return [
            self.replacing(**{name: self._typed(name, suffix) for name in ORDER_TABLES})
            for suffix in (BUCKETED, BUSY)
        ]

    def _typed(self, name: str, suffix: str = "") -> DataFrame:
        columns = (F.col(field.name).cast(field.dataType) for field in SCHEMAS[name])
        return self.spark.table(f"{self._database}.{name}{suffix}").select(*columns)


def _table_as_of(name: str, df: DataFrame, cutoff: Column) -> DataFrame:
    def roll_back(column: str, changed_at: str, previous_value: object) -> DataFrame:
        return df.withColumn(
            column,
            F.when(F.col(changed_at) > cutoff, previous_value).otherwise(F.col(column)),
        )

    if name == "promoters":
        return roll_back("sponsor_id", "moved_ts", F.col("previous_sponsor_id"))
    if name == "member_orders":
        return roll_back("status", "status_ts", "Active").filter(
            F.col("created_ts") <= cutoff
        )
    if name == "recurring_payments":
        return roll_back("reverted", "reverted_ts", False).filter(
            F.col("received_ts") <= cutoff
        )
    return df
