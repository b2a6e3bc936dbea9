"""Copy the sources into a catalog database, bucketed so that orders and payments join without a shuffle."""

from functools import partial

from pyspark.sql import functions as F

from tierline.session import run_in_parallel
from tierline.sources.schemas import SCHEMAS
from tierline.sources.scratch import materialize, scratch_scope
from tierline.sources.tables import BUCKETED, BUSY, ORDER_TABLES, Sources

# An order is a hot key if its payments would fill more than this fraction of an average bucket.
_MAX_BUCKET_SHARE = 0.25


def store_in_catalog(sources: Sources, database: str, buckets: int) -> Sources:
    """Write all sources except legacy trackings to a new database and return `Sources` backed by it.

    Orders and payments are bucketed and sorted by `order_id`. A single task reads each bucket, so
    hot-key orders and their payments go to separate tables, which are shuffled and split as usual.
    A view with the original table name unions the bucketed and hot-key rows.
    """
    spark, payments = sources.spark, sources.payments
    spark.sql("CREATE DATABASE IDENTIFIER(:name)", {"name": database})

    def write_table(name: str) -> None:
        df = sources.table(name)
        table = f"{database}.{name}"
        if name not in ORDER_TABLES:
            df.write.format("parquet").saveAsTable(table)
            return
        regular_df, hot_df = (
            df.join(hot_keys, "order_id", how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )
        writer = (
            regular_df.repartition(buckets, "order_id")
            .write.bucketBy(buckets, "order_id")
            .sortBy("order_id")
        )
        writer.format("parquet").saveAsTable(table + BUCKETED)
        hot_df.write.format("parquet").saveAsTable(table + BUSY)
        spark.sql(
            f"CREATE VIEW {table} AS TABLE {table}{BUCKETED} UNION ALL TABLE {table}{BUSY}"
        )

    with scratch_scope(spark):
        # The threshold allows fewer than 4 * buckets hot keys, which bounds the broadcast size.
        is_hot_key = F.col("count") > payments.count() / buckets * _MAX_BUCKET_SHARE
        hot_keys = F.broadcast(
            materialize(
                payments.groupBy("order_id")
                .count()
                .filter(is_hot_key)
                .select("order_id")
            )
        )
        run_in_parallel(
            spark,
            [
                partial(write_table, name)
                for name in SCHEMAS
                if name != "stored_trackings"
            ],
        )
    return Sources.from_catalog(spark, database)
