"""Fetch rows that a sponsor's stored trackings still reference but that are outside the sponsor's source subset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.operators.bloom import screened
from tierline.operators.joins import filter_by_keys, union_all
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

# A tracking's foreign keys and the subset tables they are checked against. A participant always has an account.
_TRACKING_COLUMNS_BY_KEY = {
    "order_id": ["order_id"],
    "user_id": ["user_id"],
    "promoter_id": ["candidate_key"],
    "payment_id": PAYMENT_ID_COLUMNS,
}
_SOURCE_TABLE_BY_KEY = {
    "order_id": "member_orders",
    "user_id": "customer_accounts",
    "promoter_id": "promoters",
    "payment_id": "recurring_payments",
}
# The keys that awards and reports use to look up rows in each table.
_LOOKUP_KEYS_BY_TABLE = {
    "member_orders": ["order_id"],
    "user_profiles": ["user_id"],
    "promoters": ["promoter_id"],
    "recurring_payments": ["order_id", "payment_id"],
}


def add_missing_referenced_rows(
    subset: Sources, full_sources: Sources, trackings: DataFrame | None
) -> Sources:
    """Add rows from `full_sources` that are referenced by trackings but missing from `subset`.

    Rows can be missing after a recruit changes sponsor a second time or an account's referrer is edited.
    This is rare, and requires a scan of the affected tables.
    """
    if subset is full_sources or trackings is None:
        return subset
    id_structs = (
        named_struct(kind=F.lit(key), id=column)
        for key, columns in _TRACKING_COLUMNS_BY_KEY.items()
        for column in columns
    )
    referenced_ids = trackings.select(F.inline(F.array(*id_structs))).filter(
        F.col("id") > 0
    )
    existing_ids = (
        subset.table(table_name).select(F.lit(key), key).toDF("kind", "id")
        for key, table_name in _SOURCE_TABLE_BY_KEY.items()
    )
    missing_ids = materialize(
        referenced_ids.distinct().join(
            union_all(existing_ids).distinct(), ["kind", "id"], "left_anti"
        )
    )
    if missing_ids.isEmpty():
        return subset

    def fetch_missing_rows(table_name: str, key: str) -> DataFrame:
        ids = missing_ids.filter(F.col("kind") == key).select(F.col("id").alias(key))
        return filter_by_keys(
            screened(full_sources.table(table_name), ids, key), ids, key
        )

    updated_tables = {
        table_name: materialize(
            union_all(
                [
                    subset.table(table_name),
                    *(fetch_missing_rows(table_name, key) for key in keys),
                ]
            ).distinct()
        )
        for table_name, keys in _LOOKUP_KEYS_BY_TABLE.items()
    }
    return subset.replacing(**updated_tables)
