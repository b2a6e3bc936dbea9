"""Diff two tables: expected against stored rows, or an older version against a newer one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import rows_checksum, first_match

# Number of hash buckets used for comparison. Also bounds the size of the broadcast list of mismatched buckets.
DIGEST_BUCKETS = 4096


def diff_by_key(
    expected: DataFrame,
    stored: DataFrame,
    entity_name: str,
    key: Sequence[str],
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that is missing from one side or whose values differ in `compare_columns`.

    `finding` gives the type of difference, `differing_columns` lists the mismatched columns, and the
    `expected` and `stored` structs hold both versions. Value comparison is null-safe.

    Each task first aggregates its rows into one checksum per key bucket. Only rows in buckets with
    mismatched checksums are joined, so identical tables shuffle only the checksums.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(DIGEST_BUCKETS))
    mismatched_buckets = F.broadcast(
        _find_mismatched_buckets(expected, stored, [*key, *compare_columns], bucket)
    )

    def prepare_join_side(df: DataFrame, struct_name: str) -> DataFrame:
        rows_to_compare = df.withColumn("bucket", bucket).join(
            mismatched_buckets, "bucket", "left_semi"
        )
        return rows_to_compare.select(
            *key, F.struct(*(compare_columns or key)).alias(struct_name)
        )

    expected_row = F.col("expected")
    stored_row = F.col("stored")
    differing_columns = _differing_columns(expected_row, stored_row, compare_columns)
    mismatch_label = f"{entity_name}_PAYLOAD_MISMATCH"
    finding = first_match(
        [
            (stored_row.isNull(), f"MISSING_{entity_name}"),
            (expected_row.isNull(), f"EXTRA_{entity_name}"),
            (differing_columns != "", mismatch_label),
        ]
    )
    return (
        prepare_join_side(expected, "expected")
        .join(prepare_join_side(stored, "stored"), list(key), "full")
        .select(finding.alias("finding"), "*")
        .filter(F.isnotnull("finding"))
        .withColumn(
            "differing_columns",
            F.when(F.col("finding") == mismatch_label, differing_columns),
        )
    )


def compare_row_counts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on both sides and flag whether the counts match."""
    combined = expected.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    return (
        combined.groupBy(*expected.columns)
        .agg(
            F.count_if(~F.col("is_stored")).alias("expected_rows"),
            F.count_if("is_stored").alias("stored_rows"),
        )
        .withColumn("agrees", F.col("expected_rows") == F.col("stored_rows"))
    )


def diff_table_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per `row_id` (the first column) that changed between two versions of a table.

    `change_type` is INSERT, DELETE or UPDATE. For updates, `changed_columns` lists the changed columns in
    schema order. The `old` and `new` structs hold both versions. Duplicate rows count once, comparison is
    null-safe, and strings must match exactly. Unchanged rows are dropped after a single large shuffle.
    """
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    distinct_rows = combined.groupBy(*old_df.columns).agg(
        F.min("_is_new").alias("_only_new"), F.max("_is_new").alias("_is_new")
    )
    row = F.struct(*old_df.columns)
    is_new = F.col("_is_new")
    versions = distinct_rows.filter("_only_new = _is_new").groupBy(
        F.col(old_df.columns[0]).alias("row_id")
    )
    changes = versions.agg(
        F.max(F.when(~is_new, row)).alias("old"),
        F.max(F.when(is_new, row)).alias("new"),
    )

    old_row, new_row = F.col("old"), F.col("new")
    change_type = first_match(
        [(old_row.isNull(), "INSERT"), (new_row.isNull(), "DELETE")]
    ).otherwise("UPDATE")
    changed_columns = F.when(
        change_type == "UPDATE", _differing_columns(old_row, new_row, old_df.columns)
    )
    return changes.withColumns(
        {"change_type": change_type, "changed_columns": changed_columns}
    )


def _differing_columns(left: Column, right: Column, fields: Sequence[str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(~left[name].eqNullSafe(right[name]), name) for name in fields)
    )


def _find_mismatched_buckets(
    left: DataFrame, right: DataFrame, columns: Sequence[str], bucket: Column
) -> DataFrame:
    def with_bucket_and_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*columns, bucket.alias("bucket"), F.lit(sign).alias("sign"))

    combined = with_bucket_and_sign(left, 1).union(with_bucket_and_sign(right, -1))
    checksum_deltas = combined.groupBy("bucket").agg(
        rows_checksum(columns, F.col("sign")).alias("balance")
    )
    return checksum_deltas.filter(F.size(F.array_remove("balance", 0)) > 0).select(
        "bucket"
    )
