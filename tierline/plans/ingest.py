"""Ingest an extract into schema-validated tables, so bonus jobs never see wrong types or nulls in required columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.errors import SourceSchemaError
from tierline.functions.columns import named_struct
from tierline.operators.constraints import find_foreign_key_violations
from tierline.operators.homes import OwnerPartitioning
from tierline.operators.joins import create_literal_df, union_all
from tierline.session import background, run_in_parallel
from tierline.sizing import bounded_tasks
from tierline.sources.circles import HOME, HASH_PARTITIONS, OWNED_TABLES
from tierline.sources.schemas import SCHEMAS, foreign_keys, id_column
from tierline.sources.store import StagedSnapshot, publishing
from tierline.sources.tables import Sources, extract_path

# Campaigns and legacy trackings are handled by separate jobs.
INGESTED_TABLES = tuple(
    name for name in SCHEMAS if name not in ("promotions", "stored_trackings")
)
ORPHANS = "ingest_orphans"
SUMMARY = "ingest_summary"

# Default sizing: target rows per hash partition across all tables, and the minimum and maximum partition count.
_ROWS_PER_HOME = 10_000_000
_FEWEST_HOMES = 32
_MOST_HOMES = 16_384
# Ingested tables are large and most of their data is rarely read, so favor a high compression ratio.
_CODEC = "zstd"


def ingest(
    spark: SparkSession, extract_folder: str, location: str, homes: int | None = None
) -> DataFrame:
    """Overwrite the ingested tables with those of an extract, and return row counts per table.

    Exact duplicate rows are removed. Rows that violate a foreign key are still ingested, and are
    listed in `ORPHANS`. If any table does not match its declared schema, `SourceSchemaError` is
    raised before anything is written.

    Large tables are hash-partitioned by sponsor into `homes` partitions, so a job for a few sponsors or
    users reads only a few partitions; see `Sources.around`.
    """
    extract = Sources.from_folder(spark, extract_folder)
    validation_tasks = [
        partial(_validate_and_count_rows, extract, extract_folder, name)
        for name in INGESTED_TABLES
    ]
    rows_read = run_in_parallel(spark, validation_tasks)
    largest_table = extract.table(INGESTED_TABLES[rows_read.index(max(rows_read))])
    with publishing(spark, location) as draft, bounded_tasks(largest_table), background(
        spark
    ) as submit:
        orphans_future = submit(lambda: draft.replace(ORPHANS, _find_orphans(extract)))
        draft.notes[HASH_PARTITIONS] = homes or min(
            max(sum(rows_read) // _ROWS_PER_HOME, _FEWEST_HOMES), _MOST_HOMES
        )
        layout = OwnerPartitioning(extract, draft.notes[HASH_PARTITIONS])
        for name, index_df in layout.directories().items():
            submit(_write_hash_partitioned, draft, name, index_df)
        rows_written = run_in_parallel(
            spark,
            [
                partial(_ingest_table, extract, layout, draft, name)
                for name in INGESTED_TABLES
            ],
        )
        draft.replace(
            SUMMARY,
            _build_ingest_summary(rows_read, rows_written, orphans_future.result()),
        )
    return draft.table(SUMMARY)


def _validate_and_count_rows(extract: Sources, folder: str, name: str) -> int:
    actual_types = dict(extract.spark.read.parquet(extract_path(folder, name)).dtypes)
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            raise SourceSchemaError(f"{name} has no column {field.name}")
        if actual_types[field.name] != field.dataType.simpleString():
            raise SourceSchemaError(
                f"{name}.{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
            )
    required_columns = [field.name for field in SCHEMAS[name] if not field.nullable]
    row_count, *non_null_counts = (
        extract.table(name).agg(F.count("*"), *map(F.count, required_columns)).first()
    )
    for column, non_null_count in zip(required_columns, non_null_counts, strict=True):
        if non_null_count < row_count:
            raise SourceSchemaError(
                f"{name}.{column} is required but null in {row_count - non_null_count} row(s)"
            )
    return row_count


def _ingest_table(
    extract: Sources, layout: OwnerPartitioning, draft: StagedSnapshot, name: str
) -> int:
    if name in OWNED_TABLES:
        return _write_hash_partitioned(draft, name, layout.placed(name)).count()
    return draft.replace(name, extract.table(name).distinct()).count()


def _write_hash_partitioned(
    draft: StagedSnapshot, name: str, rows: DataFrame
) -> DataFrame:
    """Write a table partitioned by `HOME`.

    Rebalancing keeps the file count per partition low, while still letting several tasks write a skewed partition.
    """
    return draft.replace(
        name, rows.hint("rebalance", HOME), partition_by=[HOME], compression=_CODEC
    )


def _find_orphans(extract: Sources) -> DataFrame:
    def find_table_orphans(name: str) -> DataFrame:
        violations = find_foreign_key_violations(
            extract.table(name), id_column(name), foreign_keys(name), extract.table
        )
        return violations.withColumnRenamed(id_column(name), "row_id").select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        find_table_orphans(name) for name in INGESTED_TABLES if foreign_keys(name)
    ).distinct()


def _build_ingest_summary(
    rows_read: Sequence[int], rows_written: Sequence[int], orphans: DataFrame
) -> DataFrame:
    table_counts = (
        named_struct(
            table_name=F.lit(name),
            rows_read=F.lit(num_read).cast("long"),
            rows_written=F.lit(num_written).cast("long"),
        )
        for name, num_read, num_written in zip(
            INGESTED_TABLES, rows_read, rows_written, strict=True
        )
    )
    orphan_counts = orphans.groupBy("table_name").agg(
        F.count_distinct("row_id").alias("orphan_rows")
    )
    return (
        create_literal_df(orphans.sparkSession, table_counts)
        .join(orphan_counts, "table_name", "left")
        .fillna({"orphan_rows": 0})
    )
