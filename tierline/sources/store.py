"""Versioned Parquet storage with atomic multi-table commits.

A run writes to a new folder and then commits a small numbered manifest listing each table's folders.
Readers use the latest manifest, so they never see a partial run. If two runs start from the same
version, only one can publish. Published data is never overwritten or deleted.

    LOCATION/data/RUN/TABLE/part-*.parquet
    LOCATION/versions/0000000001.json

A table can be written as independent parts named TABLE/PART; reading TABLE returns their union. It can
also be partitioned, with one folder per partition value, so a later run can replace individual partitions.
"""

import json
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.errors import ConstraintViolationError, MissingStateError, StaleRunError
from tierline.functions.columns import rows_checksum
from tierline.sources.files import Folder
from tierline.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# Maximum number of upsert folders per table before they are compacted into one.
MAX_UPSERT_FOLDERS = 8
# Rows per Parquet page in a sorted table. A page is the smallest unit that a filter on the sort key can read.
SORTED_PAGE_ROWS = 256
# Sorted tables consist largely of hexadecimal IDs, which Spark's default codec cannot compress.
SORTED_COMPRESSION = "zstd"

_PARTITION_COLUMN = "partition"


class Snapshot:
    """The latest published version of the tables at a location, along with its metadata (`notes`)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Folder(spark, f"{self.location}/versions")
        manifest_name = self._versions.last_name("[0-9]*.json")
        manifest = (
            json.loads(self._versions.read_text(manifest_name)) if manifest_name else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return bool(self._parts(name))

    def folders(self) -> dict[str, list[str]]:
        """Return each table's data folders. All other data folders are obsolete once no job reads an older version."""
        return {
            name: list(table_meta["folders"])
            for name, table_meta in self._tables.items()
        }

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.table(name) if name in self else None

    def table(
        self, name: str, where: Column | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Read a table that must exist, excluding the partition folders in `without`.

        `where` is also pushed down to the upsert folders, so it must only reference columns that upserts never change.
        """
        if name not in self:
            raise MissingStateError(
                f"no table {name} has been published at {self.location}"
            )

        def read_part(part: str) -> DataFrame:
            base, updates = self._layers(part)
            return self._merged(
                part,
                [[folder for folder in base if folder not in without], *zip(updates)],
                where,
            )

        return reduce(DataFrame.unionByName, map(read_part, self._parts(name)))

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition folder to its partition value, omitting partitions with rows superseded by an upsert."""
        base, updates = self._layers(name)
        partitions = {
            folder: value
            for folder in base
            if (value := _parse_partition_value(folder))
        }
        if partitions and updates:
            updated_df = self.rows_in(name, partitions).join(
                self._read(name, updates), self._tables[name]["key"], "left_semi"
            )
            for (folder,) in updated_df.select("folder").distinct().collect():
                del partitions[folder]
        return partitions

    def rows_in(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table, adding a `folder` column with each row's source folder."""
        folder = F.regexp_extract("_metadata.file_path", r".*/(data/\d{10}-.*)/", 1)
        return self._read(name, partitions).withColumn("folder", folder)

    def _parts(self, name: str) -> list[str]:
        return [
            part
            for part in list(self._tables)
            if name in (part, part.partition("/")[0])
        ]

    def _layers(self, name: str) -> tuple[list[str], list[str]]:
        """Split a table's folders into base folders and upsert folders."""
        table_meta = self._tables.get(name, {"folders": [], "key": []})
        first_update = (
            table_meta.get("first_update", 1)
            if table_meta["key"]
            else len(table_meta["folders"])
        )
        return (
            table_meta["folders"][:first_update],
            table_meta["folders"][first_update:],
        )

    def _merged(
        self, name: str, layers: Sequence[Sequence[str]], where: Column | None = None
    ) -> DataFrame:
        layer_dfs = [
            self._read(name, folders).filter(F.lit(True) if where is None else where)
            for folders in layers
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        layer_dfs = [
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(layer_dfs)
        ]
        all_df = reduce(DataFrame.unionByName, layer_dfs).alias("row")
        updates_df = reduce(DataFrame.unionByName, layer_dfs[1:]).alias("update")
        key_conditions = [
            F.col(f"row.{column}") == F.col(f"update.{column}")
            for column in self._tables[name]["key"]
        ]
        return all_df.join(
            updates_df,
            [*key_conditions, F.col("update._age") < F.col("row._age")],
            "left_anti",
        ).drop("_age")

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )
        return df if df.columns == schema.names else df.select(*schema.names)


class StagedSnapshot(Snapshot):
    """The uncommitted next version of a location. Its writes are visible only to itself until it is published.

    Each write returns the written rows, read back from their files. Once `sorted_by` is set for a table,
    later writes use the same sort order, so a filter on the leading sort column skips most of each file.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`. For unsorted tables, `compression` defaults to the session's codec."""
        return self._write(
            name, df, [], sorted_by, partition_by, compression=compression
        )

    def append(
        self, name: str, df: DataFrame, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows without rewriting existing files. The rows must not already be in the table."""
        base, updates = self._layers(name)
        return self._write(name, df, base, sorted_by, later=updates)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert rows by `key` without rewriting the base files (merge-on-read)."""
        base, updates = self._layers(name)
        if 1 + len(updates) >= MAX_UPSERT_FOLDERS:
            self._write(name, self._merged(name, list(zip(updates))), base)
            updates = self._tables[name]["folders"][-1:]
        written_df = self._write(name, df, [*base, *updates], sorted_by)
        self._tables[name] |= {"key": list(key), "first_update": max(len(base), 1)}
        return written_df

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        label: Column,
        kept: Collection[str],
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `df` partitioned by `label`, retaining the `kept` partition folders as they are.

        Partition values must have low cardinality and contain only letters, digits and hyphens.
        """
        return self._write(
            name,
            df.withColumn(_PARTITION_COLUMN, label),
            list(kept),
            sorted_by,
            [_PARTITION_COLUMN],
        )

    def synchronize(self, name: str, df: DataFrame, label: Column) -> None:
        """Overwrite the table with `df`, writing only the partitions whose checksum changed since the last sync."""
        checksums = dict(df.groupBy(label).agg(rows_checksum(df.columns)).collect())
        old_checksums = self._tables.get(name, {}).get("digests", {})
        unchanged = {
            value
            for value in self.partitions(name).values()
            if checksums.get(value, []) == old_checksums.get(value)
        }
        unchanged_folders = [
            folder
            for folder, value in self.partitions(name).items()
            if value in unchanged
        ]
        self.replace_partitions(
            name,
            df.filter(label.isin(sorted(checksums.keys() - unchanged))),
            label,
            unchanged_folders,
        )
        self._tables[name]["digests"] = checksums

    def publish(self) -> None:
        """Atomically commit all staged writes and metadata."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        if not self._versions.create_text(
            f"{self.version + 1:010d}.json", json.dumps(manifest)
        ):
            raise StaleRunError(
                f"another run has published at {self.location} since this one began"
            )
        logger.info(
            "published version %d at %s with the notes %s",
            manifest["version"],
            self.location,
            self.notes,
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        kept: Sequence[str],
        sorted_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        later: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a new folder and add it to the manifest between the `kept` folders and the `later` upsert folders."""
        table_meta = self._tables.get(name, {})
        data_df = (
            df.drop(_PARTITION_COLUMN) if _PARTITION_COLUMN in partition_by else df
        )
        if any(
            ("/" in part) != ("/" in name)
            for part in self._parts(name.partition("/")[0])
        ):
            raise ConstraintViolationError(
                f"{name} cannot be stored both whole and in parts"
            )
        if kept and dict(data_df.dtypes) != (
            existing_dtypes := dict(self._read(name, kept[-1:]).dtypes)
        ):
            raise ConstraintViolationError(
                f"{name} has the columns {existing_dtypes}, not {dict(data_df.dtypes)}"
            )

        folder = f"data/{self.version + 1:010d}-{uuid4().hex}/{name}"
        writer = df.write
        if sorted_by := list(sorted_by or table_meta.get("sorted_by", ())):
            sorted_df = df.sortWithinPartitions(*partition_by, *sorted_by)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", SORTED_PAGE_ROWS
            )
            compression = compression or SORTED_COMPRESSION
        writer.partitionBy(*partition_by).parquet(
            f"{self.location}/{folder}", compression=compression
        )
        subfolders = (
            Folder(self.spark, f"{self.location}/{folder}").names(
                f"{_PARTITION_COLUMN}=*"
            )
            if partition_by
            else ()
        )
        new_folders = [f"{folder}/{subfolder}" for subfolder in subfolders] or [folder]
        self._tables[name] = {
            "schema": data_df.schema.jsonValue(),
            "folders": [*kept, *new_folders, *later],
            "key": table_meta["key"] if later else [],
            "first_update": len(kept) + len(new_folders),
            "sorted_by": sorted_by,
        }
        return self._read(name, new_folders)


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[StagedSnapshot]:
    """Stage the next version of a location and publish it if the block exits without an error.

    Intermediate tables created in the block are deleted on exit.
    """
    staged = StagedSnapshot(spark, location)
    with scratch_scope(spark):
        yield staged
    staged.publish()


def compact(spark: SparkSession, location: str) -> Snapshot:
    """Compact each table into a single folder, skipping tables that already have one folder per partition value."""
    with publishing(spark, location) as staged:
        for name, folders in staged.folders().items():
            if len(folders) > max(
                len({_parse_partition_value(folder) for folder in folders} - {""}), 1
            ):
                staged.replace(name, staged.table(name))
    return staged
