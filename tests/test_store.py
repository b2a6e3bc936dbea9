"""Tests for atomic snapshot publishing and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import Crash, rows
from tests.work import measured
from tierline.errors import MissingStateError, StaleRunError, TierlineError
from tierline.session import run_in_parallel
from tierline.sources import store
from tierline.sources.scratch import materialize, scratch_scope, get_shared_folder
from tierline.sources.store import StagedSnapshot, Snapshot, compact, publishing


def make_marked_df(spark, start, end, mark):
    return spark.range(start, end, numPartitions=1).withColumn("mark", F.lit(mark))


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_staged_changes_are_invisible_until_published(spark, location):
    with publishing(spark, location) as staged:
        staged.replace("one", make_marked_df(spark, 0, 2, "a"))
        staged.notes["note"] = 1
        assert staged.table("one").count() == 2
        with pytest.raises(MissingStateError):
            Snapshot(spark, location).table("one")
    published = Snapshot(spark, location)
    assert (published.version, published.notes, published.table("one").count()) == (
        1,
        {"note": 1},
        2,
    )


def test_failed_run_is_not_published_and_readers_keep_their_snapshot(spark, location):
    with publishing(spark, location) as staged:
        staged.replace("one", make_marked_df(spark, 0, 1, "first"))
    reader = Snapshot(spark, location)
    with pytest.raises(Crash), publishing(spark, location) as staged:
        staged.replace("one", make_marked_df(spark, 0, 1, "lost"))
        raise Crash
    assert rows(Snapshot(spark, location).table("one")) == {(0, "first"): 1}
    with publishing(spark, location) as staged:
        staged.replace("one", make_marked_df(spark, 0, 1, "second"))
    assert rows(reader.table("one")) == {(0, "first"): 1}


def test_only_one_of_two_concurrent_runs_publishes(spark, location):
    winner = StagedSnapshot(spark, location)
    loser = StagedSnapshot(spark, location)
    winner.notes["by"], loser.notes["by"] = "winner", "loser"
    winner.publish()
    with pytest.raises(StaleRunError):
        loser.publish()
    assert Snapshot(spark, location).notes == {"by": "winner"}


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, location, monkeypatch
):
    monkeypatch.setattr(store, "MAX_UPSERT_FOLDERS", 3)
    expected = {}
    for step, (start, end) in enumerate([(0, 6), (2, 4), (3, 8), (0, 1), (3, 4)]):
        with publishing(spark, location) as staged:
            staged.upsert("one", make_marked_df(spark, start, end, step), key=["id"])
        expected |= dict.fromkeys(range(start, end), step)
        assert rows(Snapshot(spark, location).table("one")) == dict.fromkeys(
            expected.items(), 1
        )
        assert len(staged.folders()["one"]) <= 3
    compacted = compact(spark, location)
    assert len(compacted.folders()["one"]) == 1
    assert rows(compacted.table("one")) == dict.fromkeys(expected.items(), 1)


def test_sort_key_filter_reads_one_page_of_base_table_and_each_update(spark, location):
    staged = StagedSnapshot(spark, location)
    staged.replace("one", make_marked_df(spark, 0, 50_000, "old"), sorted_by=["id"])
    staged.upsert(
        "one",
        make_marked_df(spark, 0, 40_000, "new").orderBy(F.desc("id")).coalesce(1),
        key=["id"],
    )
    staged.append("one", make_marked_df(spark, 50_000, 60_000, "added"))
    with measured(spark) as metrics:
        assert rows(staged.table("one", F.col("id") == 7)) == {(7, "new"): 1}
    assert metrics.read_from() <= 3 * store.SORTED_PAGE_ROWS
    assert rows(staged.table("one"), "mark") == {
        ("new",): 40_000,
        ("old",): 10_000,
        ("added",): 10_000,
    }


def test_unchanged_partitions_are_not_rewritten(spark, location):
    def sync_and_get_partitions(df):
        with publishing(spark, location) as staged:
            staged.synchronize("one", df, F.expr("string(id div 10)"))
        assert rows(Snapshot(spark, location).table("one")) == rows(df)
        return {
            partition: folder for folder, partition in staged.partitions("one").items()
        }

    first = sync_and_get_partitions(make_marked_df(spark, 0, 40, "a"))
    second = sync_and_get_partitions(
        make_marked_df(spark, 10, 45, "a").withColumn(
            "mark", F.when(F.col("id") != 25, F.col("mark"))
        )
    )
    assert sorted(second) == ["1", "2", "3", "4"]
    assert sorted(
        partition for partition in second if second[partition] == first.get(partition)
    ) == ["1", "3"]
    assert compact(spark, location).folders()["one"] == list(second.values())
    assert sync_and_get_partitions(make_marked_df(spark, 0, 0, "a")) == {}


def test_append_rejects_schema_mismatch(spark, location):
    staged = StagedSnapshot(spark, location)
    staged.append("one", make_marked_df(spark, 0, 1, "text"))
    with pytest.raises(TierlineError, match="columns"):
        staged.append("one", make_marked_df(spark, 0, 1, 5))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert get_table_dir(materialize(spark.range(1))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_dir,) = run_in_parallel(
            spark, [lambda: get_table_dir(materialize(spark.range(1)))]
        )
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 1


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TierlineError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
