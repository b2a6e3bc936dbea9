"""Tests for jump consistent hashing, slot assignment and shard file output."""

import re
from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_sentence,
    table,
)
from tests.support import get_physical_plan, recorded_plans, rows
from tierline.llm import queries
from tierline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tierline.llm.tables import SCHEMAS
from tierline.session import configured


def reference_jump_hash(key, shards):
    shard, next_shard = -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(row.shard for row in assignments)
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(1)
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        -(2**32),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    result_df = table(spark, "key long", zip(keys)).select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    )
    assert rows(result_df) == Counter(
        (key, *(reference_jump_hash(key % 2**64, count) for count in shard_counts))
        for key in keys
    )


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    docs_df = spark.range(50_000).toDF("doc_id")
    moved_counts = rows(find_rows_to_reshard(docs_df, 40, 50), "new_shard")
    assert sorted(moved_counts) == [(shard,) for shard in range(40, 50)]
    assert all(900 < count < 1100 for count in moved_counts.values())
    assert "Exchange" not in get_physical_plan(find_rows_to_reshard(docs_df, 40, 50))


def test_slots_are_contiguous_and_independent_of_input_partitioning(spark):
    docs_df = spark.range(5000).toDF("doc_id")
    assignments = assign_shards(docs_df, 7).collect()
    assert_contiguous_slots(assignments)
    assert Counter(assignments) == Counter(
        assign_shards(docs_df.repartition(5).orderBy(F.desc("doc_id")), 7).collect()
    )


def test_slot_assignment_spreads_skewed_key_across_tasks(spark):
    docs_df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), "id"
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"},
    ):
        rows_per_task = rows(
            assign_shards(docs_df, 4, tie_break=["id"]).select(
                F.spark_partition_id(), F.col("slot") >= 0
            )
        )
    assert len(rows_per_task) == 12 and max(rows_per_task.values()) < 1.3 * 30_000 / 12


def test_assign_shards_handles_edge_cases(spark):
    records = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "twice"),
        (3, "twice"),
        (4, random_sentence(1, 50_000)),
    ]
    docs_df = make_documents_df(spark, records).withColumns(
        {"shard": F.lit("shard"), "slot": F.lit("slot")}
    )
    assignments = assign_shards(docs_df, 3, tie_break=["text"]).collect()
    assert Counter(tuple(assignment.row) for assignment in assignments) == Counter(
        (*row, *CONFLICTING_COLUMNS, "shard", "slot") for row in records
    )
    assert (
        len({(assignment.row.doc_id, assignment.shard) for assignment in assignments})
        == 5
    )
    assert_contiguous_slots(assignments)
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    records = [(doc_id, random_sentence(doc_id, 3)) for doc_id in range(200)]
    write_shards(
        assign_shards(make_documents_df(spark, records), 3),
        str(tmp_path / "shards"),
        rows_per_file=25,
    )
    files = sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    for shard in range(3):
        slots = [
            pq.ParquetFile(file).read()["slot"].to_pylist()
            for file in files
            if f"shard={shard}" in str(file)
        ]
        assert (
            sum(slots, []) == list(range(sum(map(len, slots))))
            and max(map(len, slots)) == 25
        )
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), "row.doc_id", "row.text"
    ) == Counter(records)


def test_manifest_describes_each_document_without_python_udfs(spark, tmp_path):
    records = [
        (doc_id, [None, "", "größer", random_sentence(doc_id, 9)][doc_id % 4])
        for doc_id in range(-5, 400)
    ]
    table(spark, SCHEMAS["documents"], records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with recorded_plans() as plans:
        manifest_df = queries.document_shards(spark, str(tmp_path))

    def build_expected_entry(doc_id, text):
        payload = (text or "").encode()
        key_hash = xxh64_intdigest(str(doc_id).encode(), 42)
        return (
            doc_id,
            len(payload) + 16,
            crc32(payload),
            "key",
            reference_jump_hash(key_hash, 40),
            reference_jump_hash(key_hash, 41),
        )

    assert rows(manifest_df.drop("slot")) == Counter(
        build_expected_entry(*row) for row in records
    )
    assert_contiguous_slots(manifest_df.collect())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(manifest_df)]),
    )
