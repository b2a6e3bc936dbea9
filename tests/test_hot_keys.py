"""Skew-resistant operators return the same results as the standard windows and joins they replace."""

import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.extracts import CAMPAIGN, START
from tests.support import crash, get_physical_plan, rows
from tests.work import measured
from tierline.operators.bloom import BloomFilter
from tierline.operators.differences import DIGEST_BUCKETS, diff_by_key
from tierline.operators.joins import skew_join
from tierline.operators.ordered import (
    agg_after,
    agg_before,
    number_rows,
    with_running_aggregates,
)
from tierline.operators.renewals import get_first_two_payments, good_payments
from tierline.operators.timelines import UnboundedAggregate, Timelines
from tierline.plans.standings import Standings
from tierline.session import configured
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some values are null."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    value = F.nullif(F.pmod(F.hash("id"), F.lit(1000)) % 7, F.lit(0))
    return spark.range(30_000, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize(("key_type", "how"), [("long", "left"), ("string", "inner")])
def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, lopsided, key_type, how
):
    facts_df = lopsided.withColumn("key", F.col("key").cast(key_type))
    totals_df = facts_df.groupBy("key").agg(F.sum("value").alias("total"))
    with configured(spark, LARGE_CLUSTER_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max(F.col("total") - F.col("id")))
            for joined_df in (
                facts_df.join(totals_df, "key", how),
                skew_join(facts_df, totals_df, "key", how),
            )
        )
        assert rows(skew_join_df) == rows(plain_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)
    assert "skew=true" in get_physical_plan(skew_join_df)


def test_bucketed_running_aggregates_match_single_window(lopsided):
    sample_df = lopsided.filter(F.col("id") < 3000)
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    running_sum = F.coalesce(F.sum("value").over(preceding), F.lit(0))
    expected = sample_df.select(
        "id",
        running_sum,
        F.max("value").over(preceding),
        F.min("value").over(following),
    )
    aggs = {
        "sum": agg_before(F.sum, "value"),
        "max": agg_before(F.max, "value"),
        "min": agg_after(F.min, "value"),
    }
    actual = with_running_aggregates(
        sample_df, ["key"], ["id"], F.floor(F.col("id") / 7), **aggs
    )
    assert rows(actual, "id", *aggs) == rows(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_bucketed_numbering_matches_row_number(lopsided, keys):
    window = Window.partitionBy(*keys)
    expected = lopsided.select(
        "id", F.row_number().over(window.orderBy("id")), F.count("*").over(window)
    )
    actual = number_rows(
        lopsided, keys, ["id"], F.floor(F.col("id") / 100), "number", size="size"
    )
    assert rows(actual, "id", "number", "size") == rows(expected)


@pytest.mark.parametrize("longest", [64, 65, 1280])
def test_as_of_lookups_match_brute_force_search(spark, longest):
    rng = Random(longest)

    def random_timestamp():
        return START + timedelta(minutes=30 * rng.randrange(200))

    events = [
        (key, random_timestamp(), rng.choice([None, rng.randrange(10**6)]))
        for key, count in {1: longest, 2: 3, 3: 1}.items()
        for _ in range(count)
    ]
    probes = [
        (number, rng.choice([1, 1, 2, 3, 4, None]), random_timestamp())
        for number in range(300)
    ]

    def search(key, as_of, agg_fn, is_after):
        matches = [
            value
            for k, ts, value in events
            if k == key and (ts > as_of) == is_after and value is not None
        ]
        return agg_fn(matches, default=None)

    timelines = Timelines(
        materialize(
            spark.createDataFrame(events, "key long, ts timestamp_ntz, value long")
        ),
        "key",
        ["ts"],
        best=agg_before(F.max, "value"),
        coming=agg_after(F.min, "value"),
        least=UnboundedAggregate(F.min, "value"),
    )
    result_df = timelines.look_up(
        spark.createDataFrame(probes, "number long, key long, ts timestamp_ntz")
    )
    expected = [
        (
            number,
            key,
            ts,
            search(key, ts, max, False),
            search(key, ts, min, True),
            search(key, datetime.min, min, True),
        )
        for number, key, ts in probes
    ]
    assert rows(result_df) == dict.fromkeys(expected, 1)
    assert "collect_list" not in get_physical_plan(result_df)


def test_as_of_lookups_are_lazy_and_use_same_plan_for_any_timeline_length(
    spark, monkeypatch
):
    def get_plan_nodes(num_keys):
        ts_col = F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts")
        events = materialize(
            spark.range(3000).select(
                (F.col("id") % num_keys).alias("key"), ts_col, "id"
            )
        )
        with monkeypatch.context() as patch:
            for action in ("isEmpty", "count", "collect", "write"):
                patch.setattr(type(events), action, property(crash))
            result_df = Timelines(
                events, "key", ["ts"], best=agg_before(F.max, "id")
            ).look_up(events.drop("id"))
        return re.findall(r"[+:]- (\w+)", get_physical_plan(result_df))

    assert get_plan_nodes(num_keys=1) == get_plan_nodes(num_keys=3000)


def test_skew_join_matches_equal_amounts_of_different_decimal_types(spark):
    wide, narrow = (
        spark.sql(f"SELECT 19.97::{dtype} AS amount")
        for dtype in ("decimal(19,4)", "decimal(10,2)")
    )
    assert (
        skew_join(wide, narrow, "amount").count()
        == skew_join(narrow, wide, "amount").count()
        == 1
    )


def test_window_group_limit_applies_per_sponsor_and_order_before_shuffle(
    spark, sample_extracts
):
    sources = Sources.from_folder(spark, sample_extracts / "sf0.001")
    assert "12, Partial" in get_physical_plan(Standings(sources, CAMPAIGN).tiers)
    assert "2, Partial" in get_physical_plan(
        get_first_two_payments(good_payments(sources.payments))
    )


def test_scans_push_down_filters_and_prune_columns(spark, sample_extracts):
    sources = Sources.from_folder(spark, sample_extracts / "sf0.001").as_of(START)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(Standings(sources, CAMPAIGN).candidates)
    assert "LessThanOrEqual(created_ts" in plan and "IsNotNull(tier1_end)" in plan
    assert "schedules" not in plan and "email" not in plan


@pytest.mark.parametrize(
    ("max_words", "most_strangers"),
    [(2**21, 50), (64, 100_000)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_strangers
):
    ids = spark.range(100_000)
    bloom = BloomFilter(ids.filter("id % 20 = 0"), max_words)
    match_counts = rows(
        ids.filter(bloom.might_contain("id")).select(F.col("id") % 20 == 0)
    )
    assert match_counts[(True,)] == 5000 and match_counts[(False,)] < most_strangers
    assert ids.filter(BloomFilter(ids.filter("id < 0")).might_contain("id")).isEmpty()


def test_diff_by_key_compares_only_rows_with_mismatched_digests(spark):
    expected = spark.range(200_000, numPartitions=2).selectExpr(
        "id", "nullif(id % 5, 0) AS a", "id % 7 AS b"
    )

    def run_diff(stored_df):
        with measured(spark) as metrics:
            diffs = rows(
                diff_by_key(expected, stored_df, "ROW", ["id"], ["a", "b"]),
                "id",
                "differing_columns",
            )
        return set(diffs), metrics.shuffled_by("(id#"), metrics.shuffled_by("(bucket#")

    assert run_diff(expected) == (set(), 0, 4 * DIGEST_BUCKETS)
    swapped_df = expected.withColumns(
        {"a": F.expr("if(id = 10, b, a)"), "b": F.expr("if(id = 10, a, b)")}
    )
    diffs, rows_shuffled, _ = run_diff(
        swapped_df.withColumn("id", F.expr("if(id = 77, -1, id)"))
    )
    assert diffs == {(10, "a,b"), (77, None), (-1, None)} and rows_shuffled < 500
