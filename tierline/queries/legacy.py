"""Queries for the two legacy rule sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.legacy import advance_windows, compute_window_counts
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.plans.legacy import (
    backfill_first_halves,
    post_first_halves,
    rebuild_static_trackings,
)
from tierline.queries.period import NOW
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources

_ENTRY_COLUMNS = (
    "promoter_id",
    "type_code",
    "window_name",
    "amount",
    "earned_ts",
    "payment_ts",
    "description",
)


def static_window_rebuild(spark: SparkSession, extract: str) -> DataFrame:
    """Rebuild all tracking records under the static-window rule, which uses each sponsor's stored windows."""
    trackings_df = rebuild_static_trackings(
        Sources.from_folder(spark, extract), scratch_location(spark, "static")
    )
    return trackings_df.select(
        *CYCLE_KEY,
        F.col("candidate_key").alias("promoter_id"),
        "order_id",
        "tier",
        *PAYMENT_ID_COLUMNS
    )


def legacy_window_counts(spark: SparkSession, extract: str) -> DataFrame:
    """Return each sponsor's qualifier counts and rate plan per stored window under the oldest legacy rules."""
    sources = Sources.from_folder(spark, extract)
    return compute_window_counts(sources, sources.promoters)


def legacy_first_half_awards(spark: SparkSession, extract: str) -> DataFrame:
    """Return the first-half awards posted to the ledger by one run of the legacy award job."""
    return post_first_halves(
        Sources.from_folder(spark, extract), scratch_location(spark, "books"), NOW
    ).select(*_ENTRY_COLUMNS)


def legacy_window_advance(spark: SparkSession, extract: str) -> DataFrame:
    """Return each promoter's window start times after one legacy award run, and whether the run advanced them."""
    sources = Sources.from_folder(spark, extract)
    posted_df = post_first_halves(sources, scratch_location(spark, "books"), NOW)
    return advance_windows(sources.promoters, posted_df).select(
        "promoter_id", "tier2_start", "tier3_start", "advanced"
    )


def legacy_award_backfill(spark: SparkSession, extract: str) -> DataFrame:
    """Backfill first-half awards missing from the ledger by replaying the legacy award job at every sign-up."""
    posted_df = backfill_first_halves(
        Sources.from_folder(spark, extract), scratch_location(spark, "books")
    )
    return posted_df.select("entry_id", *_ENTRY_COLUMNS)
