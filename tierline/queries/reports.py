"""Queries for the audit report, status screen and support view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.history import AUDIT_COLUMNS
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.plans import reports
from tierline.plans.case_file import CASE_TRACKINGS, publish_case_file
from tierline.plans.ingest import ingest
from tierline.plans.load import load
from tierline.plans.state import AWARDS
from tierline.queries.period import (
    CAMPAIGN,
    MONTHLY_RUNS,
    NOW,
    SCREEN_RUN,
    VALIDATION_RUN,
)
from tierline.queries.state import state_after
from tierline.rules import FIRST
from tierline.session import background
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources


def _build_status_screen(spark: SparkSession, extract: str) -> reports.StatusScreen:
    sources = Sources.from_folder(spark, extract)
    return reports.StatusScreen(
        sources, state_after(sources, [SCREEN_RUN]).location, NOW
    )


def commission_audit_report(spark: SparkSession, extract: str) -> DataFrame:
    """Return the awards from three monthly loads with each supporting tracking and its current renewal validity."""
    sources = Sources.from_folder(spark, extract)
    return reports.award_audit(
        sources.as_of(NOW), state_after(sources, MONTHLY_RUNS).location, NOW
    )


def renewed_first_tier(spark: SparkSession, extract: str) -> DataFrame:
    """Return the renewed first-tier participants from three monthly loads, by sponsor name."""
    sources = Sources.from_folder(spark, extract)
    return reports.renewed_first_tier(
        sources.as_of(NOW), state_after(sources, MONTHLY_RUNS).location
    )


def tracking_screen_rows(spark: SparkSession, extract: str) -> DataFrame:
    """Return the two participants displayed per tier, with their awards and projected dates for open windows."""
    return (
        _build_status_screen(spark, extract)
        .rows()
        .select(
            *CYCLE_KEY,
            "tier",
            "display_rank",
            "candidate_key",
            "candidate_type",
            "order_id",
            "order_ts",
            "next_payment_ts",
            "payment_count",
            "award_tier",
            "second_half_paid",
            *reports.SCREEN_WINDOW_COLUMNS,
        )
    )


def membership_status(spark: SparkSession, extract: str) -> DataFrame:
    """Return each displayed participant's color-coded status, based on current order status, payments and renewal."""
    return (
        _build_status_screen(spark, extract)
        .statuses()
        .select(
            "sponsor_id",
            "tier",
            "display_rank",
            "order_id",
            "good_payments",
            "has_renewal",
            "renewal_payment_id",
            "status_text",
            "status_color",
            "status_code",
        )
    )


def tracking_report_compact(spark: SparkSession, extract: str) -> DataFrame:
    """Return the sponsor-facing status report."""
    return _build_status_screen(spark, extract).report()


def tracking_report_full(spark: SparkSession, extract: str) -> DataFrame:
    """Return the status report with all technical columns, for support staff."""
    return _build_status_screen(spark, extract).report(all_columns=True)


def sponsor_drilldown(spark: SparkSession, extract: str) -> DataFrame:
    """Return each sponsor's active referred orders with their payment and tracking details."""
    return reports.build_sponsor_drilldown(
        Sources.from_folder(spark, extract), CAMPAIGN
    )


def sponsor_case_file(spark: SparkSession, extract: str) -> DataFrame:
    """Refresh only the sponsor with the most first halves in a month-old load and return their trackings and awards."""
    raw_sources = Sources.from_folder(spark, extract)
    landing_location = scratch_location(spark, "landed")
    with background(spark) as submit:
        submit(ingest, spark, extract, landing_location)
        state = load(
            raw_sources.as_of(VALIDATION_RUN),
            scratch_location(spark, "state"),
            CAMPAIGN,
            VALIDATION_RUN,
        )
    sources = Sources.from_store(spark, landing_location).replacing(
        promotions=raw_sources.promotions
    )
    first_half_counts = (
        state.table(AWARDS).filter(F.col("half") == FIRST).groupBy(*CYCLE_KEY).count()
    )
    top_sponsor = first_half_counts.orderBy(
        F.desc("count"), F.desc("cycle_start"), "sponsor_id"
    ).first()
    sponsor_id = top_sponsor.sponsor_id if top_sponsor else 0
    case_file = publish_case_file(
        sources,
        state.location,
        scratch_location(spark, "case"),
        CAMPAIGN,
        NOW,
        sponsor_id,
    )
    return case_file.table(CASE_TRACKINGS).select(
        *CYCLE_KEY,
        "candidate_key",
        "order_id",
        "tier",
        *AUDIT_COLUMNS,
        *PAYMENT_ID_COLUMNS,
        "award_tier",
        "half",
        "award_created_at",
    )
