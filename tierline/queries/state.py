"""Queries and validation checks on persisted load state: trackings, candidates, transitions and awards."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.analytics.audits import find_unsupported_awards
from tierline.operators.awards import CAMPAIGN_CYCLE
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.history import AUDIT_COLUMNS
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.operators.tiers import BOUNDARY_COLUMNS
from tierline.plans.load import load, load_changed_sponsors
from tierline.plans.reports import get_award_evidence
from tierline.plans.state import AWARDS, CANDIDATES, TRACKINGS, TRANSITIONS
from tierline.plans.validation import check_load_health, validate_load
from tierline.queries.period import (
    CAMPAIGN,
    LAST_FULL_RUN,
    MONTHLY_RUNS,
    NOW,
    VALIDATION_RUN,
    build_standings,
)
from tierline.sources.scratch import scratch_location
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources

_PARTICIPANT_ORDER_KEY = ("sponsor_id", "candidate_key", "order_id")
_TRACKING_COLUMNS = (
    "tracking_id",
    *CAMPAIGN_CYCLE,
    "candidate_key",
    "candidate_type",
    "customer_id",
    "user_id",
    "order_id",
    "tier",
    *BOUNDARY_COLUMNS,
    *PAYMENT_ID_COLUMNS,
    *AUDIT_COLUMNS,
)


def state_after(sources: Sources, run_times: Iterable[datetime]) -> Snapshot:
    """Starting from empty state, run a load on the sources as of each run time and return the final snapshot."""
    location = scratch_location(sources.spark, "state")
    for run_time in run_times:
        load(sources.as_of(run_time), location, CAMPAIGN, run_time)
    return Snapshot(sources.spark, location)


def bonus_load(spark: SparkSession, extract: str) -> DataFrame:
    """Return the trackings written by an initial load of the full extract."""
    state = load(
        Sources.from_folder(spark, extract),
        scratch_location(spark, "state"),
        CAMPAIGN,
        NOW,
    )
    return state.table(TRACKINGS).select(*_TRACKING_COLUMNS)


def bonus_refresh(spark: SparkSession, extract: str) -> DataFrame:
    """Return all current and retired trackings after three monthly loads."""
    return (
        state_after(Sources.from_folder(spark, extract), MONTHLY_RUNS)
        .table(TRACKINGS)
        .select(*_TRACKING_COLUMNS)
    )


def bonus_refresh_changed_sponsors(spark: SparkSession, extract: str) -> DataFrame:
    """Return all trackings after a full load and, a week later, an incremental load of sponsors with changed inputs."""
    sources = Sources.from_folder(spark, extract)
    location = state_after(sources, [LAST_FULL_RUN]).location
    return (
        load_changed_sponsors(sources.as_of(NOW), location, CAMPAIGN, NOW)
        .table(TRACKINGS)
        .select(*_TRACKING_COLUMNS)
    )


def candidate_history(spark: SparkSession, extract: str) -> DataFrame:
    """Return the latest record for each candidate seen in any of three monthly loads."""
    state = state_after(Sources.from_folder(spark, extract), MONTHLY_RUNS)
    eligibility_columns = ("candidate_type", "order_status", "reason", "is_eligible")
    return state.table(CANDIDATES).select(
        *_PARTICIPANT_ORDER_KEY, *eligibility_columns, *AUDIT_COLUMNS
    )


def tracking_transitions(spark: SparkSession, extract: str) -> DataFrame:
    """Return the change log of trackings retired during three monthly loads, with each replacement tier."""
    state = state_after(Sources.from_folder(spark, extract), MONTHLY_RUNS)
    change_columns = ("previous_tier", "replacement_tier", "change_type")
    return state.table(TRANSITIONS).select(
        "created_at", *_PARTICIPANT_ORDER_KEY, *change_columns
    )


def award_history(spark: SparkSession, extract: str) -> DataFrame:
    """Return the awards and evidence accumulated over three monthly loads, with their creation timestamps."""
    state = state_after(Sources.from_folder(spark, extract), MONTHLY_RUNS)
    award_timestamps = state.table(AWARDS).select(
        "commission_id", F.col("created_at").alias("award_created_at")
    )
    detail_columns = (
        "award_tier",
        "half",
        "candidate_key",
        "order_id",
        "tier",
        "award_created_at",
        "detail_created_at",
    )
    return (
        get_award_evidence(state)
        .join(award_timestamps, "commission_id")
        .select(*CYCLE_KEY, *detail_columns)
    )


def unsupported_awards(spark: SparkSession, extract: str) -> DataFrame:
    """Return awards from three monthly loads that the current data no longer supports."""
    current_standings = build_standings(spark, extract)
    return find_unsupported_awards(
        current_standings, state_after(current_standings.sources, MONTHLY_RUNS)
    )


def load_validation(spark: SparkSession, extract: str) -> DataFrame:
    """Return all differences between a month-old load and the results recomputed from current data."""
    sources = Sources.from_folder(spark, extract)
    state = state_after(sources, [VALIDATION_RUN])
    result = validate_load(
        sources, state.location, scratch_location(spark, "validation"), CAMPAIGN
    )
    return result.findings.select(
        "finding", *_PARTICIPANT_ORDER_KEY, "tier", "differing_columns"
    )


def load_validation_summary(spark: SparkSession, extract: str) -> DataFrame:
    """Compare the row counts of a month-old load with those recomputed from current data."""
    sources = Sources.from_folder(spark, extract)
    return check_load_health(
        sources, state_after(sources, [VALIDATION_RUN]).location, CAMPAIGN
    )
