"""Maintenance queries for source ingestion, campaign registration, and legacy tracking repair and migration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.awards import AWARD_KEY
from tierline.operators.campaigns import NewCampaign
from tierline.operators.history import AUDIT_COLUMNS, TRACKING_KEY
from tierline.operators.old_trackings import normalize_old_trackings
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.plans import upgrade
from tierline.plans.campaigns import campaign_configuration, register_campaigns
from tierline.plans.generate import generate_awards
from tierline.plans.ingest import ingest
from tierline.plans.migration import migrate
from tierline.plans.state import DETAILS
from tierline.queries.period import NOW
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources

REQUESTED_CAMPAIGNS = tuple(
    NewCampaign(
        code,
        name,
        datetime(2027, 2, 1),
        datetime(2027, 12, 31, 23, 59, 59),
        excluded_products=(4, 19, 22),
    )
    for code, name in (
        ("LAUNCH_25B", "Launch season two"),
        ("LAUNCH_27", "Launch season four"),
    )
)


def ingest_source_tables(spark: SparkSession, extract: str) -> DataFrame:
    """Ingest the extract and return per-table counts of rows read, rows written and orphan rows."""
    return ingest(spark, extract, scratch_location(spark, "landed"))


def register_campaign(spark: SparkSession, extract: str) -> DataFrame:
    """Register one existing and one new campaign, and return the full campaign configuration."""
    location = scratch_location(spark, "campaigns")
    register_campaigns(
        Sources.from_folder(spark, extract), location, REQUESTED_CAMPAIGNS, NOW
    )
    return campaign_configuration(spark, location)


def generate_commissions(spark: SparkSession, extract: str) -> DataFrame:
    """Generate awards from the legacy trackings and return one row per award and supporting tracking."""
    sources = Sources.from_folder(spark, extract)
    trackings_df = normalize_old_trackings(sources.stored_trackings)
    state = generate_awards(
        sources, scratch_location(spark, "state"), NOW, trackings=trackings_df
    )
    return state.table(DETAILS).select(*AWARD_KEY, "tracking_id")


def tracking_schema_upgrade(spark: SparkSession, extract: str) -> DataFrame:
    """Return the legacy trackings with their audit and participant columns backfilled."""
    state = upgrade.upgrade_trackings(
        Sources.from_folder(spark, extract), scratch_location(spark, "upgrade")
    )
    backfilled_columns = (
        "customer_id",
        "user_id",
        "candidate_type",
        "is_current",
        "first_seen_at",
        "last_seen_at",
    )
    return state.table(upgrade.UPGRADED_TRACKINGS).select(
        "tracking_id", *backfilled_columns, "changed"
    )


def transition_backfill(spark: SparkSession, extract: str) -> DataFrame:
    """Backfill transition log entries for trackings that were inactivated before the log existed."""
    return upgrade.backfill_transitions(
        Sources.from_folder(spark, extract), scratch_location(spark, "upgrade")
    )


def constraint_violations(spark: SparkSession, extract: str) -> DataFrame:
    """Return the not-null, allowed-value, uniqueness and foreign-key violations in the legacy trackings."""
    violations_df = upgrade.report_violations(
        Sources.from_folder(spark, extract), scratch_location(spark, "violations")
    )
    return violations_df.select("tracking_id", "violation", "column_name")


def migrate_stored_trackings(spark: SparkSession, extract: str) -> DataFrame:
    """Migrate the legacy trackings and return every stored tracking with its migration outcome."""
    migrated_df = migrate(
        Sources.from_folder(spark, extract), scratch_location(spark, "state"), NOW
    )
    return migrated_df.select(
        *TRACKING_KEY, "old_tracking_id", "outcome", *PAYMENT_ID_COLUMNS, *AUDIT_COLUMNS
    )
