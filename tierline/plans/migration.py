"""Migration from the legacy release: import its trackings as state, then run the load for each past campaign.

The import is published first, followed by each campaign's load. An interrupted migration is safe to
rerun and resumes from the first campaign that has not been loaded.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.errors import StaleRunError
from tierline.functions.columns import first_match, is_true, stable_id
from tierline.functions.times import date_of, timestamp_ntz_lit, plus_days
from tierline.operators.candidates import get_sponsor_cycles
from tierline.operators.history import (
    AUDIT_COLUMNS,
    CANDIDATE_KEY,
    TRACKING_KEY,
    change_type,
)
from tierline.operators.joins import absent_from, skew_join
from tierline.operators.old_trackings import (
    find_tracking_violations,
    normalize_old_trackings,
    backfill_trackings,
)
from tierline.operators.renewals import PAYMENT_ID_COLUMNS
from tierline.operators.tiers import BOUNDARY_COLUMNS
from tierline.plans.load import LAST_RUN, load
from tierline.plans.state import TRACKINGS, TRANSITIONS, campaign_partition_name
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import background
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

QUARANTINE = "quarantined_trackings"
MIGRATED = "migrated_trackings"
MIGRATED_CAMPAIGNS = "migrated_campaigns"

_STORED_COLUMNS = (
    "tracking_id",
    *TRACKING_KEY,
    "candidate_type",
    "customer_id",
    "user_id",
    *BOUNDARY_COLUMNS,
    *PAYMENT_ID_COLUMNS,
    *AUDIT_COLUMNS,
)


def migrate(
    sources: Sources,
    state_location: str,
    run_time: datetime,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Migrate into empty state and return every resulting tracking with its `old_tracking_id` and `outcome`.

    Rows that fail validation go to `QUARANTINE`. A stored cycle is live if it started on the same day as
    its sponsor's current cycle; only live cycles are loaded. The outcome is ADDED for a new row, CONFIRMED
    or REVIVED for a legacy row the load matches, RETIRED for one it retires, and UNTOUCHED otherwise.
    """
    state = Snapshot(sources.spark, state_location)
    if MIGRATED_CAMPAIGNS not in state.notes:
        state = _import_stored_trackings(sources, state_location, rules)
    for campaign_id in state.notes[MIGRATED_CAMPAIGNS]:
        if str(campaign_id) not in state.notes.get(LAST_RUN, {}):
            live_trackings = state.table(MIGRATED).filter(
                F.col("is_live") & (F.col("promotion_id") == campaign_id)
            )
            state = load(
                sources, state_location, campaign_id, run_time, live_trackings, rules
            )

    migrated_trackings = state.table(MIGRATED)
    trackings = (
        state.table(TRACKINGS)
        if TRACKINGS in state
        else migrated_trackings.select(*_STORED_COLUMNS)
    )
    lineage = migrated_trackings.select(
        "tracking_id",
        "old_tracking_id",
        "is_live",
        F.col("is_current").alias("was_current"),
    )
    is_live = F.col("is_live")
    was_current = F.col("was_current")
    outcome = first_match(
        [
            (F.isnull("old_tracking_id"), "ADDED"),
            (
                is_live & F.col("is_current"),
                F.when(was_current, "CONFIRMED").otherwise("REVIVED"),
            ),
            (is_live & was_current, "RETIRED"),
        ]
    ).otherwise("UNTOUCHED")
    return trackings.join(lineage, "tracking_id", "left").select(
        *_STORED_COLUMNS, "old_tracking_id", outcome.alias("outcome")
    )


def _import_stored_trackings(
    sources: Sources, state_location: str, rules: BonusRules
) -> Snapshot:
    with publishing(sources.spark, state_location) as staged, background(
        sources.spark
    ) as submit:
        if staged.version:
            raise StaleRunError(
                f"a migration needs empty state, but there is some at {state_location}"
            )
        old_trackings = materialize(_align_cycle_starts(sources))
        invalid_trackings = staged.replace(
            QUARANTINE,
            find_tracking_violations(old_trackings, sources.promotions).join(
                old_trackings, "tracking_id"
            ),
        )
        valid_trackings = staged.replace(
            MIGRATED,
            _to_state_schema(
                absent_from(old_trackings, invalid_trackings, "tracking_id"), rules
            ),
        )
        # Valid rows reference only known campaigns, so this collect is bounded by the size of the promotions table.
        campaign_ids = sorted(
            row.promotion_id
            for row in valid_trackings.select("promotion_id").distinct().collect()
        )
        for campaign_id in campaign_ids:
            campaign_trackings = (
                valid_trackings.filter(F.col("promotion_id") == campaign_id)
                .select(*_STORED_COLUMNS)
                .sortWithinPartitions("sponsor_id")
            )
            submit(
                staged.replace,
                campaign_partition_name(TRACKINGS, campaign_id),
                campaign_trackings,
            )
        staged.append(TRANSITIONS, _build_retirement_transitions(valid_trackings))
        staged.notes[MIGRATED_CAMPAIGNS] = campaign_ids
    return staged


def _align_cycle_starts(sources: Sources) -> DataFrame:
    """Return the backfilled trackings. Legacy cycle starts are less precise, so live cycles use the sponsor's value."""
    trackings = backfill_trackings(
        sources.stored_trackings, sources.promoters, sources.accounts
    ).drop("changed")
    current_cycles = get_sponsor_cycles(sources.promoters).select(
        "sponsor_id", F.col("cycle_start").alias("present_start")
    )
    is_live = is_true(date_of("cycle_start") == date_of("present_start"))
    aligned_start = F.when(is_live, F.col("present_start")).otherwise(
        F.col("cycle_start")
    )
    joined = skew_join(trackings, current_cycles, "sponsor_id", "left")
    return joined.withColumns({"is_live": is_live, "cycle_start": aligned_start}).drop(
        "present_start"
    )


def _to_state_schema(old_trackings: DataFrame, rules: BonusRules) -> DataFrame:
    """Re-key legacy rows with the load's IDs. They lack boundaries, so default to those of a cycle with no closed tier."""
    default_boundaries = dict.fromkeys(BOUNDARY_COLUMNS, timestamp_ntz_lit(None)) | {
        "tier1_end": plus_days("cycle_start", rules.window_days),
        "ext_end": plus_days("cycle_start", rules.extension_days),
    }
    normalized = normalize_old_trackings(old_trackings).withColumnRenamed(
        "tracking_id", "old_tracking_id"
    )
    derived_columns = {
        "tracking_id": stable_id(*TRACKING_KEY),
        "candidate_type": F.upper(F.rtrim("candidate_type")),
    }
    return normalized.withColumns(default_boundaries | derived_columns).select(
        *_STORED_COLUMNS, "old_tracking_id", "is_live"
    )


def _build_retirement_transitions(trackings: DataFrame) -> DataFrame:
    """Build one transition per retired row. The replacement is the latest current row for the same participant and order."""
    replacements = (
        trackings.filter("is_current")
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *(
                F.max_by(col_name, "old_tracking_id").alias(f"replacement_{col_name}")
                for col_name in ("tracking_id", "tier")
            )
        )
    )
    retired_at = F.coalesce("inactivated_at", "last_seen_at")
    return (
        trackings.filter(~F.col("is_current"))
        .join(replacements, list(CANDIDATE_KEY), "left")
        .select(
            stable_id("tracking_id", retired_at).alias("transition_id"),
            *CANDIDATE_KEY,
            F.col("tracking_id").alias("previous_tracking_id"),
            F.col("tier").alias("previous_tier"),
            "replacement_tracking_id",
            "replacement_tier",
            change_type().alias("change_type"),
            retired_at.alias("created_at"),
        )
    )
