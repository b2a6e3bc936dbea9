"""Jobs that audit and repair legacy trackings from an older release. None of them modifies its input table."""

from pyspark.sql import DataFrame

from tierline.operators.joins import absent_from
from tierline.operators.old_trackings import (
    find_tracking_violations,
    backfill_transition_log,
    backfill_trackings,
)
from tierline.session import run_in_parallel
from tierline.sources.store import StagedSnapshot, Snapshot, publishing
from tierline.sources.tables import Sources

UPGRADED_TRACKINGS = "stored_trackings"
TRANSITION_LOG = "stored_transitions"
VIOLATIONS = "stored_tracking_violations"


def upgrade_trackings(sources: Sources, location: str) -> Snapshot:
    """Publish the upgraded trackings, the backfilled transitions and any remaining constraint violations."""
    with publishing(sources.spark, location) as staged:
        trackings = staged.replace(
            UPGRADED_TRACKINGS,
            backfill_trackings(
                sources.stored_trackings, sources.promoters, sources.accounts
            ),
        )
        run_in_parallel(
            sources.spark,
            [
                lambda: _append_missing_transitions(staged, trackings),
                lambda: _write_violations(staged, trackings, sources.promotions),
            ],
        )
    return staged


def backfill_transitions(sources: Sources, location: str) -> DataFrame:
    """Append missing transitions for retired trackings and return the transition log. This job is idempotent."""
    with publishing(sources.spark, location) as staged:
        _append_missing_transitions(staged, sources.stored_trackings)
    return staged.table(TRANSITION_LOG)


def report_violations(sources: Sources, location: str) -> DataFrame:
    """Publish and return the stored trackings that violate a constraint, with one row per violation."""
    with publishing(sources.spark, location) as staged:
        _write_violations(staged, sources.stored_trackings, sources.promotions)
    return staged.table(VIOLATIONS)


def _append_missing_transitions(staged: StagedSnapshot, trackings: DataFrame) -> None:
    staged.append(
        TRANSITION_LOG,
        absent_from(
            backfill_transition_log(trackings),
            staged.get(TRANSITION_LOG),
            "previous_tracking_id",
        ),
    )


def _write_violations(
    staged: StagedSnapshot, trackings: DataFrame, promotions: DataFrame
) -> None:
    staged.replace(
        VIOLATIONS,
        find_tracking_violations(trackings, promotions).join(trackings, "tracking_id"),
    )
