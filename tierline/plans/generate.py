"""Job that generates awards and their supporting detail rows from stored trackings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_lit
from tierline.operators.awards import AWARD_KEY, build_award_details, with_commission_id
from tierline.operators.campaigns import find_campaign
from tierline.operators.joins import absent_from
from tierline.plans.state import (
    AWARDS,
    DETAILS,
    TRACKINGS,
    Scope,
    Sponsors,
    ValidatedWrite,
    append_state_rows,
    require_consistent,
)
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import background
from tierline.sources.store import StagedSnapshot, Snapshot, publishing
from tierline.sources.tables import Sources


def generate_awards(
    sources: Sources,
    state_location: str,
    run_time: datetime,
    campaign: int | str | None = None,
    sponsors: Sponsors = None,
    trackings: DataFrame | None = None,
    rules: BonusRules = BONUS_RULES,
) -> Snapshot:
    """Publish missing awards and details, for all campaigns and sponsors by default.

    The trackings in the state are evaluated unless `trackings` is given, for example from an older release.
    Awards for such trackings need a separate location and may reference any campaign found in them. New
    rows are validated before publishing. The job is append-only and idempotent.
    """
    scope = Scope(
        None if campaign is None else find_campaign(sources.promotions, campaign),
        sponsors,
    )
    with publishing(sources.spark, state_location) as staged:
        scoped_trackings = (
            scope.table(staged, TRACKINGS)
            if trackings is None
            else scope.narrow(trackings)
        )
        campaigns = (
            sources.promotions
            if trackings is None
            else scoped_trackings.select("promotion_id").distinct()
        )
        referenced_tables = {TRACKINGS: scoped_trackings, "promotions": campaigns}
        award_sources = scope.sources(sources, staged) if trackings is None else sources
        with background(sources.spark) as submit:
            for write in grant_awards(
                staged, scope, scoped_trackings, award_sources, run_time, rules
            ):
                submit(
                    partial(
                        require_consistent,
                        write,
                        staged,
                        sources,
                        scope,
                        **referenced_tables
                    )
                )
    return staged


def grant_awards(
    staged: StagedSnapshot,
    scope: Scope,
    trackings: DataFrame,
    sources: Sources,
    run_time: datetime,
    rules: BonusRules,
) -> list[ValidatedWrite]:
    """Append the details and awards earned by the in-scope trackings to `staged`, and return both writes.

    An award has no amount, and has no ledger entry until it is posted.
    """
    stored_details = scope.get(staged, DETAILS)
    stored_awards = scope.get(staged, AWARDS)
    earned_details = build_award_details(
        trackings, stored_details, sources.orders, sources.payments, rules
    )
    # Shuffle only the much shorter award key, and derive the award id from it afterwards.
    new_details = with_commission_id(
        absent_from(
            earned_details.drop("commission_id"),
            stored_details,
            ["tracking_id", *AWARD_KEY],
        )
    )
    details_write = append_state_rows(
        staged,
        DETAILS,
        new_details.withColumn("created_at", timestamp_ntz_lit(run_time)),
    )
    award_headers = details_write.rows.select(
        "commission_id", *AWARD_KEY, "created_at"
    ).distinct()
    unposted_awards = award_headers.withColumn(
        "ledger_entry_id", F.lit(None).cast("long")
    )
    return [
        details_write,
        append_state_rows(
            staged, AWARDS, absent_from(unposted_awards, stored_awards, "commission_id")
        ),
    ]
