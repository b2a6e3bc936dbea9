"""Support case job: refresh one sponsor and publish the data that staff need to explain their bonus."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.campaigns import find_campaign
from tierline.operators.joins import create_id_df
from tierline.operators.strays import add_missing_referenced_rows
from tierline.plans.load import load
from tierline.plans.payouts import SecondHalves
from tierline.plans.reports import StatusScreen, award_audit
from tierline.plans.state import AWARDS, DETAILS, TRACKINGS, Scope
from tierline.session import background, run_in_parallel
from tierline.sources.circles import OWNED_TABLES
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot, publishing
from tierline.sources.tables import Sources

CASE_TRACKINGS = "trackings_and_awards"
AUDIT_REPORT = "audit_report"
STATUS_SCREEN = "status_screen"
PENDING_SECOND_HALVES = "pending_second_halves"


def publish_case_file(
    sources: Sources,
    state_location: str,
    case_location: str,
    campaign: int | str,
    run_time: datetime,
    sponsor_id: int | None = None,
    user_id: int | None = None,
) -> Snapshot:
    """Load one sponsor, or all positions of one user, as of `run_time`, and publish their case file.

    A case file contains their trackings with the awards that each supports, their audit report and
    status screen, and the second halves owed to their user. Every state scan is filtered by the id, and
    only their rows are written to the state. For ingested sources, only the rows related to them are
    read, and only once. An unknown id produces an empty case file.
    """
    if (sponsor_id is None) == (user_id is None):
        raise ValueError("a case is about either a sponsor or a user")
    spark = sources.spark
    resolved_campaign = find_campaign(sources.promotions, campaign)
    with publishing(spark, case_location) as case_file, background(spark) as submit:
        if user_id is None:
            case_sources, sponsors = _load_case_sources(
                sources, "sponsor_id", sponsor_id
            ), [sponsor_id]
            position = case_sources.promoters.filter(
                F.col("promoter_id") == sponsor_id
            ).first()
            user_id = position.user_id if position else 0
        else:
            case_sources = _load_case_sources(sources, "user_id", user_id)
            positions = case_sources.promoters.filter(F.col("user_id") == user_id)
            sponsors = materialize(
                positions.select(F.col("promoter_id").alias("sponsor_id"))
            )

        second_halves = SecondHalves(
            case_sources, run_time.date(), run_time.year, user_id
        )
        submit(
            lambda: case_file.replace(
                PENDING_SECOND_HALVES, second_halves.payout_list()
            )
        )
        scope = Scope(resolved_campaign, sponsors)
        as_of_sources = add_missing_referenced_rows(
            case_sources, sources, scope.get(Snapshot(spark, state_location), TRACKINGS)
        ).as_of(run_time)
        state = load(as_of_sources, state_location, campaign, run_time, sponsors)
        submit(case_file.replace, CASE_TRACKINGS, _trackings_with_awards(state, scope))
        submit(
            case_file.replace,
            AUDIT_REPORT,
            award_audit(
                as_of_sources, state_location, run_time, sponsors, campaign=campaign
            ),
        )
        screen = StatusScreen(
            as_of_sources, state_location, run_time, sponsors, campaign=campaign
        )
        case_file.replace(STATUS_SCREEN, screen.report(all_columns=True))
    return case_file


def _load_case_sources(sources: Sources, key_column: str, key_value: int) -> Sources:
    """Return the sources for one sponsor or user. A case needs every table, so all are prefetched in parallel."""
    case_sources = sources.around(create_id_df(sources.spark, key_column, [key_value]))
    run_in_parallel(
        sources.spark, [partial(case_sources.table, table) for table in OWNED_TABLES]
    )
    return case_sources


def _trackings_with_awards(state: Snapshot, scope: Scope) -> DataFrame:
    awards = scope.table(state, AWARDS).select(
        "commission_id", F.col("created_at").alias("award_created_at")
    )
    details = scope.table(state, DETAILS).select(
        "commission_id", "tracking_id", "award_tier", "half"
    )
    return scope.table(state, TRACKINGS).join(
        details.join(awards, "commission_id"), "tracking_id", "left"
    )
