"""Tests for the load job across runs (history, scope, failures and restarts) and the jobs that read its state."""

import shutil
from copy import deepcopy
from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.extracts import CAMPAIGN, Extract, at
from tests.support import (
    Crash,
    index_by,
    contents,
    crash,
    ids,
    get_physical_plan,
    recorded_plans,
    rows,
)
from tests.work import measured
from tierline.errors import (
    ConstraintViolationError,
    MissingStateError,
    StaleRunError,
    UnknownCampaignError,
)
from tierline.plans import generate as generate_module
from tierline.plans import load as load_module
from tierline.plans.case_file import (
    AUDIT_REPORT,
    CASE_TRACKINGS,
    PENDING_SECOND_HALVES,
    STATUS_SCREEN,
    publish_case_file,
)
from tierline.plans.generate import generate_awards
from tierline.plans.load import load, load_changed_sponsors
from tierline.plans.reports import StatusScreen, award_audit, build_sponsor_drilldown
from tierline.plans.state import (
    AWARDS,
    CANDIDATES,
    DETAILS,
    FULL_SCOPE,
    TRACKINGS,
    TRANSITIONS,
    append_state_rows,
    campaign_partition_name,
    require_consistent,
    find_state_violations,
)
from tierline.plans.validation import validate_load
from tierline.session import configured
from tierline.sources.store import StagedSnapshot, Snapshot, publishing

FIRST_RUN = at(60)
SECOND_RUN = at(70)
THIRD_RUN = at(80)


@pytest.fixture(scope="module")
def first_run(sources_of, tmp_path_factory):
    """Load two sponsors: `ladder` fills all tiers with renewed orders, `loner` has one valid, one cancelled order."""
    extract = Extract()
    all_tiers_sponsor = extract.sponsor()
    single_order_sponsor = extract.sponsor()
    orders = [extract.recruit_order(all_tiers_sponsor, at(day)) for day in range(1, 7)]
    payments = [extract.payment(order, 30) for order in orders]
    single_order = extract.customer_order(single_order_sponsor, at(1))
    extract.customer_order(single_order_sponsor, at(2), status="Cancelled")
    state = load(
        sources_of(extract), str(tmp_path_factory.mktemp("state")), CAMPAIGN, FIRST_RUN
    )
    entity_ids = {
        "ladder": all_tiers_sponsor,
        "loner": single_order_sponsor,
        "orders": orders,
        "payments": payments,
        "lone_order": single_order,
    }
    return SimpleNamespace(
        extract=extract, state=state, contents=contents(state), **entity_ids
    )


@pytest.fixture
def world(first_run, location):
    """Return a copy of the first run's extract and state that a test can safely modify."""
    shutil.copytree(first_run.state.location, location)
    return SimpleNamespace(
        **vars(first_run)
        | {"extract": deepcopy(first_run.extract), "location": location}
    )


def add_late_arriving_order(world):
    """Add a second qualifying order for `world.loner`, placed in the first week but recorded after the first run."""
    return world.extract.customer_order(world.loner, at(3), created_ts=at(65))


def test_first_run_stores_rejected_candidates_awards_and_details(first_run):
    state = first_run.state
    assert rows(state.table(CANDIDATES), "reason") == {(None,): 7, ("ORDER_STATUS",): 1}
    assert rows(state.table(AWARDS), "sponsor_id", "ledger_entry_id") == {
        (first_run.ladder, None): 6
    }
    second_halves = {
        ("SECOND", "TIER1"): 2,
        ("SECOND", "TIER2"): 4,
        ("SECOND", "TIER3"): 6,
    }
    first_halves = {("FIRST", tier): 2 for _, tier in second_halves}
    assert (
        rows(state.table(DETAILS), "half", "award_tier") == first_halves | second_halves
    )
    assert state.table(TRANSITIONS).isEmpty()


def test_inactivation_and_reactivation_preserve_ids_and_awards(world, sources_of):
    def get_trackings(state):
        return index_by(
            state.table(TRACKINGS).filter(F.col("sponsor_id") == world.loner),
            "order_id",
            "tier",
        )

    ext_key = (world.lone_order, "TIER1_EXT")
    late_order = add_late_arriving_order(world)
    original = get_trackings(world.state)[ext_key]
    inactive = get_trackings(
        load(sources_of(world.extract), world.location, CAMPAIGN, SECOND_RUN)
    )[ext_key]
    assert (inactive.is_current, inactive.last_seen_at, inactive.inactivated_at) == (
        False,
        FIRST_RUN,
        SECOND_RUN,
    )

    world.extract[late_order]["status"] = "Cancelled"
    state = load(sources_of(world.extract), world.location, CAMPAIGN, THIRD_RUN)
    assert get_trackings(state)[ext_key].asDict() == original.asDict() | {
        "last_seen_at": THIRD_RUN
    }
    assert set(
        rows(
            state.table(TRANSITIONS),
            "created_at",
            "order_id",
            "replacement_tier",
            "change_type",
        )
    ) == {
        (SECOND_RUN, world.lone_order, "TIER1", "REPLACED"),
        (THIRD_RUN, world.lone_order, "TIER1_EXT", "REPLACED"),
        (THIRD_RUN, late_order, None, "INACTIVATED"),
    }
    assert (
        rows(state.table(AWARDS), "sponsor_id", "created_at")[world.loner, SECOND_RUN]
        == 1
    )

    rerun_state = load(sources_of(world.extract), world.location, CAMPAIGN, THIRD_RUN)
    assert contents(rerun_state) == contents(state)


def test_inactive_tracking_still_counts_towards_second_half(sources_of, location):
    extract = Extract()
    sponsor = extract.sponsor()
    cancelled_order, active_order, _unrenewed_order = (
        extract.customer_order(sponsor, at(day)) for day in (1, 2, 3)
    )
    extract.payment(cancelled_order, 20)
    load(sources_of(extract), location, CAMPAIGN, at(25))
    extract[cancelled_order]["status"] = "Cancelled"
    extract.payment(active_order, 30)
    awards = load(sources_of(extract), location, CAMPAIGN, at(35)).table(AWARDS)
    assert set(rows(awards, "half", "created_at")) == {
        ("FIRST", at(25)),
        ("SECOND", at(35)),
    }


def test_failed_run_leaves_state_intact_and_restart_loads_all_changes(
    world, sources_of, tmp_path, monkeypatch
):
    add_late_arriving_order(world)
    sources = sources_of(world.extract)
    baseline = load(
        sources,
        shutil.copytree(world.location, tmp_path / "unbroken"),
        CAMPAIGN,
        SECOND_RUN,
    )

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(load_module, "grant_awards", crash)
        load_changed_sponsors(sources, world.location, CAMPAIGN, SECOND_RUN)
    assert contents(Snapshot(sources.spark, world.location)) == world.contents

    restarted = load_changed_sponsors(sources, world.location, CAMPAIGN, SECOND_RUN)
    assert contents(restarted, without=["last_seen_at"]) == contents(
        baseline, without=["last_seen_at"]
    )
    last_seen = set(rows(restarted.table(CANDIDATES), "sponsor_id", "last_seen_at"))
    assert last_seen == {(world.ladder, FIRST_RUN), (world.loner, SECOND_RUN)}


def test_scoped_run_leaves_other_sponsors_changes_for_next_incremental_load(
    world, sources_of, spark
):
    add_late_arriving_order(world)
    sources = sources_of(world.extract)
    state = load(
        sources,
        world.location,
        CAMPAIGN,
        SECOND_RUN,
        sponsors=ids(spark, "sponsor_id", world.ladder),
    )
    assert contents(state, without=["last_seen_at"]) == contents(
        world.state, without=["last_seen_at"]
    )
    assert rows(state.table(TRACKINGS), "last_seen_at") == {
        (SECOND_RUN,): 6,
        (FIRST_RUN,): 1,
    }

    incremental_state = load_changed_sponsors(
        sources, world.location, CAMPAIGN, THIRD_RUN
    )
    assert rows(incremental_state.table(AWARDS), "sponsor_id")[(world.loner,)] == 1


def test_load_leaves_other_campaigns_and_earlier_cycles_unchanged(world, sources_of):
    other_campaign = world.extract.campaign("OTHER")
    world.extract[world.loner]["tier1_start"] = at(40)
    sources = sources_of(world.extract)
    folders = load(sources, world.location, other_campaign, SECOND_RUN).folders()
    assert all(
        folders[name][: len(previous)] == previous
        for name, previous in world.state.folders().items()
    )
    state = load(sources, world.location, CAMPAIGN, THIRD_RUN)
    assert set(
        rows(
            state.table(CANDIDATES),
            "promotion_id",
            "sponsor_id",
            "is_current",
            "last_seen_at",
        )
    ) == {
        (world.extract.campaign_id, world.ladder, True, THIRD_RUN),
        (world.extract.campaign_id, world.loner, True, FIRST_RUN),
        (other_campaign, world.ladder, True, SECOND_RUN),
    }


def test_unknown_campaign_fails_before_any_write(first_run, sources_of, location):
    with pytest.raises(UnknownCampaignError):
        load(sources_of(first_run.extract), location, "NO_SUCH_CAMPAIGN", FIRST_RUN)
    assert not Path(location).exists()


def test_rejects_run_time_earlier_than_previous_run(world, sources_of):
    with pytest.raises(StaleRunError):
        load(sources_of(world.extract), world.location, CAMPAIGN, at(59))


def test_state_with_constraint_violation_is_not_published(world, sources_of, spark):
    world.extract.redeliver("member_orders", world.lone_order)
    with pytest.raises(
        ConstraintViolationError, match="candidates: UNIQUE natural_key in 2 row"
    ):
        load(sources_of(world.extract), world.location, CAMPAIGN, SECOND_RUN)
    assert Snapshot(spark, world.location).version == 1


def test_reports_violations_in_manually_corrupted_state(world, sources_of, spark):
    sources = sources_of(world.extract)
    with publishing(spark, world.location) as staged:
        partition = campaign_partition_name(TRACKINGS, world.extract.campaign_id)
        staged.replace(
            partition,
            staged.table(TRACKINGS).filter(F.col("order_id") != world.orders[-1]),
        )
        first_award = staged.table(AWARDS).filter(
            "award_tier = 'TIER1' AND half = 'FIRST'"
        )
        invalid_award = first_award.withColumns(
            {"half": F.lit("THIRD"), "ledger_entry_id": F.lit(2**40)}
        )
        staged.append(AWARDS, first_award.union(invalid_award))
    assert rows(
        find_state_violations(sources, world.location),
        "table_name",
        "violation",
        "column_name",
    ) == {
        (DETAILS, "FOREIGN_KEY", "tracking_id"): 2,
        (AWARDS, "UNIQUE", "natural_key"): 2,
        (AWARDS, "ALLOWED_VALUE", "half"): 1,
        (AWARDS, "FOREIGN_KEY", "ledger_entry_id"): 1,
    }


def test_generate_awards_inserts_only_missing_rows(
    first_run, sources_of, location, spark
):
    sources = sources_of(first_run.extract)
    with publishing(spark, location) as staged:
        for name in first_run.state.folders().keys() - {AWARDS, DETAILS}:
            staged.replace(name, first_run.state.table(name))
    sponsor_ids = ids(spark, "sponsor_id", first_run.loner)
    assert (
        generate_awards(sources, location, FIRST_RUN, CAMPAIGN, sponsor_ids)
        .table(AWARDS)
        .isEmpty()
    )
    assert contents(generate_awards(sources, location, FIRST_RUN)) == first_run.contents
    assert (
        contents(generate_awards(sources, location, SECOND_RUN)) == first_run.contents
    )


def test_generate_awards_enforces_constraints_when_given_trackings(
    first_run, sources_of, location, monkeypatch
):
    monkeypatch.setattr(generate_module, "absent_from", lambda df, *_: df.union(df))
    with pytest.raises(ConstraintViolationError, match="UNIQUE"):
        generate_awards(
            sources_of(first_run.extract),
            location,
            FIRST_RUN,
            trackings=first_run.state.table(TRACKINGS),
        )


def test_validation_passes_when_sources_are_unchanged(
    world, sources_of, tmp_path, spark
):
    result = validate_load(
        sources_of(world.extract),
        world.location,
        tmp_path / "report",
        world.extract.campaign_id,
    )
    assert result.passed and result.findings.isEmpty()
    assert Snapshot(spark, tmp_path / "report").notes == {"passed": True}


def test_validation_reports_expected_and_stored_values_without_modifying_state(
    world, sources_of, tmp_path, spark
):
    world.extract[world.payments[0]]["reverted"] = True
    add_late_arriving_order(world)
    sponsor_ids = ids(spark, "sponsor_id", world.ladder)
    result = validate_load(
        sources_of(world.extract),
        world.location,
        tmp_path / "report",
        "launch_26 ",
        sponsor_ids,
    )
    assert not result.passed
    assert rows(result.findings, "finding", "order_id") == {
        ("TRACKING_PAYLOAD_MISMATCH", world.orders[0]): 1
    }
    mismatched_values = rows(
        result.mismatches, "expected_first_payment_id", "stored_first_payment_id"
    )
    assert mismatched_values == {(None, world.payments[0]): 1}
    assert Snapshot(spark, world.location).version == 1


def test_audit_is_sorted_and_flags_renewal_reverted_after_load(world, sources_of):
    world.extract[world.payments[-1]]["reverted"] = True
    report = award_audit(
        sources_of(world.extract), world.location, SECOND_RUN
    ).collect()
    assert report == sorted(
        report, key=lambda row: (row.award_tier, row.half, row.tier, row.order_ts)
    )
    assert [row.audit_status for row in report].count(
        "SECOND_HALF_DETAIL_WITHOUT_VALID_RENEWAL"
    ) == 1
    assert (report[-1].first_payment_id, report[-1].first_payment_ts) == (
        world.payments[-1],
        None,
    )


def test_status_screen_returns_every_status_in_display_order(world, sources_of):
    extract = world.extract
    orders = world.orders
    payments = world.payments
    extract[orders[0]]["status"] = "Cancelled"
    for index, due_ts in ((1, at(69)), (2, at(70, hours=-9)), (3, None)):
        extract[payments[index]]["reverted"] = True
        extract[orders[index]]["schedules"] = [
            {"next_payment_ts": due_ts, "payment_count": 0}
        ]
    extract[payments[4]]["created_ts"] = at(55)
    screen = (
        StatusScreen(sources_of(extract), world.location, SECOND_RUN).report().collect()
    )
    assert [row.order_id for row in screen] == [*orders, world.lone_order]
    assert [
        (row.status_text, row.status_color, row.status_code) for row in screen[:6]
    ] == [
        ("MEMBERSHIP_CANCELLED", "RED", 0),
        ("RENEWAL_OVERDUE", "RED", 0),
        ("ENROLLMENT_ONLY_PENDING_RENEWAL", "YELLOW", 2),
        ("RENEWAL_DATE_NOT_FOUND", "RED", 0),
        ("RENEWAL_PAID_OUTSIDE_ALLOWED_DATES", "RED", 0),
        ("SECOND_HALF_GRANTED", "GREEN", 1),
    ]


def test_reports_can_be_filtered_by_sponsor(world, sources_of, spark):
    sources = sources_of(world.extract)
    sponsor_ids = ids(spark, "sponsor_id", world.loner, world.loner)
    expected = {(world.lone_order, "TIER1_EXT"): 1}
    screen = StatusScreen(sources, world.location, SECOND_RUN, sponsor_ids)
    assert rows(screen.rows(), "order_id", "tier") == expected
    assert (
        rows(
            build_sponsor_drilldown(sources, CAMPAIGN, sponsor_ids), "order_id", "tier"
        )
        == expected
    )
    assert award_audit(sources, world.location, SECOND_RUN, sponsor_ids).isEmpty()


@pytest.mark.parametrize("report", [award_audit, StatusScreen])
def test_reports_require_active_campaign_and_existing_state(
    world, sources_of, tmp_path, report
):
    sources = sources_of(world.extract)
    with pytest.raises(UnknownCampaignError):
        report(sources, world.location, datetime(2030, 1, 1))
    with pytest.raises(MissingStateError):
        report(sources, tmp_path / "never loaded", SECOND_RUN)


def test_literal_sponsor_id_is_pushed_down_to_every_state_scan(
    world, sources_of, spark
):
    sources = sources_of(world.extract)
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), recorded_plans() as plans:
        plans.append(
            get_physical_plan(
                StatusScreen(sources, world.location, SECOND_RUN, [world.loner]).report(
                    all_columns=True
                )
            )
        )
        plans.append(
            get_physical_plan(
                award_audit(sources, world.location, SECOND_RUN, [world.loner])
            )
        )
        load(sources, world.location, CAMPAIGN, SECOND_RUN, [world.loner])
    state_path = f"{world.location}/data/0000000001"
    scans = [
        line
        for line in "\n".join(plans).splitlines()
        if "FileScan" in line and state_path in line
    ]
    assert len(scans) > 8 and all(
        f"EqualTo(sponsor_id,{world.loner})" in scan for scan in scans
    )


def test_case_file_refreshes_and_reports_only_requested_user(
    world, sources_of, tmp_path, spark
):
    late_order = add_late_arriving_order(world)
    user_id = world.extract[world.loner]["user_id"]
    case = publish_case_file(
        sources_of(world.extract),
        world.location,
        tmp_path / "case",
        CAMPAIGN,
        SECOND_RUN,
        user_id=user_id,
    )
    assert rows(
        case.table(CASE_TRACKINGS),
        "order_id",
        "tier",
        "is_current",
        "half",
        "award_created_at",
    ) == {
        (world.lone_order, "TIER1_EXT", False, None, None): 1,
        (world.lone_order, "TIER1", True, "FIRST", SECOND_RUN): 1,
        (late_order, "TIER1", True, "FIRST", SECOND_RUN): 1,
    }
    for report in (AUDIT_REPORT, STATUS_SCREEN):
        assert rows(case.table(report), "order_id") == {
            (world.lone_order,): 1,
            (late_order,): 1,
        }
    assert case.table(PENDING_SECOND_HALVES).isEmpty()
    written_df = spark.read.schema("sponsor_id long").parquet(
        f"{world.location}/data/0000000002-*/trackings/*"
    )
    assert rows(written_df) == {(world.loner,): 3}


def test_inactive_partition_is_rewritten_only_when_a_row_is_reactivated(
    sources_of, location
):
    extract = Extract()
    spring_sponsor = extract.sponsor()
    autumn_sponsor = extract.sponsor(at(200))
    orders = [
        extract.customer_order(sponsor, at(day))
        for sponsor, day in (
            (spring_sponsor, 20),
            (autumn_sponsor, 220),
            (autumn_sponsor, 221),
        )
    ]
    run_days = count(300)

    def run_load(cancelled, sponsors=None):
        for order in orders:
            extract[order]["status"] = "Cancelled" if order in cancelled else "Active"
        state = load(
            sources_of(extract), location, CAMPAIGN, at(next(run_days)), sponsors
        )
        expected = {(order, order not in cancelled, at(300)): 1 for order in orders}
        assert (
            rows(state.table(TRACKINGS), "order_id", "is_current", "first_seen_at")
            == expected
        )
        return sorted(
            path
            for path in state.folders()[
                campaign_partition_name(TRACKINGS, extract.campaign_id)
            ]
            if "Q" in path
        )

    assert run_load(cancelled=[]) == []
    spring_path, autumn_path = run_load(cancelled=orders)
    assert (
        run_load(cancelled=orders, sponsors=[spring_sponsor])
        == run_load(cancelled=orders)
        == [spring_path, autumn_path]
    )
    unchanged_path, rewritten_path = run_load(cancelled=orders[:2])
    assert unchanged_path == spring_path and rewritten_path != autumn_path
    run_load(cancelled=orders[1:2], sponsors=[spring_sponsor])
    assert spring_path not in run_load(cancelled=orders[:2])


def test_invalid_values_are_counted_during_write(
    first_run, sources_of, spark, location
):
    sources = sources_of(first_run.extract)
    awards = first_run.state.table(AWARDS)
    staged = StagedSnapshot(spark, location)
    valid_write = append_state_rows(staged, AWARDS, awards)
    with measured(spark) as metrics:
        require_consistent(valid_write, staged, sources, FULL_SCOPE)
    assert (
        metrics.read_from(location) == 2 * awards.count()
    ), "only the natural key and the campaign are read again"
    for name, value, constraint in (
        ("half", "THIRD", "ALLOWED_VALUE"),
        ("created_at", None, "NOT_NULL"),
    ):
        invalid_df = awards.filter("half = 'FIRST'").withColumn(
            name, F.lit(value).cast(awards.schema[name].dataType)
        )
        with pytest.raises(
            ConstraintViolationError, match=f"{constraint} {name} in 3 row"
        ):
            require_consistent(
                append_state_rows(staged, AWARDS, invalid_df),
                staged,
                sources,
                FULL_SCOPE,
            )
