"""Migration from the legacy release keeps or quarantines every row and can resume after a failure."""

import pytest

from tests.extracts import PRO, START, Extract, at
from tests.support import Crash, rows
from tierline.errors import StaleRunError
from tierline.plans import migration
from tierline.plans.load import load
from tierline.plans.migration import QUARANTINE, migrate
from tierline.plans.state import AWARDS, TRANSITIONS, find_state_violations
from tierline.sources.store import StagedSnapshot, Snapshot

WRITTEN, CUT_OVER = at(10), at(60)


def test_migration_resumes_after_crash_between_campaigns_and_reports_all_outcomes(
    sources_of, location, monkeypatch
):
    extract = Extract()
    sponsor = extract.sponsor()
    strict_campaign = extract.campaign("STRICT", excluded=(PRO,))
    first, second, third = (
        extract.customer_order(sponsor, at(day)) for day in (1, 2, 3)
    )
    extract.customer_order(extract.sponsor(), at(1))

    def add_legacy_row(order, tier, **overrides):
        account = extract[extract[order]["customer_id"]]
        defaults = {
            "promotion_id": extract.campaign_id,
            "cycle_start": at(hours=-9),
            "candidate_type": "customer ",
        }
        member_ids = {
            "sponsor_id": sponsor,
            "customer_id": account["customer_id"],
            "user_id": account["user_id"],
        }
        return extract.add(
            "stored_trackings",
            created_at=WRITTEN,
            order_id=order,
            tier=tier,
            **defaults | member_ids | overrides
        )

    expected = {
        add_legacy_row(first, "tier1 "): ("CONFIRMED", "TIER1", START, True, CUT_OVER),
        add_legacy_row(second, "TIER1", is_current=False, inactivated_at=at(20)): (
            "REVIVED",
            "TIER1",
            START,
            True,
            CUT_OVER,
        ),
        add_legacy_row(third, "TIER3"): ("RETIRED", "TIER3", START, False, WRITTEN),
        add_legacy_row(third, "NO_TIER", is_current=False): (
            "UNTOUCHED",
            "NO_TIER",
            START,
            False,
            WRITTEN,
        ),
        add_legacy_row(first, "TIER1", cycle_start=at(-1)): (
            "UNTOUCHED",
            "TIER1",
            at(-1),
            True,
            WRITTEN,
        ),
        add_legacy_row(first, "TIER1", promotion_id=strict_campaign): (
            "RETIRED",
            "TIER1",
            START,
            False,
            WRITTEN,
        ),
        None: ("ADDED", "TIER2", START, True, CUT_OVER),
    }
    expected_quarantine = {
        (add_legacy_row(first, "TIER9"), "ALLOWED_VALUE"): 1,
        (add_legacy_row(first, "TIER1", promotion_id=1), "FOREIGN_KEY"): 1,
        (add_legacy_row(second, "TIER2"), "UNIQUE"): 1,
        (add_legacy_row(second, "TIER2", cycle_start=at(hours=1)), "UNIQUE"): 1,
    }
    sources = sources_of(extract)

    def crash_on_last_campaign(*args):
        if strict_campaign in args[:3]:
            raise Crash
        return load(*args)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(migration, "load", crash_on_last_campaign)
        migrate(sources, location, CUT_OVER)
    columns = (
        "old_tracking_id",
        "outcome",
        "tier",
        "cycle_start",
        "is_current",
        "last_seen_at",
    )
    assert rows(migrate(sources, location, CUT_OVER), *columns) == {
        (key, *row): 1 for key, row in expected.items()
    }

    state = Snapshot(sources.spark, location)
    assert state.version == 3 and find_state_violations(sources, location).isEmpty()
    assert (
        rows(state.table(QUARANTINE), "tracking_id", "violation") == expected_quarantine
    )
    assert rows(state.table(AWARDS), "promotion_id", "award_tier") == {
        (extract.campaign_id, "TIER1"): 1
    }
    assert set(
        rows(
            state.table(TRANSITIONS),
            "order_id",
            "previous_tier",
            "replacement_tier",
            "created_at",
        )
    ) == {
        (second, "TIER1", None, at(20)),
        (third, "NO_TIER", "TIER3", WRITTEN),
        (third, "TIER3", "TIER2", CUT_OVER),
        (first, "TIER1", None, CUT_OVER),
    }


def test_migration_returns_no_rows_for_empty_input_and_rejects_existing_state(
    sources_of, location, tmp_path, spark
):
    sources = sources_of(Extract())
    assert migrate(sources, tmp_path / "empty", CUT_OVER).isEmpty()
    StagedSnapshot(spark, location).publish()
    with pytest.raises(StaleRunError):
        migrate(sources, location, CUT_OVER)
