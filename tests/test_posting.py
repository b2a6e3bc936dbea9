"""Test that ledger jobs post and pay each entry exactly once."""

from collections import Counter
from copy import deepcopy
from datetime import datetime, timedelta

import pytest

from tests.awkward import EdgeCaseExtract
from tests.extracts import CAMPAIGN, Extract, at
from tests.support import Crash, index_by, crash, ids, rows
from tierline.errors import SourceSchemaError
from tierline.operators.ledger import RESERVED_ID_START
from tierline.plans.books import LEDGER, SETTLED_ENTRIES
from tierline.plans.legacy import (
    HELD_POSTINGS,
    PROMOTERS,
    backfill_first_halves,
    post_first_halves,
)
from tierline.plans.load import load
from tierline.plans.pay_day import PAYMENTS, run_payouts
from tierline.plans.posting import audit_links, post_awards, reverse_cancelled
from tierline.plans.state import AWARDS
from tierline.sources.store import StagedSnapshot, Snapshot

RUN_TIME = at(60)


def add_recruit_orders(extract, sponsor, days=(1, 2), **overrides):
    return [extract.recruit_order(sponsor, at(day), **overrides) for day in days]


def test_each_award_gets_one_ledger_entry(sources_of, location, tmp_path, spark):
    extract = Extract()
    (
        mixed,
        elite,
        paid_manually,
        paid_and_reversed,
        unlinked_reversal,
        paid_before_cycle,
    ) = (extract.sponsor() for _ in range(6))
    add_recruit_orders(extract, mixed, days=(1, 2, 3, 4))
    for order in add_recruit_orders(
        extract, elite, recruit={"rank_level": 3}
    ) + add_recruit_orders(extract, paid_manually):
        extract.payment(order, 30)
    for sponsor in (paid_and_reversed, unlinked_reversal, paid_before_cycle):
        add_recruit_orders(extract, sponsor)
    extract.entry(unlinked_reversal, 105, at(3), 30)
    extract.entry(unlinked_reversal, 111, at(4), -5, reverses_id=0)
    extract.entry(paid_before_cycle, 105, at(-200), 55)
    manual_entry = extract.entry(paid_manually, 105, at(3), 55)
    extract.entry(
        paid_and_reversed,
        111,
        at(4),
        -30,
        reverses_id=extract.entry(paid_and_reversed, 105, at(3), 30),
    )
    extract[107]["mixed_amount"] = None
    sources = sources_of(extract)
    load(sources, location, CAMPAIGN, RUN_TIME)

    outcomes = index_by(
        post_awards(sources, location, CAMPAIGN, RUN_TIME),
        "sponsor_id",
        "award_tier",
        "half",
    )
    assert {
        award: (row.outcome, row.type_code, row.amount)
        for award, row in outcomes.items()
    } == {
        (mixed, "TIER1", "FIRST"): ("POSTED", 105, 30),
        (mixed, "TIER2", "FIRST"): ("NO_RATE", 107, None),
        (elite, "TIER1", "FIRST"): ("POSTED", 105, 80),
        (elite, "TIER1", "SECOND"): ("POSTED", 106, 80),
        (paid_manually, "TIER1", "FIRST"): ("LINKED", 105, 55),
        (paid_manually, "TIER1", "SECOND"): ("POSTED", 106, 55),
        (paid_and_reversed, "TIER1", "FIRST"): ("REVERSED", 105, 30),
        (unlinked_reversal, "TIER1", "FIRST"): ("REVERSED", 105, 30),
        (paid_before_cycle, "TIER1", "FIRST"): ("POSTED", 105, 30),
    }
    assert outcomes[paid_manually, "TIER1", "FIRST"].entry_id == manual_entry

    extract[107]["mixed_amount"] = 60
    rerun_df = post_awards(sources_of(extract), location, CAMPAIGN, at(61))
    assert rows(rerun_df, "sponsor_id", "award_tier", "outcome") == {
        (mixed, "TIER2", "POSTED"): 1
    }
    snapshot = Snapshot(spark, location)
    ledger = index_by(snapshot.table(LEDGER), "entry_id")
    awards = index_by(snapshot.table(AWARDS), "ledger_entry_id")
    assert (len(ledger), len(awards)) == (6 + 6, 9)
    assert all(
        ledger[entry].promoter_id == award.sponsor_id for entry, award in awards.items()
    )

    assert audit_links(location, snapshot.table(LEDGER), tmp_path / "own").passed
    restored_audit = audit_links(
        location,
        sources.ledger.filter(f"entry_id != {manual_entry}"),
        tmp_path / "restored",
    )
    assert not restored_audit.passed
    assert rows(restored_audit.broken, "outcome", "matched_entry_id") == {
        ("POSTED", None): 6,
        ("LINKED", manual_entry): 1,
    }


def test_awards_are_posted_once_per_cycle_across_campaigns(sources_of, location):
    extract = Extract()
    same_cycle = extract.sponsor()
    new_cycle = extract.sponsor()
    add_recruit_orders(extract, same_cycle)
    add_recruit_orders(extract, new_cycle, days=(1, 2, 41, 42))
    load(sources_of(extract), location, CAMPAIGN, at(30))
    first_run = index_by(
        post_awards(sources_of(extract), location, CAMPAIGN, at(30)), "sponsor_id"
    )

    extract[new_cycle]["tier1_start"] = at(40)
    next_campaign = extract.campaign("FOLLOWING")
    load(sources_of(extract), location, next_campaign, RUN_TIME)
    second_run = index_by(
        post_awards(sources_of(extract), location, next_campaign, RUN_TIME),
        "sponsor_id",
    )
    assert (second_run[same_cycle].outcome, second_run[same_cycle].entry_id) == (
        "LINKED",
        first_run[same_cycle].entry_id,
    )
    assert second_run[new_cycle].outcome == "POSTED"


def test_bonus_is_reversed_once_when_cancellations_invalidate_qualifying_pair(
    sources_of, location, spark
):
    extract = Extract()
    order_cancelled, recruit_left, replaced, never_earned, suspended = sponsors = [
        extract.sponsor() for _ in range(5)
    ]
    bonuses = {sponsor: extract.entry(sponsor, 105, at(3), 80) for sponsor in sponsors}
    second_half = extract.entry(order_cancelled, 106, at(35), 80)
    extract.entry(order_cancelled, 105, at(-100), 80)
    extract[add_recruit_orders(extract, order_cancelled)[0]]["status"] = "CANCELLED "
    add_recruit_orders(extract, recruit_left, recruit={"active": 2})
    extract[add_recruit_orders(extract, replaced, days=(1, 2, 3))[0]]["status"] = (
        "Cancelled"
    )
    add_recruit_orders(extract, never_earned, days=(1,), status="Cancelled")
    add_recruit_orders(extract, suspended, status="Suspended")
    sources = sources_of(extract)

    reversals_df = reverse_cancelled(sources, location, RUN_TIME)
    reversed_entries = (bonuses[order_cancelled], second_half, bonuses[recruit_left])
    expected = {(entry, 111, -80, 1): 1 for entry in reversed_entries}
    assert rows(reversals_df, "reverses_id", "type_code", "amount", "kind") == expected
    assert reverse_cancelled(sources, location, at(61)).isEmpty()
    assert len(index_by(Snapshot(spark, location).table(LEDGER), "entry_id")) == 7 + 3


def test_reversal_requires_early_cancellation_between_bonus_and_run_time(
    sources_of, location
):
    extract, sponsors = Extract(), {}
    for day in (2.5, 20, 45, 46, 400):
        sponsors[day] = extract.sponsor()
        extract.entry(sponsors[day], 105, at(3), 80)
        extract[add_recruit_orders(extract, sponsors[day])[0]].update(
            status="Cancelled", status_ts=at(day)
        )
    assert rows(
        reverse_cancelled(sources_of(extract), location, at(30)), "promoter_id"
    ) == {(sponsors[20],): 1}
    assert rows(
        reverse_cancelled(sources_of(extract), location, at(500)), "promoter_id"
    ) == {(sponsors[45],): 1}


def test_posting_merges_source_ledger_changes_and_rejects_id_conflicts(
    sources_of, location, spark
):
    extract = Extract()
    early, other, late = (extract.sponsor() for _ in range(3))
    add_recruit_orders(extract, early)
    add_recruit_orders(extract, other)
    residual_entry = extract.entry(early, 10, at(1), 5, paid=False)
    posted = index_by(
        post_first_halves(sources_of(extract), location, RUN_TIME), "promoter_id"
    )

    extract.entry(early, 10, at(60.5), 7, entry_id=residual_entry + 1)
    extract.entry(early, 105, RUN_TIME, 30, entry_id=posted[early].entry_id, paid=True)
    extract[residual_entry]["paid"] = True
    add_recruit_orders(extract, late)
    assert rows(
        post_first_halves(sources_of(extract), location, at(61)), "promoter_id"
    ) == {(late,): 1}
    expected = [
        (early, 5, True),
        (early, 7, None),
        (early, 30, True),
        (other, 30, False),
        (late, 30, False),
    ]
    assert rows(
        Snapshot(spark, location).table(LEDGER), "promoter_id", "amount", "paid"
    ) == Counter(expected)

    extract.entry(late, 10, at(61), 9, entry_id=posted[other].entry_id)
    with pytest.raises(SourceSchemaError, match=str(posted[other].entry_id)):
        post_first_halves(sources_of(extract), location, at(62))


def test_entry_without_rate_is_held_once_and_excluded_from_ledger(
    sources_of, location, spark
):
    extract = Extract()
    extract[105]["mixed_amount"] = None
    add_recruit_orders(extract, extract.sponsor())
    posted_df = post_first_halves(sources_of(extract), location, RUN_TIME)
    assert rows(posted_df, "window_name", "amount") == {("TIER1_EXT", None): 1}
    assert post_first_halves(sources_of(extract), location, at(61)).isEmpty()
    snapshot = Snapshot(spark, location)
    assert (snapshot.table(HELD_POSTINGS).count(), snapshot.table(LEDGER).count()) == (
        1,
        0,
    )


def test_payout_run_settles_due_entries_once_and_recovers_from_crash(
    sources_of, location, spark, monkeypatch
):
    extract = Extract()
    sponsor = extract.sponsor()
    inactive = extract.promoter(agent_status=None)
    zero_balance = extract.promoter()
    unknown = 1
    extract.entry(sponsor, 105, at(3), 80, paid=True)
    for order in add_recruit_orders(extract, sponsor):
        extract.charge(
            "Enrollment Elite", extract[order]["order_ts"], 250, order_id=order
        )
        extract.charge("Membership™ Elite", at(33), 130, order_id=order)
    for promoter, day, amount in (
        (sponsor, 56, -5),
        (sponsor, 57, 1000),
        (inactive, 1, 9),
        (unknown, 1, 9),
    ):
        extract.entry(promoter, 10, at(day), amount)
    extract.entry(zero_balance, 10, at(59), 0, payment_ts=RUN_TIME)
    sources = sources_of(extract)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(StagedSnapshot, "publish", crash)
        run_payouts(sources, location, RUN_TIME, RUN_TIME.year)
    unpaid = [
        (inactive, 1, 0, 9, "INACTIVE"),
        (zero_balance, 1, 0, 0, "CARRIED"),
        (unknown, 1, 0, 9, "UNKNOWN_PROMOTER"),
    ]
    assert rows(run_payouts(sources, location, RUN_TIME, RUN_TIME.year)) == Counter(
        [(sponsor, 2, 1, 75, "PAID"), *unpaid]
    )
    assert rows(run_payouts(sources, location, RUN_TIME, RUN_TIME.year)) == Counter(
        unpaid
    )
    snapshot = Snapshot(spark, location)
    (payment,) = snapshot.table(PAYMENTS).collect()
    settled = rows(snapshot.table(SETTLED_ENTRIES), "payment_id", "amount")
    assert settled == {(payment.payment_id, 80): 1, (payment.payment_id, -5): 1}
    assert rows(snapshot.table(LEDGER).filter("paid"), "type_code") == {
        (105,): 1,
        (106,): 1,
        (10,): 1,
    }


def test_legacy_job_posts_for_changed_promoters_and_recovers_from_crash(
    sources_of, location, spark, monkeypatch
):
    extract = Extract()
    regular, extended, over_threshold, unchanged = (extract.sponsor() for _ in range(4))
    for sponsor, days in (
        (regular, (1, 2)),
        (extended, (1, 10)),
        (over_threshold, (1, 2)),
        (unchanged, (1, 2)),
    ):
        add_recruit_orders(extract, sponsor, days)
    extract.customer_order(over_threshold, at(3))
    extract.entry(regular, 10, at(1), 5, reverses_id=RESERVED_ID_START + 8)
    changed_df = ids(
        spark,
        "promoter_id",
        extract.promoter(regular, enroll_ts=at(50)),
        extended,
        over_threshold,
    )
    sources = sources_of(extract)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(StagedSnapshot, "publish", crash)
        post_first_halves(sources, location, RUN_TIME, changed_df)
    posted_df = post_first_halves(sources, location, RUN_TIME, changed_df)
    assert set(rows(posted_df, "promoter_id", "window_name")) == {
        (regular, "TIER1"),
        (extended, "TIER1_EXT"),
    }
    assert post_first_halves(sources, location, RUN_TIME, changed_df).isEmpty()

    snapshot = Snapshot(spark, location)
    new_entries = rows(
        snapshot.table(LEDGER).filter("type_code = 105"),
        "entry_id",
        "amount",
        "paid",
        "created_ts",
        "payment_ts",
    )
    assert new_entries == {
        (RESERVED_ID_START + offset, 30, False, RUN_TIME, at(64)): 1
        for offset in (9, 10)
    }
    expected = deepcopy(extract)
    expected[regular].update(tier2_start=RUN_TIME)
    expected[extended].update(tier2_start=at(-30), tier3_start=at(-30))
    assert rows(snapshot.table(PROMOTERS)) == Counter(
        tuple(row.values()) for row in expected.rows["promoters"]
    )


def test_legacy_job_boundary_conditions(sources_of, location):
    extract = Extract()
    extract[105]["mixed_amount"] = 0
    zero_rate, at_cooldown_limit, past_cooldown, paid_twice = (
        extract.sponsor() for _ in range(4)
    )
    add_recruit_orders(extract, zero_rate)
    entry_ages = {
        at_cooldown_limit: [120],
        past_cooldown: [120.000001],
        paid_twice: [600, 900],
    }
    for sponsor, seconds_ago in entry_ages.items():
        add_recruit_orders(extract, sponsor, days=(8, 9, 15, 16))
        for seconds in seconds_ago:
            extract.entry(sponsor, 105, RUN_TIME - timedelta(seconds=seconds), 80)
    posted_df = post_first_halves(sources_of(extract), location, RUN_TIME)
    expected = {
        (zero_rate, "TIER1_EXT"): 1,
        (past_cooldown, "TIER2"): 1,
        (past_cooldown, "TIER3"): 1,
    }
    assert rows(posted_df, "promoter_id", "window_name") == expected


class ReferenceLegacyAwardJob:
    """Pure-Python reference for the legacy award job, run on an extract's rows for one sponsor and time per call."""

    def __init__(self, extract: Extract):
        self.extract, self.posted = deepcopy(extract), []
        self.rows = self.extract.rows
        self.users = {row["user_id"] for row in self.rows["user_profiles"]}
        self.orders = [
            order | self.extract[order["customer_id"]]
            for order in self.rows["member_orders"]
            if (order["status"] or "").rstrip().lower() == "active"
            and not (
                order["free_commission"]
                or order["dag_customer"]
                or order["promo_price"]
            )
        ]

    def window(self, sponsor, now, window_start, window_end, excluded=()):
        """Return the selected recruits, their active count, the customer order count and the rate column name."""
        if window_start is None or window_end is None:
            return [], 0, 0, None

        def get_qualifying_orders(recruit):
            recruit_orders = [
                order for order in self.orders if order["user_id"] == recruit["user_id"]
            ]
            return [
                order
                for order in recruit_orders
                if order["product_code"] in (20, 23, 25, 26, 27, 28)
            ]

        def is_full_price(order):
            return not (order["promo_coupon"] or order["permanent_promo_coupon"])

        recruits = [
            row
            for row in self.rows["promoters"]
            if row["sponsor_id"] == sponsor["promoter_id"]
            and window_start <= row["enroll_ts"] <= min(window_end, now)
            if row["user_id"] in self.users
            and self.extract[row["user_id"]]["special_code"] is None
            if not row["free_type"]
            and row not in excluded
            and get_qualifying_orders(row)
        ]
        selected = sorted(
            recruits, key=lambda row: (row["enroll_ts"], row["promoter_id"])
        )[:2]
        customer_order_count = sum(
            window_start <= order["order_ts"] < window_end and order["order_ts"] <= now
            for order in self.orders
            if order["sponsor_user_id"] == sponsor["user_id"] != order["user_id"]
            if order["order_ts"]
            and order["product_code"] == 20
            and order["is_elite"]
            and is_full_price(order)
        )
        elite_count = customer_order_count + sum(
            row["rank_level"] == 3
            and any(map(is_full_price, get_qualifying_orders(row)))
            for row in selected
        )
        active_count = sum(row["active"] == 1 for row in selected)
        return (
            selected,
            active_count,
            customer_order_count,
            "elite_amount" if elite_count >= 2 else "mixed_amount",
        )

    def call(self, sponsor, now):
        start1, start2, start3 = (sponsor[f"tier{level}_start"] for level in (1, 2, 3))
        tier1 = self.window(sponsor, now, start1, sponsor["tier1_end"])
        tier1_ext = self.window(
            sponsor, now, start1, start1 and start1 + timedelta(days=14)
        )
        tier2 = self.window(sponsor, now, start2, sponsor["tier2_end"], tier1[0])
        tier3 = self.window(
            sponsor, now, start3, sponsor["tier3_end"], tier1[0] + tier2[0]
        )

        def get_entry_times(type_code, start):
            entries = [
                row
                for row in self.rows["commission_ledger"]
                if row["promoter_id"] == sponsor["promoter_id"]
            ]
            timestamps = [
                row["created_ts"] for row in entries if row["type_code"] == type_code
            ]
            return [ts for ts in timestamps if start and ts >= start]

        def post_entry(type_code, window_name, window, **sponsor_updates):
            self.posted.append(
                (
                    sponsor["promoter_id"],
                    type_code,
                    window_name,
                    self.extract[type_code][window[3]],
                    now,
                )
            )
            self.extract.entry(sponsor["promoter_id"], type_code, now, 0)
            sponsor.update(sponsor_updates)

        if not get_entry_times(105, start1):
            if sum(tier1[1:3]) == 2 and (self.extract[105][tier1[3]] or 0) > 0:
                post_entry(105, "TIER1", tier1, tier2_start=now)
            elif sum(tier1_ext[1:3]) == 2:
                backdated_start = now - timedelta(days=90)
                post_entry(
                    105,
                    "TIER1_EXT",
                    tier1_ext,
                    tier2_start=backdated_start,
                    tier3_start=backdated_start,
                )
        cooldown_elapsed = [
            ts < now - timedelta(minutes=2) for ts in get_entry_times(105, start1)
        ] == [True]
        if (
            sum(tier2[1:3]) == 2
            and cooldown_elapsed
            and not get_entry_times(107, start2)
        ):
            post_entry(107, "TIER2", tier2, tier3_start=now)
        if (
            tier3[1:3] == (2, 0)
            and min(get_entry_times(107, start2), default=datetime.max) <= now
            and not get_entry_times(109, start3)
        ):
            post_entry(109, "TIER3", tier3)

    def replay(self):
        promoters = {row["promoter_id"]: row for row in self.rows["promoters"]}
        events = {
            (row["enroll_ts"], row[id_col])
            for row in promoters.values()
            for id_col in ("promoter_id", "sponsor_id")
        }
        for now, promoter_id in sorted(
            event for event in events if event[1] in promoters
        ):
            self.call(promoters[promoter_id], now)


def test_backfill_matches_replaying_legacy_job_at_each_enrollment(
    sources_of, location, spark
):
    extract = EdgeCaseExtract(seed=3, sponsors=150)
    add_recruit_orders(extract, extract.sponsor(), days=range(1, 7))
    reference = ReferenceLegacyAwardJob(extract)
    reference.replay()
    assert {window_name for _, _, window_name, _, _ in reference.posted} == {
        "TIER1",
        "TIER1_EXT",
        "TIER2",
        "TIER3",
    }

    sources = sources_of(extract)
    posted_df = backfill_first_halves(sources, location)
    assert rows(
        posted_df, "promoter_id", "type_code", "window_name", "amount", "earned_ts"
    ) == Counter(reference.posted)
    promoters_df = Snapshot(spark, location).table(PROMOTERS)
    assert rows(promoters_df) == Counter(
        tuple(row.values()) for row in reference.rows["promoters"]
    )
    assert backfill_first_halves(sources, location).isEmpty()
