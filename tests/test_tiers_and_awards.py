"""Test the bonus rules against hand-computed cases. Cases share one extract, each with its own sponsor."""

from types import SimpleNamespace

import pytest

from tests.extracts import APP, BASIC, CAMPAIGN, ELITE, Extract, at
from tests.support import index_by
from tierline.operators.renewals import build_order_renewals
from tierline.plans.standings import Standings
from tierline.rules import BonusRules

LABELS = {"1": "TIER1", "E": "TIER1_EXT", "2": "TIER2", "3": "TIER3", "N": "NO_TIER"}

# (order times in hours from cycle start, expected tier labels, number of first-half awards)
TIER_CASES = {
    "full ladder": ((24, 48, 72, 96, 120, 144), "112233", 3),
    "tier 3 has no cap": ((24, 48, 72, 96, 120, 144, 264, 265), "1122333N", 3),
    "limits are inclusive": ((0, 168, 200, 336, 400, 504), "112233", 3),
    "equal times": ((24,) * 6, "112233", 3),
    "half of tier 3": ((24, 48, 72, 96, 120), "11223", 2),
    "half of tier 2": ((24, 48, 72, 217), "112N", 1),
    "just misses tier 1": ((0, 169), "EE", 1),
    "extension has no cap and opens nothing": ((24, 240, 250, 336, 337), "EEEEN", 1),
    "lone order": ((24,), "E", 0),
    "too late": ((360, 400), "NN", 0),
}

# (recruit field overrides or None for a referred customer, order field overrides, expected rejection reason)
ELIGIBILITY_CASES = {
    "plain recruit": ({}, {}, None),
    "unknown standing passes": ({"active": None, "free_type": None}, {}, None),
    "standing comes before product": (
        {"active": 2},
        {"product_code": APP},
        "PROMOTER_INACTIVE",
    ),
    "free position": ({"free_type": 3}, {}, "PROMOTER_FREETYPE"),
    "unknown status fails": ({}, {"status": None}, "ORDER_STATUS"),
    "case and padding are ignored": ({}, {"status": "ACTIVE  "}, None),
    "a leading space is not": ({}, {"status": " Active"}, "ORDER_STATUS"),
    "excluded product": ({}, {"product_code": APP}, "EXCLUDED_PRODUCT"),
    "product not for recruits": ({}, {"product_code": BASIC}, "PROMOTER_PRODUCT"),
    "recruits may use coupons": ({}, {"promo_coupon": True, "is_elite": False}, None),
    "first of several flags": (
        {},
        {"free_commission": True, "promo_price": True},
        "FREE_COMMISSION",
    ),
    "plain customer": (None, {}, None),
    "product not for customers": (None, {"product_code": ELITE}, "CUSTOMER_PRODUCT"),
    "unknown elite flag fails": (None, {"is_elite": None}, "NOT_ELITE"),
    "customer with a coupon": (None, {"promo_coupon": True}, "PROMO_COUPON"),
    "customer with a lasting coupon": (
        None,
        {"permanent_promo_coupon": True},
        "PERMANENT_PROMO_COUPON",
    ),
    "flagged customer": (None, {"dag_customer": True}, "DAG_CUSTOMER"),
    "promotional price": (None, {"promo_price": True}, "PROMO_PRICE"),
}

# (successful payment times in days after an order placed at 09:00, expected calendar days to renewal)
RENEWAL_CASES = {
    "same day": ((0.5,), None),
    "just after midnight": ((0.626,), 1),
    "last allowed day": ((44.6,), 44),
    "one day late": ((44.7,), None),
    "second payment counts": ((0, 30), 30),
    "first payment is preferred": ((5, 30), 5),
    "third payment never counts": ((0, 0, 30), None),
    "no payment": ((), None),
}

# Renewal flags of the six participants who fill all three tiers -> number of second-half awards.
SECOND_HALF_CASES = {"111111": 3, "111110": 2, "111011": 1, "011111": 0}


@pytest.fixture(scope="module")
def world(sources_of):
    extract, cases = Extract(), {}
    for name, (hours, _, _) in TIER_CASES.items():
        sponsor = extract.sponsor()
        cases[name] = sponsor, [
            extract.recruit_order(sponsor, at(hours=hour)) for hour in hours
        ]
    for name, (recruit_overrides, order_overrides, _) in ELIGIBILITY_CASES.items():
        if recruit_overrides is None:
            cases[name] = extract.customer_order(
                extract.sponsor(), at(1), **order_overrides
            )
        else:
            cases[name] = extract.recruit_order(
                extract.sponsor(), at(1), recruit_overrides, **order_overrides
            )
    for name, (days, _) in RENEWAL_CASES.items():
        cases[name] = extract.order(extract.account(), at(0))
        extract.payment(cases[name], 2, status="FAILED")
        extract.payment(cases[name], 3, reverted=True)
        for day in days:
            extract.redeliver("recurring_payments", extract.payment(cases[name], day))
    for pattern in SECOND_HALF_CASES:
        cases[pattern] = extract.sponsor()
        for day, renewal_flag in enumerate(pattern):
            extract.payment(
                extract.customer_order(cases[pattern], at(day)),
                30 if renewal_flag == "1" else 50,
            )

    for name, earlier_order_count in (("twins", 0), ("split twins", 1)):
        cases[name] = sponsor = extract.sponsor()
        for _ in range(earlier_order_count):
            extract.customer_order(sponsor, at(1))
        account = extract[extract.recruit_order(sponsor, at(2))]["customer_id"]
        extract[account]["sponsor_user_id"] = extract[sponsor]["user_id"]

    sponsor = extract.sponsor()
    cases["outside"] = [
        extract.customer_order(sponsor, at(microseconds=-1)),
        extract.customer_order(sponsor, at(21, microseconds=1)),
        extract.customer_order(sponsor, at(1), order_ts=None),
        extract.customer_order(extract.sponsor(tier1_end=None), at(1)),
        extract.order(
            extract.account(
                extract[sponsor]["user_id"], sponsor_user_id=extract[sponsor]["user_id"]
            ),
            at(1),
        ),
    ]
    account = extract[extract.customer_order(sponsor, at(1), status="Cancelled")][
        "customer_id"
    ]
    cases["later orders"] = [extract.order(account, at(day)) for day in (2, 3)]

    sources = sources_of(extract)
    standings = Standings(sources, CAMPAIGN)
    return SimpleNamespace(
        sources=sources,
        cases=cases,
        candidates=standings.candidates.collect(),
        tiers=standings.tiers.collect(),
        awards=index_by(standings.awards, "sponsor_id", "award_tier", "half"),
        renewals=index_by(
            build_order_renewals(sources.orders, sources.payments), "order_id"
        ),
    )


def get_earned_tiers(world, sponsor, half):
    return sorted(
        tier
        for award_sponsor, tier, award_half in world.awards
        if (award_sponsor, award_half) == (sponsor, half)
    )


def get_tracking_row(world, order):
    (row,) = (row for row in world.tiers if row.order_id == order)
    return row


@pytest.mark.parametrize("name", TIER_CASES)
def test_assigns_tier_labels_and_first_half_awards(world, name):
    (sponsor, orders), (_, labels, award_count) = world.cases[name], TIER_CASES[name]
    assert [get_tracking_row(world, order).tier for order in orders] == [
        LABELS[label] for label in labels
    ]
    assert (
        get_earned_tiers(world, sponsor, "FIRST")
        == ["TIER1", "TIER2", "TIER3"][:award_count]
    )


def test_tier_boundaries_match_closing_order_timestamps(world):
    row = get_tracking_row(world, world.cases["half of tier 3"][1][0])
    assert (row.tier1_end, row.ext_end) == (at(2), at(14))
    assert (row.tier2_start, row.tier2_end, row.tier3_start, row.tier3_end) == (
        at(2),
        at(4),
        at(4),
        None,
    )


def test_only_extension_rows_use_extension_close_as_tier1_end(world):
    sponsor, orders = world.cases["extension has no cap and opens nothing"]
    assert [
        get_tracking_row(world, order).tier1_end for order in (orders[0], orders[-1])
    ] == [at(10), at(7)]
    award = world.awards[sponsor, "TIER1", "FIRST"]
    assert (award.participants, award.via_extension) == (4, True)


@pytest.mark.parametrize("name", ELIGIBILITY_CASES)
def test_rejection_reason_is_first_failing_rule(world, name):
    (candidate,) = (
        row for row in world.candidates if row.order_id == world.cases[name]
    )
    assert (candidate.reason, candidate.is_eligible) == (
        ELIGIBILITY_CASES[name][2],
        ELIGIBILITY_CASES[name][2] is None,
    )


def test_candidates_exclude_out_of_cycle_and_self_sponsored_orders(world):
    assert not {row.order_id for row in world.candidates} & set(world.cases["outside"])


def test_only_first_qualifying_order_per_participant_counts(world):
    second, third = world.cases["later orders"]
    assert {row.order_id for row in world.tiers} & {second, third} == {second}


def test_single_order_counted_as_both_promoter_and_customer_closes_tier(world):
    assert get_earned_tiers(world, world.cases["twins"], "FIRST") == ["TIER1"]


def test_second_row_of_double_counted_closing_order_has_no_tier(world):
    closing_order_rows = [
        row
        for row in world.tiers
        if row.sponsor_id == world.cases["split twins"] and row.order_ts == at(2)
    ]
    assert {row.candidate_type: row.tier for row in closing_order_rows} == {
        "PROMOTER": "TIER1",
        "CUSTOMER": "NO_TIER",
    }


@pytest.mark.parametrize("name", RENEWAL_CASES)
def test_renewal_is_one_of_first_two_successful_payments(world, name):
    row, (days, renewal_day) = world.renewals[world.cases[name]], RENEWAL_CASES[name]
    assert (row.renewal_days, row.has_renewal, row.good_payments) == (
        renewal_day,
        renewal_day is not None,
        len(days),
    )


@pytest.mark.parametrize("pattern", SECOND_HALF_CASES)
def test_second_half_award_requires_all_lower_tier_pairs_to_renew(world, pattern):
    assert (
        get_earned_tiers(world, world.cases[pattern], "SECOND")
        == ["TIER1", "TIER2", "TIER3"][: SECOND_HALF_CASES[pattern]]
    )


def test_window_length_is_configurable(world):
    sponsor, _ = world.cases["just misses tier 1"]
    tiers = Standings(
        world.sources, CAMPAIGN, BonusRules(window_days=8)
    ).tiers.collect()
    assert [row.tier for row in tiers if row.sponsor_id == sponsor] == [
        "TIER1",
        "TIER1",
    ]
