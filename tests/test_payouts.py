"""Test the payout list on hand-calculated variations of a baseline sponsor who is owed a second-half bonus."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.extracts import Extract
from tests.support import index_by, rows
from tierline.plans.payouts import SecondHalves

TODAY = date(2026, 4, 15)


def make_timestamp(month, day, *time_parts):
    return datetime(2026, month, day, *time_parts)


class PayoutScenario:
    """A sponsor joins on 1 January and earns tier 1 on the 5th; both members pay to enrol and renew a month later."""

    def __init__(self, extract: Extract):
        self.extract = extract
        self.sponsor = extract.sponsor(
            make_timestamp(1, 1),
            user_id=extract.user(first_name="Pat", user_name="pat"),
        )
        self.first_half = extract.entry(self.sponsor, 105, make_timestamp(1, 5), 75)
        for day in (3, 5):
            self.order = extract.customer_order(self.sponsor, make_timestamp(1, day))
            extract.charge(
                "Enrollment Elite", make_timestamp(1, day), 249, order_id=self.order
            )
            self.renewal = extract.charge(
                "Membership™ Elite",
                make_timestamp(2, day),
                "119.97",
                order_id=self.order,
            )

    def edit(self, row_id, **updates):
        self.extract[row_id].update(updates)

    def refund(self, timestamp, amount):
        self.extract.charge("Refund", timestamp, amount, order_id=self.order)

    def pay_for_a_stranger(self):
        """Charge the renewal to the second member's card, but link it to an unsponsored customer's order."""
        member_user_id = self.extract[self.extract[self.order]["customer_id"]][
            "user_id"
        ]
        card_owner = self.extract.promoter(
            self.sponsor, user_id=member_user_id, enroll_ts=make_timestamp(1, 5)
        )
        self.edit(
            self.renewal,
            promoter_id=card_owner,
            order_id=self.extract.order(self.extract.account(), make_timestamp(1, 1)),
        )

    def pay_and_reverse(self, timestamp, amount=75):
        self.post(
            111,
            make_timestamp(3, 1),
            -amount,
            reverses_id=self.post(106, timestamp, amount),
        )

    def post(self, type_code, timestamp, amount, **overrides):
        return self.extract.entry(
            self.sponsor, type_code, timestamp, amount, **overrides
        )


# Case name -> (scenario mutation, expected result). The result is the earned date, the hold reason, or None for no claim.
CASES = {
    "plain": (lambda c: None, date(2026, 2, 5)),
    "renewal at the last moment": (
        lambda c: c.edit(c.renewal, created_ts=make_timestamp(2, 19, 23, 59)),
        date(2026, 2, 19),
    ),
    "renewal at the deadline": (
        lambda c: c.edit(c.renewal, created_ts=make_timestamp(2, 20)),
        None,
    ),
    "renewal on day 25": (
        lambda c: c.edit(c.first_half, earned_ts=make_timestamp(1, 11)),
        "RENEWED_TOO_SOON",
    ),
    "renewal of exactly 200": (lambda c: c.edit(c.renewal, amount=Decimal(200)), None),
    "renewal of another's order": (PayoutScenario.pay_for_a_stranger, None),
    "full refund after a month": (
        lambda c: c.refund(make_timestamp(3, 5), "-119.97"),
        None,
    ),
    "full refund just too late": (
        lambda c: c.refund(make_timestamp(3, 5, 0, 0, 1), "-119.97"),
        date(2026, 2, 5),
    ),
    "partial refunds": (
        lambda c: [c.refund(make_timestamp(2, day), -110) for day in (10, 11)],
        date(2026, 2, 5),
    ),
    "unlinked reversal": (
        lambda c: c.post(113, make_timestamp(1, 6), -1, reverses_id=0),
        None,
    ),
    "earlier unlinked reversal": (
        lambda c: c.post(111, make_timestamp(1, 4), -75, reverses_id=0),
        date(2026, 2, 5),
    ),
    "admin reversal": (
        lambda c: c.post(
            40,
            make_timestamp(1, 6),
            -75,
            description="lnb error",
            reverses_id=c.first_half,
        ),
        None,
    ),
    "second half told by its text": (
        lambda c: c.post(114, make_timestamp(3, 1), 75, description="Part 2 of LNB1"),
        None,
    ),
    "second half of another tier": (
        lambda c: c.post(108, make_timestamp(2, 10), 75),
        date(2026, 2, 5),
    ),
    "paid on day 29 and reversed": (
        lambda c: c.pay_and_reverse(make_timestamp(2, 3, 23, 59)),
        date(2026, 2, 5),
    ),
    "paid on day 30 and reversed": (
        lambda c: c.pay_and_reverse(make_timestamp(2, 4)),
        "ALREADY_PAID",
    ),
    "paid on day 50 and reversed": (
        lambda c: c.pay_and_reverse(make_timestamp(2, 24, 23, 59)),
        "ALREADY_PAID",
    ),
    "paid on day 51 and reversed": (
        lambda c: c.pay_and_reverse(make_timestamp(2, 25)),
        date(2026, 2, 5),
    ),
    "other amount paid and reversed": (
        lambda c: c.pay_and_reverse(make_timestamp(2, 10), 74),
        date(2026, 2, 5),
    ),
    "two first halves": (
        lambda c: c.post(105, make_timestamp(1, 6), 75),
        "DUPLICATE_CLAIM",
    ),
    "sponsor out of standing": (
        lambda c: c.edit(c.sponsor, agent_status=None),
        "SPONSOR_INACTIVE",
    ),
    "promotion": (
        lambda c: c.edit(c.sponsor, enroll_ts=datetime(2025, 6, 1)),
        date(2026, 2, 5),
    ),
    "first half of last year": (
        lambda c: c.edit(c.first_half, earned_ts=datetime(2025, 12, 31)),
        None,
    ),
}


@pytest.fixture(scope="module")
def world(sources_of):
    extract = Extract()
    cases = {name: PayoutScenario(extract) for name in CASES}
    for name, (mutate, _) in CASES.items():
        mutate(cases[name])
    sources = sources_of(extract)
    second_halves = SecondHalves(sources, TODAY, 2026)
    payouts = second_halves.payout_list().collect()
    held_claims = index_by(second_halves.held(), "entry_id")
    return SimpleNamespace(
        extract=extract, sources=sources, cases=cases, listed=payouts, held=held_claims
    )


def find_payout(world, case_name):
    return next(
        (
            row
            for row in world.listed
            if row.entry_id == world.cases[case_name].first_half
        ),
        None,
    )


@pytest.mark.parametrize("name", CASES)
def test_first_half_yields_expected_payout_outcome(world, name):
    payout = find_payout(world, name)
    held_claim = world.held.get(world.cases[name].first_half)
    assert not (payout and held_claim)
    assert (
        payout.earned_date if payout else held_claim and held_claim.hold_reason
    ) == CASES[name][1]


def test_payout_amount_matches_first_half(world):
    row = find_payout(world, "plain")
    assert (row.amount, row.payout_type, row.earned_text) == (
        75,
        "Launch Bonus 1 - 2nd Half",
        "02/05/2026",
    )
    assert (row.sponsor_name, row.bonus_rule, row.promo_start) == (
        "Pat ",
        "Normal",
        None,
    )


def test_late_first_half_uses_preceding_week_as_promo_window(world):
    row = find_payout(world, "promotion")
    assert row.bonus_rule == "Promotion / Outside 21 days"
    assert (row.promo_start, row.promo_end) == (date(2025, 12, 29), date(2026, 1, 5))


def test_payouts_are_sorted_newest_first(world):
    assert world.listed[0] == find_payout(world, "renewal at the last moment")


def test_filters_first_halves_by_user_id(world):
    case = world.cases["plain"]
    second_halves = SecondHalves(
        world.sources, TODAY, 2026, user_id=world.extract[case.sponsor]["user_id"]
    )
    assert rows(second_halves.first_halves, "entry_id") == {(case.first_half,): 1}
