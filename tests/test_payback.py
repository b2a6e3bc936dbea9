"""Test bonus payback by cohort against hand-calculated results."""

from datetime import date

from tests.extracts import Extract, at
from tests.support import assert_same_rows
from tierline.analytics.finance import compute_cohort_payback

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def test_payback_compares_cohort_revenue_with_unreversed_bonuses(sources_of):
    extract = Extract()
    bonus_sponsor = extract.sponsor()
    later_sponsor = extract.sponsor(at(1))
    shared_order = extract.recruit_order(bonus_sponsor, at(2))
    own_order = extract.customer_order(later_sponsor, at(2))
    extract[extract[shared_order]["customer_id"]]["sponsor_user_id"] = extract[
        later_sponsor
    ]["user_id"]
    for order, day, amount in [
        (shared_order, -1, 999),
        (shared_order, 2, 20),
        (shared_order, 3, 30),
        (shared_order, 35, -5),
        (own_order, 35, 70),
    ]:
        extract.charge("Fee", at(day), amount, order_id=order)
    extract.entry(bonus_sponsor, 109, at(-1), 90)
    extract.entry(bonus_sponsor, 105, at(3), 80)
    extract.entry(
        bonus_sponsor,
        112,
        at(9),
        -60,
        reverses_id=extract.entry(bonus_sponsor, 107, at(8), 60),
    )
    expected = [
        (MARCH, 1, MARCH, 1, 50, 80, -30),
        (MARCH, 1, APRIL, 0, -5, 0, -35),
        (MARCH, 0, APRIL, 1, 70, 0, 70),
    ]
    assert_same_rows(compute_cohort_payback(sources_of(extract)).collect(), expected)
