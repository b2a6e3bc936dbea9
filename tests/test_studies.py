"""Test the study and report queries against hand-computed rows for five small scenarios. All names are fictional."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from tests.extracts import BASIC, CAMPAIGN, ELITE, KIT, PRO, Extract, at
from tests.support import assert_same_rows
from tierline.queries.catalog import discover_queries
from tierline.queries.period import NOW

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def expect(*expected_rows, of="*", where="true"):
    """Return a query's expected rows, the columns to select and the filter to apply before comparing."""
    return expected_rows, of.split(), where


def past_cycles(extract):
    def get_order_user(order):
        return extract[extract[extract[order]["customer_id"]]["user_id"]]

    multi_tier, extended, dual_role = (
        extract.sponsor(user_id=extract.user(user_name=name))
        for name in ("ladder", "slow", "twin")
    )
    lapsed = extract.sponsor(at(31))
    idle = extract.sponsor(datetime(2025, 6, 1))
    first, second, third, fourth = (
        extract.recruit_order(multi_tier, at(day)) for day in (1, 2, 8, 8.5)
    )
    extract.payment(first, 30)
    extract.payment(second, 44)
    get_order_user(first).update(
        first_name=" Ada", last_name="Byte ", user_name="unused"
    )
    get_order_user(second).update(first_name=" ", user_name="second")
    extract[third].update(
        is_elite=False, schedules=[{"next_payment_ts": at(40), "payment_count": 0}]
    )
    for day, overrides in (
        (1, {}),
        (9.5, {}),
        (3, {"status": "Cancelled"}),
        (4, {"product_code": KIT}),
    ):
        extract.recruit_order(extended, at(day), **overrides)
    extract[extract[extract.recruit_order(dual_role, at(1))]["customer_id"]][
        "sponsor_user_id"
    ] = extract[dual_role]["user_id"]
    extract.customer_order(lapsed, at(32))
    extract.customer_order(
        lapsed, at(33), status="Cancelled", status_ts=datetime(2026, 9, 15)
    )
    for sponsor, code, amount in (
        (multi_tier, 105, 80),
        (multi_tier, 105, 80),
        (multi_tier, 109, 240),
        (extended, 105, 30),
    ):
        extract.entry(sponsor, code, at(10), amount)

    sampled_sponsor = min(
        (multi_tier, extended, dual_role),
        key=lambda sponsor: sha256(f"{sponsor}|TIER1|FIRST".encode()).hexdigest(),
    )
    return {
        "cycle_campaigns": expect(
            *(
                (sponsor, at(21), CAMPAIGN, 1)
                for sponsor in (multi_tier, extended, dual_role)
            ),
            (lapsed, at(52), CAMPAIGN, 1),
            (idle, datetime(2025, 6, 22), None, 0),
            of="sponsor_id cycle_end code campaigns_in_force",
        ),
        "bonus_funnel": expect(
            (date(2025, 6, 1), 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (MARCH, 3, 3, 3, 3, 1, 0, 1, 0, 0, 1),
            (APRIL, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        ),
        "rejection_reasons": expect(
            *(
                (kind, "ORDER_STATUS", product, 1, 1, 1)
                for kind in ("PROMOTER", "CUSTOMER")
                for product in (PRO, None)
            ),
            *(
                ("PROMOTER", "PROMOTER_PRODUCT", product, 1, 1, 1)
                for product in (KIT, None)
            ),
            ("PROMOTER", None, None, 2, 2, 1),
            ("CUSTOMER", None, None, 1, 1, 1),
            (None, None, None, 3, 3, 2),
        ),
        "window_length_sensitivity": expect(
            *(
                (days, "TIER1", half, n, 0, 0)
                for days in (5, 7, 10, 14)
                for half, n in (("FIRST", 3), ("SECOND", 1))
            ),
            *((days, "TIER2", "FIRST", 1, 0, 0) for days in (7, 10, 14)),
            (5, "TIER2", "FIRST", 0, 0, 1),
            where="awards + gained + lost > 0",
        ),
        "rule_set_comparison": expect(
            (multi_tier, 2, 1, 2, False),
            (extended, 1, 1, 1, True),
            (dual_role, 1, 0, 1, False),
            (lapsed, 0, 0, 0, True),
            (idle, 0, 0, 0, True),
        ),
        "award_ledger_reconciliation": expect(
            (multi_tier, 1, "FIRST", 2, 160, "POSTED_REPEATEDLY"),
            (multi_tier, 1, "SECOND", 0, 0, "NOT_POSTED"),
            (multi_tier, 2, "FIRST", 0, 0, "NOT_POSTED"),
            (multi_tier, 3, "FIRST", 1, 240, "POSTED_WITHOUT_AWARD"),
            (extended, 1, "FIRST", 1, 30, "MATCHED"),
            (dual_role, 1, "FIRST", 0, 0, "NOT_POSTED"),
        ),
        "double_counted_awards": expect((dual_role, "TIER1", "FIRST", "LOST", 1)),
        "award_audit_sample": expect(
            (sampled_sponsor, "TIER1", "FIRST", 3, 1),
            (multi_tier, "TIER1", "SECOND", 1, 1),
            (multi_tier, "TIER2", "FIRST", 1, 1),
            of="sponsor_id award_tier half stratum_size draw_number",
        ),
        "unsupported_awards": expect(
            (lapsed, "TIER1", "FIRST", datetime(2026, 8, 1), 2, 2, "TIER_LOST")
        ),
        "renewed_first_tier": expect(
            ("ladder", first, 30),
            ("ladder", second, 44),
            of="sponsor_user_name order_id renewal_days",
        ),
        "sponsor_leaderboard": expect(
            (MARCH, 1, "ladder", 3, 400, 430),
            (MARCH, 2, "slow", 1, 30, 430),
            of="earned_month place user_name entries amount month_amount",
        ),
        "tracking_screen_rows": expect(
            (multi_tier, "TIER1", at(2), at(2), at(8.5), at(8.5), at(15.5)),
            (multi_tier, "TIER2", at(2), at(2), at(8.5), at(8.5), at(15.5)),
            (extended, "TIER1_EXT", at(9.5), at(9.5), at(16.5), at(14), at(21)),
            (dual_role, "TIER1", at(1), at(1), at(8), at(14), at(21)),
            (lapsed, "TIER1_EXT", at(38), at(38), at(45), at(45), at(52)),
            of="sponsor_id tier ext_start tier2_start tier2_end tier3_start tier3_end",
            where="display_rank = 1",
        ),
        "tracking_report_compact": expect(
            ("Ada Byte", "Membership Elite", at(31), at(32)),
            ("second", "Membership Elite", at(46), at(33)),
            (
                str(get_order_user(third)["user_id"] + 1),
                "Membership Pro",
                at(8),
                at(40),
            ),
            of="display_name product_label last_payment_ts renewal_due_ts",
            where=f"order_id < {fourth}",
        ),
    }


def running_cycles(extract):
    def add_sponsor_with_orders(started_days_ago, *order_days_ago):
        sponsor = extract.sponsor(NOW - timedelta(started_days_ago))
        return sponsor, [
            extract.customer_order(sponsor, NOW - timedelta(days_ago))
            for days_ago in order_days_ago
        ]

    (near_tier1, _), (in_extension, _), (near_tier2, recent_orders) = (
        add_sponsor_with_orders(3, 2),
        add_sponsor_with_orders(10),
        add_sponsor_with_orders(8, 7, 6, 5),
    )
    _blocked_by_first_tier, (_, older_orders) = add_sponsor_with_orders(
        50, 49, 48, 43, 42
    ), add_sponsor_with_orders(50, 49, 48, 43, 42)
    for order in older_orders[:3]:
        extract.payment(order, 30)
    return {
        "sponsors_near_next_tier": expect(
            (near_tier1, "TIER1", 1, datetime(2026, 10, 5)),
            (in_extension, "TIER1_EXT", 2, datetime(2026, 10, 5)),
            (near_tier2, "TIER2", 1, datetime(2026, 10, 2)),
        ),
        "renewals_to_chase": expect(
            (recent_orders[0], "TIER1", date(2026, 11, 7), 2),
            (recent_orders[1], "TIER1", date(2026, 11, 8), 2),
            (older_orders[3], "TIER2", date(2026, 10, 3), 1),
            of="order_id award_tier last_day renewals_needed",
        ),
    }


def billing(extract):
    uncounted_order, retried_order = (
        extract.order(extract.account(), at(0)) for _ in range(2)
    )
    *_, renewal = (extract.payment(uncounted_order, day) for day in (0, 0, 30))
    extract.charge("Enrollment Elite", at(0), 250, order_id=uncounted_order)
    extract.charge("Membership™ Elite", at(30), 130, order_id=uncounted_order)
    attempts = ((30, "FAILED"), (31, None), (45, "success "), (60, "DECLINED"))
    failed, _, recovery, declined = (
        extract.payment(retried_order, day, status=status) for day, status in attempts
    )
    _, nearest_charge, _ = (
        extract.charge("Fee", at(45, seconds=offset), 10, order_id=retried_order)
        for offset in (-60, 30, 61)
    )
    extract.charge("Refund", at(46), -10, order_id=retried_order)
    customer = extract.account()
    charged_order, changed_order = (
        extract.order(customer, at(0), product_code=ELITE, is_elite=False)
        for _ in range(2)
    )
    reattributed_charge = extract.charge("Fee", at(1), 5, order_id=charged_order)
    for day, old_product, new_product in (
        (5, BASIC, PRO),
        (6, PRO, PRO),
        (7, PRO, ELITE),
    ):
        extract.change(changed_order, at(day), old_product, new_product)
    for status, day in (
        ("Cancelled", 10),
        (None, 10),
        ("Expired", 20),
        ("Active", 5),
        ("Cancelled", -1),
    ):
        extract.order(
            extract.account(), at(0), product_code=KIT, status=status, status_ts=at(day)
        )
    return {
        "hidden_renewals": expect((uncounted_order, renewal, 3, at(30), 30)),
        "payment_retry_episodes": expect(
            (retried_order, failed, at(30), 2, at(45), True),
            (retried_order, declined, at(60), 1, None, False),
        ),
        "payment_charge_reconciliation": expect(
            (recovery, retried_order, 2, nearest_charge, 10),
            where=f"order_id = {retried_order}",
        ),
        "renewal_disagreements": expect(
            (uncounted_order, at(0), at(0), "FEES", at(30))
        ),
        "moved_charges": expect(
            (reattributed_charge, charged_order, changed_order),
            of="transaction_id charged_order_id order_id",
        ),
        "order_product_periods": expect(
            (changed_order, 1, BASIC, None, at(5)),
            (changed_order, 2, PRO, at(5), at(7)),
            (changed_order, 3, ELITE, at(7), None),
            (charged_order, 1, ELITE, None, None),
            where=f"order_id IN ({charged_order}, {changed_order})",
        ),
        "membership_survival": expect((KIT, 10, 4, 2, 0.5), (KIT, 20, 2, 1, 0.25)),
        "service_revenue": expect(
            (MARCH, "membership elite", 1, 250, 0, 0, 250, 1),
            (MARCH, "membership pro", 1, 5, 0, 0, 5, 1),
            (APRIL, "membership elite", 4, 160, 1, 10, 150, 2),
        ),
    }


def ledger(extract):
    for renewal_count, agent_status in ((2, 1), (2, 0), (1, 1)):
        sponsor = extract.sponsor(agent_status=agent_status)
        extract.entry(sponsor, 105, at(3), 80)
        for day in (1, 2):
            order = extract.recruit_order(sponsor, at(day))
            extract.charge("Enrollment Elite", at(day), 250, order_id=order)
            extract.charge(
                "Membership™ Elite",
                at(33),
                130,
                order_id=order,
                success=day <= renewal_count,
            )
    for day in (152, 153):
        extract.entry(extract.sponsor(), 107, at(day), 60)
    over_reversed_promoter = extract.promoter()
    forecast_promoter = extract.promoter()
    for code, day, amount in ((105, 1, 80), (107, 2, 160), (111, 2, -5), (114, 3, 7)):
        extract.entry(over_reversed_promoter, code, at(day), amount, reverses_id=0)
    for week in range(80):
        extract.entry(
            forecast_promoter,
            110,
            datetime(2025, 4, 13) + timedelta(weeks=week),
            10 * week,
        )
    return {
        "second_half_liability": expect(
            *(
                (1, stage, "over 180", 1, 1, 80)
                for stage in ("PAYABLE", "HELD", "NOT_RENEWED")
            ),
            *(
                (2, "NO_PAIR", age_bucket, 1, 1, 60)
                for age_bucket in ("up to 60", "61-90")
            ),
        ),
        "sweeping_reversals": expect(
            (extract[over_reversed_promoter]["user_id"], 1, 5, 2, 240, 235)
        ),
        "bonus_cost_forecast": expect(
            *(
                (3, date(2026, 9, 28) + timedelta(weeks=n), 10.0, 770.0 + 10 * n)
                for n in range(8)
            ),
            where="tier = 3",
        ),
    }


def network(extract):
    root = extract.promoter()
    orphan = extract.promoter(1)
    loop_root = extract.promoter()
    middle = extract.promoter(root, active=0)
    loop_member = extract.promoter(loop_root, agent_status=None)
    leaf = extract.promoter(middle)
    below_loop = extract.promoter(loop_member)
    extract[loop_root]["sponsor_id"] = loop_member
    for promoter, amount in ((leaf, 7), (middle, -2), (loop_root, 100)):
        extract.entry(promoter, 10, at(1), amount)
    return {
        "sponsor_tree": expect(
            (root, root, 0, "ROOTED"),
            (middle, root, 1, "ROOTED"),
            (leaf, root, 2, "ROOTED"),
            (loop_root, loop_root, 0, "IN_LOOP"),
            (loop_member, loop_root, 0, "IN_LOOP"),
            (below_loop, loop_root, 1, "BELOW_LOOP"),
            (orphan, orphan, 0, "ORPHANED"),
        ),
        "downline_totals": expect(
            (root, 1, 2, 1, 2, 5),
            (middle, 1, 1, 1, 1, 7),
            (loop_root, 1, 2, 2, 2, 0),
            (loop_member, 2, 2, 2, 1, 100),
            *((promoter, 0, 0, 0, 0, 0) for promoter in (leaf, below_loop, orphan)),
        ),
        "nearest_qualified_upline": expect(
            (middle, root, 1),
            (leaf, root, 2),
            (loop_member, loop_root, 1),
            (below_loop, loop_root, 2),
            *((promoter, None, None) for promoter in (root, orphan, loop_root)),
        ),
    }


SCENARIOS = (past_cycles, running_cycles, billing, ledger, network)
EXPECTATIONS = {
    name: (scenario, *expectation)
    for scenario in SCENARIOS
    for name, expectation in scenario(Extract()).items()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, each on its scenario's extract, and yield futures keyed by query name."""
    extract_dirs = {}
    for scenario in SCENARIOS:
        scenario(extract := Extract())
        extract_dirs[scenario] = extract.write(tmp_path_factory.mktemp("story"))

    def run_query(name):
        scenario, _, columns, condition = EXPECTATIONS[name]
        return (
            discover_queries()[name](spark, extract_dirs[scenario])
            .filter(condition)
            .select(*columns)
            .collect()
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in selected}


@pytest.mark.parametrize("name", EXPECTATIONS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTATIONS[name][1])
