"""Tests for the change feed between two extracts."""

import shutil
from copy import deepcopy

from tests.awkward import EdgeCaseExtract
from tests.extracts import CAMPAIGN, Extract, at
from tests.support import contents, rows
from tierline.plans.change_feed import (
    CHANGE_FEED,
    AFFECTED_SPONSORS,
    change_table_name,
    publish_changes,
)
from tierline.plans.load import load


def test_change_feed_lists_changed_columns_and_affected_sponsors(sources_of, location):
    old_extract = Extract()
    sponsor_a, sponsor_b, unaffected_sponsor = (old_extract.sponsor() for _ in range(3))
    recruit_order = old_extract.recruit_order(sponsor_a, at(1))
    customer_order = old_extract.customer_order(sponsor_b, at(2))
    undated_order = old_extract.customer_order(
        sponsor_a, at(30), schedules=[{"next_payment_ts": None, "payment_count": 1}]
    )
    recruit = old_extract.rows["promoters"][-1]["promoter_id"]
    buyer = old_extract[old_extract[customer_order]["customer_id"]]["user_id"]
    updated_payment = old_extract.payment(undated_order, 5)
    duplicated_payment = old_extract.payment(customer_order, 6)
    deleted_payment = old_extract.payment(customer_order, 7)
    old_extract.customer_order(unaffected_sponsor, at(1), schedules=[None])

    new_extract = deepcopy(old_extract)
    new_extract[recruit].update(sponsor_id=sponsor_b, active=None)
    new_extract[buyer]["tenant"] = "Main "
    new_extract[undated_order]["schedules"] = [
        {"next_payment_ts": None, "payment_count": 2}
    ]
    new_extract[updated_payment]["order_id"] = customer_order
    new_extract.redeliver("recurring_payments", duplicated_payment)
    new_extract.rows["recurring_payments"].remove(new_extract[deleted_payment])
    new_extract.redeliver(
        "recurring_payments", inserted_payment := new_extract.payment(recruit_order, 30)
    )
    for _ in range(2):
        snapshot = publish_changes(
            sources_of(old_extract), sources_of(new_extract), location
        )

    expected = [
        ("promoters", recruit, sponsor_a, "UPDATE", "sponsor_id,active"),
        ("promoters", recruit, sponsor_b, "UPDATE", "sponsor_id,active"),
        ("user_profiles", buyer, sponsor_b, "UPDATE", "tenant"),
        ("member_orders", undated_order, None, "UPDATE", "schedules"),
        ("recurring_payments", updated_payment, sponsor_b, "UPDATE", "order_id"),
        ("recurring_payments", deleted_payment, sponsor_b, "DELETE", None),
        ("recurring_payments", inserted_payment, sponsor_a, "INSERT", None),
        ("recurring_payments", inserted_payment, sponsor_b, "INSERT", None),
    ]
    assert rows(snapshot.table(CHANGE_FEED)) == dict.fromkeys(expected, 1)
    assert rows(snapshot.table(AFFECTED_SPONSORS)) == {(sponsor_a,): 1, (sponsor_b,): 1}
    assert rows(
        snapshot.table(change_table_name("user_profiles")), "old.tenant", "new.tenant"
    ) == {("main", "Main "): 1}


def test_incremental_load_of_affected_sponsors_matches_full_load(
    sources_of, tmp_path, location
):
    old_extract = EdgeCaseExtract(seed=4)
    new_extract = deepcopy(old_extract)
    updates_by_table = {
        "user_profiles": {"special_code": "STAFF"},
        "promoters": {"free_type": 1},
        "customer_accounts": {
            "sponsor_user_id": old_extract.rows["promoters"][0]["user_id"]
        },
        "member_orders": {"promo_price": True},
    }
    for table, updates in updates_by_table.items():
        for row in new_extract.rows[table][::60]:
            row.update(updates)
    old_sources = sources_of(old_extract)
    new_sources = sources_of(new_extract)
    initial_rows = contents(
        load(old_sources, location, CAMPAIGN, at(400)), without=["last_seen_at"]
    )
    affected_sponsors_df = publish_changes(
        old_sources, new_sources, tmp_path / "changes"
    ).table(AFFECTED_SPONSORS)
    incremental_snapshot = load(
        new_sources,
        shutil.copytree(location, tmp_path / "copy"),
        CAMPAIGN,
        at(401),
        affected_sponsors_df,
    )
    full_load_rows = contents(
        load(new_sources, location, CAMPAIGN, at(401)), without=["last_seen_at"]
    )
    assert (
        contents(incremental_snapshot, without=["last_seen_at"])
        == full_load_rows
        != initial_rows
    )
    assert affected_sponsors_df.count() < 40
