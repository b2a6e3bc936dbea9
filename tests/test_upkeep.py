"""Tests for source ingestion, campaign registration, the legacy tracking upgrade and full-refresh tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.extracts import CAMPAIGN, START, Extract, at
from tests.support import index_by, contents, rows
from tierline.analytics.finance import publish_statements
from tierline.errors import SourceSchemaError
from tierline.operators.campaigns import (
    NewCampaign,
    find_active_campaign,
    find_campaign,
)
from tierline.operators.static_windows import assign_static_tiers
from tierline.plans import upgrade
from tierline.plans.campaigns import campaign_configuration, register_campaigns
from tierline.plans.ingest import INGESTED_TABLES, ORPHANS, ingest
from tierline.plans.legacy import STATIC_TRACKINGS, rebuild_static_trackings
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources


def test_ingest_preserves_values_deduplicates_and_reports_orphans(
    spark, tmp_path, location
):
    extract = Extract()
    extract.user(first_name="", last_name=" Zoë 李 ")
    schedules = [None, {"next_payment_ts": at(microseconds=1), "payment_count": None}]
    orphan_order_id = extract.order(404, START, product_code=405, schedules=schedules)
    charge_id = extract.charge(
        "Fee",
        at(microseconds=7),
        "0.0001",
        order_id=orphan_order_id,
        description='two\n"lines"',
    )
    expected_rows = {name: list(extract.rows[name]) for name in INGESTED_TABLES}
    extract.redeliver("card_transactions", charge_id)
    extract_dir = extract.write(tmp_path / "extract")

    ingest(spark, extract_dir, location)
    counts = index_by(ingest(spark, extract_dir, location), "table_name")
    assert (counts["card_transactions"][1:], counts["member_orders"][1:]) == (
        (2, 1, 0),
        (1, 1, 1),
    )
    assert counts["promoters"][1:] == (0, 0, 0)
    ingested = Sources.from_store(spark, location)
    for name in ("user_profiles", "member_orders", "card_transactions"):
        assert [
            row.asDict(recursive=True) for row in ingested.table(name).collect()
        ] == expected_rows[name]
    assert set(rows(Snapshot(spark, location).table(ORPHANS))) == {
        ("member_orders", orphan_order_id, "customer_id", 404),
        ("member_orders", orphan_order_id, "product_code", 405),
    }


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda table: table.drop_columns("name"), "products has no column name"),
        (
            lambda table: table.set_column(2, "price", table["price"].cast("double")),
            "products.price is double",
        ),
        (
            lambda table: table.set_column(
                0, "product_code", pa.nulls(len(table), pa.int64())
            ),
            "required but null",
        ),
    ],
)
def test_ingest_rejects_schema_mismatch(spark, tmp_path, location, damage, complaint):
    extract_dir = Extract().write(tmp_path / "extract")
    pq.write_table(
        damage(pq.read_table(f"{extract_dir}/products.parquet")),
        f"{extract_dir}/products.parquet",
    )
    with pytest.raises(SourceSchemaError, match=complaint):
        ingest(spark, extract_dir, location)
    assert not Path(location).exists()


def test_sources_load_from_catalog_tables(spark, sources_of):
    sources_of(Extract()).promotions.withColumn(
        "unrelated", F.lit(1)
    ).createOrReplaceGlobalTempView("promotions")
    promotions = Sources.from_catalog(spark, "global_temp").promotions
    assert "unrelated" not in promotions.columns
    assert find_campaign(promotions, CAMPAIGN).excluded_products == (4, 19, 22)


def test_register_campaigns_inserts_only_missing_records(spark, sources_of, location):
    extract = Extract()
    existing_id = extract.campaign(
        "spring ", product_settings=[{"product_code": 4, "is_excluded": None}]
    )
    date_range = datetime(2027, 1, 1), datetime(2027, 6, 1)
    new_campaigns = [
        NewCampaign(code, "New", *date_range, excluded_products=(4, 7))
        for code in ("SPRING", "NEXT")
    ]
    sources = sources_of(extract)
    for run_time in (at(0), at(1)):
        register_campaigns(sources, location, new_campaigns, run_time)
        config_df = campaign_configuration(spark, location, ["spring", "next"])
        assert rows(
            config_df, "promotion_id", "start_ts", "product_code", "is_excluded"
        ) == {
            (existing_id, datetime(2026, 1, 1), 4, False): 1,
            (existing_id, datetime(2026, 1, 1), 7, True): 1,
            (existing_id + 1, datetime(2027, 1, 1), 4, True): 1,
            (existing_id + 1, datetime(2027, 1, 1), 7, True): 1,
        }
    active_campaign = find_active_campaign(
        Sources.from_store(spark, location).promotions, datetime(2027, 6, 1)
    )
    assert (active_campaign.code, active_campaign.excluded_products) == ("NEXT", (4, 7))

    extract.campaign("RIVAL", promotion_id=existing_id + 1)
    with pytest.raises(SourceSchemaError, match="RIVAL"):
        register_campaigns(sources_of(extract), location, [], at(2))


def test_upgrade_accepts_legacy_schema_and_is_idempotent(spark, tmp_path, location):
    extract = Extract()
    recruit_id = extract.promoter()
    user_id = extract[recruit_id]["user_id"]
    first_account_id = extract.account(user_id)
    _ = extract.account(user_id)
    common_fields = {
        "promotion_id": extract.campaign_id,
        "sponsor_id": 1,
        "cycle_start": START,
    }
    common_fields |= {"created_at": at(1), "order_id": 5}
    retired_id = extract.add(
        "stored_trackings",
        promoter_id=recruit_id,
        tier="TIER1_EXT",
        is_current=False,
        **common_fields,
    )
    current_id = extract.add(
        "stored_trackings",
        promoter_id=recruit_id,
        tier="TIER1",
        first_payment_id=9,
        **common_fields,
    )
    invalid_id = extract.add(
        "stored_trackings", promoter_id=404, tier="TIER4", **common_fields
    )
    extract_dir = extract.write(tmp_path / "extract")
    new_columns = [
        "customer_id",
        "user_id",
        "candidate_type",
        "first_seen_at",
        "last_seen_at",
        "transition_logged_at",
    ]
    path = f"{extract_dir}/stored_trackings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(new_columns), path)
    sources = Sources.from_folder(spark, extract_dir)

    state = upgrade.upgrade_trackings(sources, location)
    row = index_by(state.table(upgrade.UPGRADED_TRACKINGS), "tracking_id")[current_id]
    assert (row.customer_id, row.user_id, row.candidate_type) == (
        first_account_id,
        user_id,
        "PROMOTER",
    )
    assert (row.is_current, row.last_seen_at, row.first_payment_id) == (True, at(1), 9)
    assert rows(state.table(upgrade.TRANSITION_LOG)) == {
        (retired_id, current_id, "REPLACED", at(1)): 1
    }
    violations = rows(state.table(upgrade.VIOLATIONS), "tracking_id", "violation")
    assert violations == {(invalid_id, "NOT_NULL"): 3, (invalid_id, "ALLOWED_VALUE"): 1}

    rerun_state = upgrade.upgrade_trackings(
        sources.replacing(stored_trackings=state.table(upgrade.UPGRADED_TRACKINGS)),
        location,
    )
    assert contents(rerun_state, without=["changed"]) == contents(
        state, without=["changed"]
    )
    assert rows(rerun_state.table(upgrade.UPGRADED_TRACKINGS), "changed") == {
        (False,): 3
    }


def test_rebuild_overwrites_table_atomically(spark, sources_of, location):
    extract = Extract()
    sponsor = extract.sponsor()
    early_order, middle_order, late_order = (
        extract.recruit_order(sponsor, at(day)) for day in (7.9, 14.9, 21.9)
    )
    extract.recruit_order(sponsor, at(22))
    sources = sources_of(extract)
    rebuilt_df = rebuild_static_trackings(sources, location, CAMPAIGN)
    assert set(rows(rebuilt_df, "order_id", "tier")) == {
        (early_order, "TIER1"),
        (middle_order, "TIER1_EXT"),
        (late_order, "TIER3"),
    }
    assert rows(rebuilt_df, "promotion_id", "tier3_end") == {
        (extract.campaign_id, at(21)): 3
    }

    failing_orders = sources.orders.withColumn(
        "status", F.raise_error("status").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        rebuild_static_trackings(
            sources.replacing(member_orders=failing_orders), location
        )
    assert Snapshot(spark, location).table(STATIC_TRACKINGS).count() == 3

    extract[late_order]["status"] = "Cancelled"
    assert rebuild_static_trackings(sources_of(extract), location).count() == 2


def test_static_window_start_is_inclusive(sources_of):
    extract = Extract()
    sponsor = extract.sponsor(
        tier2_start=at(30), tier2_end=at(31), tier3_start=at(40), tier3_end=at(41)
    )
    expected = {}
    for tier, day in (("TIER1", 0), ("TIER2", 30), ("TIER3", 40)):
        extract.recruit_order(sponsor, at(day, microseconds=-1))
        expected[extract.recruit_order(sponsor, at(day)), tier] = 1
    assert (
        rows(assign_static_tiers(sources_of(extract)), "order_id", "tier") == expected
    )


def test_statements_have_running_balance_and_are_partitioned_by_month(
    sources_of, location
):
    extract = Extract()
    for day, amount, paid in ((0, 80, True), (1, 30, None), (70, -50, False)):
        extract.entry(404, 10, at(day), amount, paid=paid)
    statements = publish_statements(sources_of(extract).ledger, location)
    assert set(rows(statements, "credited", "debited", "paid_out", "balance")) == {
        (110, 0, 80, 30),
        (0, 50, 0, -20),
    }
    partitions = {path.name for path in Path(location).rglob("earned_month=*")}
    assert partitions == {"earned_month=2026-03-01", "earned_month=2026-05-01"}
