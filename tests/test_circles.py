"""Tests that jobs scoped to a few sponsors or users return the same rows on ingested sources and prune their reads."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import EdgeCaseExtract
from tests.extracts import CAMPAIGN, Extract, at
from tests.support import contents, ids, recorded_plans, rows
from tests.work import measured
from tierline.operators.attribution import attribute_transactions
from tierline.plans.case_file import CASE_TRACKINGS, publish_case_file
from tierline.plans.ingest import INGESTED_TABLES, ingest
from tierline.plans.load import load
from tierline.plans.payouts import SecondHalves
from tierline.plans.reports import StatusScreen, award_audit, build_sponsor_drilldown
from tierline.plans.state import AWARDS
from tierline.session import run_in_parallel
from tierline.sources.circles import HOME
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources

LAST_MONTH = datetime(2026, 9, 1)
TODAY = datetime(2026, 10, 1)


def make_raw_and_ingested_sources(spark, extract_dir, location, homes=None):
    raw_sources = Sources.from_folder(spark, extract_dir)
    ingest(spark, extract_dir, location, homes)
    return raw_sources, Sources.from_store(spark, location).replacing(
        promotions=raw_sources.promotions
    )


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    extract = EdgeCaseExtract(seed=1, sponsors=400)
    base_dir = tmp_path_factory.mktemp("awkward")
    return extract, *make_raw_and_ingested_sources(
        spark, extract.write(base_dir / "extract"), base_dir / "landed", homes=8
    )


def test_ingest_deduplicates_rows(awkward):
    _, raw_sources, ingested_sources = awkward
    for name in INGESTED_TABLES:
        assert sorted(map(str, ingested_sources.table(name).collect())) == sorted(
            set(map(str, raw_sources.table(name).collect()))
        )


def test_sponsor_drilldown_prunes_partitions_without_losing_rows(awkward, spark):
    extract, raw_sources, ingested_sources = awkward
    sponsors_df = ids(
        spark,
        "sponsor_id",
        *(row["sponsor_id"] or 0 for row in extract.rows["promoters"][::25]),
    )
    with recorded_plans() as plans:
        actual = rows(
            build_sponsor_drilldown(
                ingested_sources.as_of(LAST_MONTH), CAMPAIGN, sponsors_df
            )
        )
    assert len(actual) > 100 and actual == rows(
        build_sponsor_drilldown(raw_sources.as_of(LAST_MONTH), CAMPAIGN, sponsors_df)
    )
    assert sum("dynamicpruningexpression(home" in plan for plan in plans) == 6


def test_single_user_claims_match_filtered_full_result(awkward):
    _, raw_sources, ingested_sources = awkward
    all_claims_df = SecondHalves(raw_sources, TODAY.date(), TODAY.year).claims
    user_id = (
        all_claims_df.groupBy("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .first()
        .user_id
    )
    user_claims_df = SecondHalves(
        ingested_sources, TODAY.date(), TODAY.year, user_id
    ).claims
    assert rows(user_claims_df) == rows(
        all_claims_df.filter(F.col("user_id") == user_id)
    )


def test_scope_includes_external_reversals_and_excludes_charges_on_out_of_scope_orders(
    spark, tmp_path, location
):
    extract = Extract()
    sponsor = extract.sponsor()
    other_promoter = extract.promoter()
    large_sponsor = extract.sponsor()
    recruit = extract.promoter(sponsor)
    own_order = extract.order(extract.account(extract[recruit]["user_id"]), at(1))
    other_tenant_order = extract.order(
        extract.account(extract.user(tenant="other")), at(1)
    )
    out_of_scope_orders = [
        extract.customer_order(large_sponsor, at(1)) for _ in range(200)
    ]
    for name, order in {
        "own": own_order,
        "none": None,
        "other site": other_tenant_order,
        "claimed": out_of_scope_orders[0],
    }.items():
        extract.charge(name, at(2), 5, order_id=order, promoter_id=recruit)
    unreversed_entry, reversed_entry = (
        extract.entry(sponsor, code, at(3), 30) for code in (105, 107)
    )
    extract.entry(other_promoter, 112, at(4), -30, reverses_id=reversed_entry)
    _, ingested_sources = make_raw_and_ingested_sources(
        spark, extract.write(tmp_path / "extract"), location, homes=8
    )

    scoped_sources = ingested_sources.around(ids(spark, "sponsor_id", sponsor))
    assert rows(attribute_transactions(scoped_sources), "type_name") == {
        ("own",): 1,
        ("none",): 1,
        ("other site",): 1,
    }
    second_halves = SecondHalves(
        ingested_sources, at(90).date(), at(0).year, extract[sponsor]["user_id"]
    )
    assert rows(second_halves.first_halves, "entry_id") == {(unreversed_entry,): 1}
    assert ingested_sources.around(ids(spark, "user_id", 404)).orders.isEmpty()
    assert (
        max(rows(Snapshot(spark, location).table("member_orders"), HOME).values())
        < len(out_of_scope_orders) / 3
    )


def test_stored_trackings_keep_orders_after_customer_changes_sponsor(
    spark, sources_of, tmp_path, location
):
    extract = Extract()
    sponsor = extract.sponsor()
    other_sponsor = extract.sponsor()
    reassigned_order, retained_order, _unrenewed_order = (
        extract.customer_order(sponsor, at(day)) for day in (1, 2, 3)
    )
    extract.payment(reassigned_order, 20)
    load(sources_of(extract), location, CAMPAIGN, at(25))
    extract[extract[reassigned_order]["customer_id"]]["sponsor_user_id"] = extract[
        other_sponsor
    ]["user_id"]
    extract.payment(retained_order, 30)

    def load_and_report(sources, copy_name):
        snapshot = load(
            sources,
            shutil.copytree(location, tmp_path / copy_name),
            CAMPAIGN,
            at(35),
            [sponsor],
        )
        status_df = StatusScreen(sources, location, at(35), [sponsor]).report(
            all_columns=True
        )
        return (
            contents(snapshot),
            rows(award_audit(sources, snapshot.location, at(35), [sponsor])),
            rows(status_df),
        )

    raw_sources, ingested_sources = make_raw_and_ingested_sources(
        spark, extract.write(tmp_path / "extract"), tmp_path / "landed"
    )
    expected, actual = run_in_parallel(
        spark,
        [
            lambda: load_and_report(raw_sources, "one"),
            lambda: load_and_report(ingested_sources, "other"),
        ],
    )
    assert actual == expected and len(actual[0][AWARDS]) == 2


def test_case_file_reads_under_ten_percent_of_full_load(
    spark, sample_extracts, tmp_path, location
):
    raw_sources, ingested_sources = make_raw_and_ingested_sources(
        spark, sample_extracts / "sf0.1", tmp_path / "landed"
    )
    with measured(spark) as full_load_metrics:
        awards_df = load(
            raw_sources.as_of(LAST_MONTH), location, CAMPAIGN, LAST_MONTH
        ).table(AWARDS)
    award_counts_df = (
        awards_df.groupBy("sponsor_id", "cycle_start")
        .count()
        .orderBy(F.desc("count"), F.desc("cycle_start"))
    )
    sponsor = award_counts_df.first().sponsor_id
    with measured(spark) as case_file_metrics:
        case_file = publish_case_file(
            ingested_sources, location, tmp_path / "case", CAMPAIGN, TODAY, sponsor
        )
    assert case_file.table(CASE_TRACKINGS).count() >= 6
    for name in ("member_orders", "recurring_payments", "card_transactions"):
        assert (
            0 < case_file_metrics.read_from(name) < raw_sources.table(name).count() / 10
        )
    assert case_file_metrics.read_from() < full_load_metrics.read_from() / 10
