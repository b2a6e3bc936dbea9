"""Large jobs use more tasks, shuffle only the rows they need and return the same results as small jobs."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tests.awkward import EdgeCaseExtract
from tests.extracts import CAMPAIGN, Extract, at
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql
from tests.work import measured
from tierline import sizing
from tierline.operators.awards import build_award_details
from tierline.operators.history import build_transition_log
from tierline.plans.ingest import INGESTED_TABLES, ingest
from tierline.plans.load import load
from tierline.plans.reports import award_audit
from tierline.plans.standings import Standings
from tierline.plans.state import (
    CANDIDATES,
    DETAILS,
    FULL_SCOPE,
    TRACKINGS,
    append_state_rows,
    require_consistent,
)
from tierline.queries import (
    attribution,
    attribution_sql,
    billing,
    billing_sql,
    finance,
    finance_sql,
    payouts,
    payouts_sql,
    programme,
    programme_sql,
)
from tierline.session import configured
from tierline.sources.store import StagedSnapshot
from tierline.sources.tables import Sources

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def as_if_large(spark, rows_per_task, settings=NO_BROADCASTS):
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings), measured(
        spark
    ) as metrics:
        patch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
        yield metrics


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Write an edge-case extract and return its directory and card transaction count."""
    extract = EdgeCaseExtract(seed=2)
    return extract.write(tmp_path_factory.mktemp("awkward")), len(
        extract.rows["card_transactions"]
    )


@pytest.fixture(scope="module")
def landed(spark, awkward, tmp_path_factory):
    (folder, num_transactions), location = awkward, tmp_path_factory.mktemp("landed")
    with as_if_large(spark, num_transactions) as metrics:
        ingest(spark, folder, location, homes=2)
    return Sources.from_store(spark, location), metrics


def test_ingest_deduplicates_without_shuffling_all_transactions(spark, awkward, landed):
    (folder, num_transactions), (sources, metrics) = awkward, landed
    raw = Sources.from_folder(spark, folder)
    for name in INGESTED_TABLES:
        assert sorted(map(str, sources.table(name).collect())) == sorted(
            set(map(str, raw.table(name).collect()))
        )
    assert 0 < metrics.shuffled_by("gateway") < num_transactions / 4


@pytest.fixture(scope="module")
def reloaded(spark, sources_of, tmp_path_factory):
    """Reload 200 orders, one now cancelled and two in a shifted cycle, with 5,000 payments unrelated to any sponsor."""
    extract = Extract()
    location = tmp_path_factory.mktemp("state")
    sponsors = [extract.sponsor() for _ in range(100)]
    orders = [
        extract.customer_order(sponsor, at(day))
        for sponsor in sponsors
        for day in (1, 2)
    ]
    for order in (
        orders + [extract.order(extract.account(), at(0)) for _ in range(50)] * 100
    ):
        extract.payment(order, 30)
    load(sources_of(extract), location, CAMPAIGN, at(40))
    extract[orders[0]]["status"], extract[sponsors[-1]]["tier1_start"] = (
        "Cancelled",
        at(5),
    )
    sources = sources_of(extract)
    with as_if_large(
        spark, 200, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ) as metrics:
        state = load(sources, location, CAMPAIGN, at(41))
    return SimpleNamespace(sources=sources, orders=orders, state=state, work=metrics)


def test_audit_shuffles_only_payments_referenced_by_trackings(spark, reloaded):
    with as_if_large(spark, 200) as metrics:
        report = rows(
            award_audit(reloaded.sources, reloaded.state.location, at(41)),
            "audit_status",
            "renewal_days",
        )
    assert report == {
        ("USED_FOR_FIRST_HALF", 30): 200,
        ("USED_FOR_SECOND_HALF", 30): 200,
    }
    assert metrics.shuffled_by("payment_id") < 2000


def test_ingested_tables_use_zstd_compression(landed):
    files = landed[0].transactions.inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_standings_rank_only_participant_payments(spark, reloaded):
    with as_if_large(spark, 200) as metrics:
        assert rows(Standings(reloaded.sources, CAMPAIGN).awards, "half") == {
            ("FIRST",): 98,
            ("SECOND",): 98,
        }
    assert metrics.shuffled_by("payment_ts") < 1000


def test_load_ranks_only_payments_of_eligible_orders(reloaded):
    assert reloaded.state.table(TRACKINGS).filter("first_payment_id IS NULL").isEmpty()
    assert 0 < reloaded.work.shuffled_by("payment_ts") < 1000


def test_validating_new_detail_shuffles_only_referenced_rows(spark, reloaded):
    staged = StagedSnapshot(spark, reloaded.state.location)
    written = append_state_rows(staged, DETAILS, staged.table(DETAILS).limit(1))
    with as_if_large(spark, 200) as metrics, sizing.bounded_tasks(
        reloaded.sources.orders
    ):
        require_consistent(written, staged, reloaded.sources, FULL_SCOPE)
    assert metrics.shuffled_by() < 50


def test_refresh_merges_trackings_by_natural_key(reloaded):
    assert rows(
        reloaded.state.table(TRACKINGS).filter("NOT is_current"), "order_id", "tier"
    ) == {(order, "TIER1"): 1 for order in reloaded.orders[:2]}
    assert reloaded.work.shuffled_by(" tier#") == 200 + 197


def test_candidate_merge_avoids_id_shuffle_and_preserves_rows_of_shifted_cycle(
    reloaded,
):
    counts = rows(
        reloaded.state.table(CANDIDATES), "is_current", "is_eligible", "last_seen_at"
    )
    assert counts == {
        (True, True, at(41)): 197,
        (True, False, at(41)): 1,
        (True, True, at(40)): 2,
    }
    assert reloaded.work.shuffled_by("candidate_id") == 0


def test_refresh_matches_stored_details_without_shuffling_award_ids(reloaded):
    details = rows(reloaded.state.table(DETAILS), "half", "created_at")
    assert details == {("FIRST", at(40)): 200, ("SECOND", at(40)): 200}
    award_id_exchanges = [
        exchange for exchange in reloaded.work.shuffled if "commission_id" in exchange
    ]
    assert not any("tracking_id" in exchange for exchange in award_id_exchanges)


def test_award_details_lookup_shuffles_only_trackings_that_no_longer_qualify(
    spark, reloaded
):
    state, sources = reloaded.state, reloaded.sources
    with as_if_large(spark, 200) as metrics, sizing.bounded_tasks(sources.orders):
        details_df = build_award_details(
            state.table(TRACKINGS),
            state.table(DETAILS),
            sources.orders,
            sources.payments,
        )
        assert rows(details_df) == rows(state.table(DETAILS), *details_df.columns)
    assert 0 < metrics.shuffled_by("(tracking_id") < 50


def test_state_tables_use_zstd_compression(reloaded):
    files = [
        file
        for name in (CANDIDATES, TRACKINGS, DETAILS)
        for file in reloaded.state.table(name).inputFiles()
    ]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_transition_log_shuffles_only_trackings_of_affected_orders(spark, reloaded):
    with as_if_large(spark, 200) as metrics, sizing.bounded_tasks(
        reloaded.sources.orders
    ):
        log = rows(
            build_transition_log(reloaded.state.table(TRACKINGS), at(41)),
            "order_id",
            "change_type",
        )
    assert log == {
        (reloaded.orders[0], "INACTIVATED"): 1,
        (reloaded.orders[1], "REPLACED"): 1,
    }
    assert metrics.shuffled_by() < 50


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (billing.renewal_disagreements, billing_sql.RENEWAL_DISAGREEMENTS),
        (payouts.net_membership_fees, payouts_sql.NET_MEMBERSHIP_FEES),
        (finance.service_revenue, finance_sql.SERVICE_REVENUE),
        (attribution.transaction_attribution, attribution_sql.TRANSACTION_ATTRIBUTION),
        (attribution.payment_references, attribution_sql.PAYMENT_VOUCHERS),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_largest_stage_task_count_scales_with_transactions(
    spark, awkward, query, statement
):
    folder, txn_count = awkward
    with as_if_large(
        spark,
        txn_count // 4,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ) as metrics:
        assert_same_rows(query(spark, folder).collect(), run_sql(folder, statement)[1])
    assert len(max(metrics.task_reads.values(), key=sum)) > 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (attribution.link_charges_by_type, attribution_sql.CHARGES_LINKED_BY_TYPE),
        (
            attribution.link_charges_by_history,
            attribution_sql.CHARGES_LINKED_BY_HISTORY,
        ),
        (
            attribution.link_enrollment_charges,
            attribution_sql.LINKED_ENROLLMENT_CHARGES,
        ),
        (programme.moved_charges, programme_sql.MOVED_CHARGES),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_lookups_keep_partition_count_when_collected_later(
    spark, awkward, query, statement
):
    folder, num_transactions = awkward
    with as_if_large(spark, num_transactions // 10, {}):
        result_df = query(spark, folder)
    assert_same_rows(result_df.collect(), run_sql(folder, statement)[1])
    assert "11), REPARTITION_BY_NUM" in get_physical_plan(result_df)
