"""Test that each built-in query with a SQL equivalent returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache
from threading import Lock

import pytest

from tests.awkward import EdgeCaseExtract
from tests.support import assert_same_rows, get_physical_plan, recorded_plans, run_sql
from tierline.plans.state import CONSTRAINTS
from tierline.queries import (
    attribution,
    attribution_sql,
    billing,
    billing_sql,
    bonus,
    bonus_sql,
    finance,
    finance_sql,
    legacy,
    legacy_sql,
    network,
    network_sql,
    payouts,
    payouts_sql,
    posting,
    programme,
    programme_sql,
    reports,
    reports_sql,
    state,
    state_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

REFERENCE_SQL = {
    bonus.cycle_campaigns: bonus_sql.CYCLE_CAMPAIGNS,
    bonus.candidate_orders: bonus_sql.CANDIDATE_ORDERS,
    bonus.candidate_eligibility: bonus_sql.CANDIDATE_ELIGIBILITY,
    bonus.tier_classification: bonus_sql.TIER_CLASSIFICATION,
    bonus.order_renewals: bonus_sql.ORDER_RENEWALS,
    bonus.bonus_awards: bonus_sql.BONUS_AWARDS,
    state.bonus_load: state_sql.BONUS_LOAD,
    state.bonus_refresh: state_sql.BONUS_REFRESH,
    state.bonus_refresh_changed_sponsors: state_sql.BONUS_REFRESH_CHANGED_SPONSORS,
    state.candidate_history: state_sql.CANDIDATE_HISTORY,
    state.tracking_transitions: state_sql.TRACKING_TRANSITIONS,
    state.award_history: state_sql.AWARD_HISTORY,
    reports.sponsor_case_file: state_sql.TOP_SPONSOR_CASE,
    state.unsupported_awards: state_sql.UNSUPPORTED_AWARDS,
    state.load_validation: state_sql.LOAD_VALIDATION,
    state.load_validation_summary: state_sql.LOAD_VALIDATION_SUMMARY,
    upkeep.ingest_source_tables: upkeep_sql.INGEST_COUNTS,
    upkeep.register_campaign: upkeep_sql.CAMPAIGN_CONFIGURATION,
    upkeep.generate_commissions: upkeep_sql.GENERATED_COMMISSIONS,
    upkeep.tracking_schema_upgrade: upkeep_sql.UPGRADED_TRACKINGS,
    upkeep.transition_backfill: upkeep_sql.BACKFILLED_TRANSITIONS,
    upkeep.constraint_violations: upkeep_sql.CONSTRAINT_VIOLATIONS,
    reports.commission_audit_report: reports_sql.COMMISSION_AUDIT_REPORT,
    reports.renewed_first_tier: reports_sql.RENEWED_FIRST_TIER,
    reports.tracking_screen_rows: reports_sql.TRACKING_SCREEN_ROWS,
    reports.membership_status: reports_sql.MEMBERSHIP_STATUS,
    reports.tracking_report_compact: reports_sql.TRACKING_REPORT_COMPACT,
    reports.tracking_report_full: reports_sql.TRACKING_REPORT_FULL,
    reports.sponsor_drilldown: reports_sql.SPONSOR_DRILLDOWN,
    legacy.static_window_rebuild: legacy_sql.STATIC_TRACKINGS,
    legacy.legacy_window_counts: legacy_sql.LEGACY_WINDOW_COUNTS,
    legacy.legacy_first_half_awards: legacy_sql.LEGACY_FIRST_HALF_AWARDS,
    legacy.legacy_window_advance: legacy_sql.LEGACY_WINDOW_ADVANCE,
    attribution.member_transactions: attribution_sql.MEMBER_TRANSACTIONS,
    attribution.service_at_charge_time: attribution_sql.SERVICE_AT_CHARGE_TIME,
    attribution.link_enrollment_charges: attribution_sql.LINKED_ENROLLMENT_CHARGES,
    attribution.link_charges_by_type: attribution_sql.CHARGES_LINKED_BY_TYPE,
    attribution.link_charges_by_history: attribution_sql.CHARGES_LINKED_BY_HISTORY,
    attribution.payment_references: attribution_sql.PAYMENT_VOUCHERS,
    attribution.transaction_attribution: attribution_sql.TRANSACTION_ATTRIBUTION,
    payouts.ledger_net_bonuses: payouts_sql.LEDGER_NET_BONUSES,
    payouts.open_first_halves: payouts_sql.OPEN_FIRST_HALVES,
    payouts.direct_enrollments: payouts_sql.DIRECT_ENROLLMENTS,
    payouts.net_membership_fees: payouts_sql.NET_MEMBERSHIP_FEES,
    payouts.enrollment_fee_renewals: payouts_sql.ENROLLMENT_FEE_RENEWALS,
    payouts.member_pairs: payouts_sql.MEMBER_PAIRS,
    payouts.second_half_claims: payouts_sql.SECOND_HALF_CLAIMS,
    payouts.duplicate_claims: payouts_sql.DUPLICATE_CLAIMS,
    payouts.pending_second_halves: payouts_sql.PENDING_SECOND_HALVES,
    payouts.second_half_liability: payouts_sql.SECOND_HALF_LIABILITY,
    payouts.held_second_halves: payouts_sql.HELD_SECOND_HALVES,
    programme.bonus_funnel: programme_sql.BONUS_FUNNEL,
    programme.rejection_reasons: programme_sql.REJECTION_REASONS,
    programme.sponsors_near_next_tier: programme_sql.SPONSORS_NEAR_NEXT_TIER,
    programme.renewals_to_chase: programme_sql.RENEWALS_TO_CHASE,
    programme.window_length_sensitivity: programme_sql.WINDOW_LENGTH_SENSITIVITY,
    programme.rule_set_comparison: programme_sql.RULE_SET_COMPARISON,
    programme.award_ledger_reconciliation: programme_sql.AWARD_LEDGER_RECONCILIATION,
    programme.double_counted_awards: programme_sql.DOUBLE_COUNTED_AWARDS,
    programme.award_audit_sample: programme_sql.AWARD_AUDIT_SAMPLE,
    programme.sweeping_reversals: programme_sql.SWEEPING_REVERSALS,
    programme.moved_charges: programme_sql.MOVED_CHARGES,
    finance.sponsor_leaderboard: finance_sql.SPONSOR_LEADERBOARD,
    finance.service_revenue: finance_sql.SERVICE_REVENUE,
    finance.promoter_statements: finance_sql.PROMOTER_STATEMENTS,
    finance.bonus_cost_forecast: finance_sql.BONUS_COST_FORECAST,
    finance.bonus_payback: finance_sql.BONUS_PAYBACK,
    posting.payout_run: finance_sql.PAYOUT_BALANCES,
    billing.hidden_renewals: billing_sql.HIDDEN_RENEWALS,
    billing.payment_retry_episodes: billing_sql.PAYMENT_RETRY_EPISODES,
    billing.payment_charge_reconciliation: billing_sql.PAYMENT_CHARGE_RECONCILIATION,
    billing.renewal_disagreements: billing_sql.RENEWAL_DISAGREEMENTS,
    billing.order_product_periods: billing_sql.ORDER_PRODUCT_PERIODS,
    billing.membership_survival: billing_sql.MEMBERSHIP_SURVIVAL,
    network.sponsor_tree: network_sql.SPONSOR_TREE,
    network.downline_totals: network_sql.DOWNLINE_TOTALS,
    network.nearest_qualified_upline: network_sql.NEAREST_QUALIFIED_UPLINE,
    network.linked_account_groups: network_sql.LINKED_ACCOUNT_GROUPS,
    streams.stream_bonus_refresh: streams_sql.CURRENT_TRACKINGS,
    streams.stream_order_renewals: streams_sql.PAID_ORDER_RENEWALS,
    streams.stream_net_bonuses: streams_sql.USER_NET_BONUSES,
    streams.stream_refund_matching: streams_sql.REFUND_MATCHES,
    streams.stream_daily_takings: streams_sql.DAILY_TAKINGS,
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def given_extract(request) -> str | None:
    return request.config.getoption("--extract", default=None)


@pytest.fixture(scope="module")
def extract(given_extract, tmp_path_factory) -> str:
    return given_extract or EdgeCaseExtract(seed=1, sponsors=400).write(
        tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="module")
def written_plans():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, extract, written_plans):
    """Run the selected queries concurrently, sharing cached state between queries that use the same loads."""
    original_state_after = state.state_after
    get_lock = cache(lambda _key: Lock())
    state_cache = {}

    def get_cached_state(sources, run_times):
        cache_key = tuple(run_times)
        with get_lock(cache_key):
            if cache_key not in state_cache:
                state_cache[cache_key] = original_state_after(sources, cache_key)
        assert all(
            name in state_cache[cache_key] for name in CONSTRAINTS
        ), "a load must publish all five tables"
        return state_cache[cache_key]

    def run_query(query):
        df = query(spark, extract)
        return df, df.collect()

    query_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    selected_queries = [item.callspec.params["query"] for item in query_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        for module in (state, reports):
            patch.setattr(module, "state_after", get_cached_state)
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, extract, given_extract, query):
    df, actual = results[query].result()
    columns, expected = run_sql(extract, REFERENCE_SQL[query])
    assert (
        expected or given_extract
    ), "the generated extract gives this query nothing to find"
    assert df.columns == columns
    assert_same_rows(actual, expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(df)
    ]


def test_intermediate_write_plans_have_no_unscalable_operators(results, written_plans):
    wait(results.values())
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]
