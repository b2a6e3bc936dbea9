"""Reports for auditors, sponsors and support staff. They only read published state and never run loads or grant awards."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true
from tierline.functions.text import equals_any
from tierline.operators import screen
from tierline.operators.awards import AWARD_KEY
from tierline.operators.campaigns import Campaign, find_active_campaign, find_campaign
from tierline.operators.candidates import (
    CYCLE_KEY,
    get_all_sponsors,
    is_in_cycle,
    is_active_order,
    participants,
    get_referred_orders,
    rejection_reason,
)
from tierline.operators.joins import filter_by_keys, skew_join
from tierline.operators.renewals import (
    PAYMENT_COLUMNS,
    RENEWAL_COLUMNS,
    good_payments,
    get_linked_payment_times,
    get_order_and_payment_times,
    is_successful_payment,
    with_linked_renewal,
    with_order_renewal,
    with_payment_totals,
)
from tierline.operators.tiers import BOUNDARY_COLUMNS, assign_tiers
from tierline.plans.state import AWARDS, DETAILS, FULL_SCOPE, TRACKINGS, Scope, Sponsors
from tierline.rules import (
    BONUS_RULES,
    FIRST,
    PROMOTER,
    SECOND,
    TENANT,
    TIER1,
    TIER1_EXT,
    TIER_LABELS,
    BonusRules,
)
from tierline.sizing import bounded_tasks
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources

# Product codes for guest passes, app subscriptions and credits, which support staff do not need in the drilldown.
UNTRACED_PRODUCTS = (4, 19, 22)

SCREEN_WINDOW_COLUMNS = (
    "tier1_end",
    "ext_start",
    "ext_end",
    "tier2_start",
    "tier2_end",
    "tier3_start",
    "tier3_end",
)
STATUS_INDICATOR_COLUMNS = ("status_color", "status_code", "status_text")
AUDIT_REPORT_COLUMNS = (
    "commission_id",
    *AWARD_KEY,
    "tracking_id",
    "candidate_key",
    "customer_id",
    "user_id",
    "candidate_type",
    "order_id",
    "order_ts",
    "tier",
    *BOUNDARY_COLUMNS,
    *PAYMENT_COLUMNS,
    *RENEWAL_COLUMNS,
    "granted_ts",
    "audit_status",
)
COMPACT_SCREEN_COLUMNS = (
    *CYCLE_KEY,
    "tier",
    "display_rank",
    *SCREEN_WINDOW_COLUMNS,
    "display_name",
    "order_ts",
    "product_label",
    "last_payment_ts",
    "renewal_due_ts",
    "payment_count",
    *STATUS_INDICATOR_COLUMNS,
    "order_id",
    "candidate_type",
    "award_tier",
    "has_renewal",
    "renewal_payment_id",
    "second_half_paid",
    "user_name",
)
FULL_SCREEN_COLUMNS = (
    "promotion_id",
    *CYCLE_KEY,
    "tier",
    "display_rank",
    *SCREEN_WINDOW_COLUMNS,
    "award_tier",
    "is_extension",
    "tracking_id",
    "candidate_type",
    "candidate_key",
    "customer_id",
    "user_id",
    "display_name",
    "enroll_ts",
    "order_id",
    "order_ts",
    "order_status",
    "product_code",
    "product_label",
    *PAYMENT_COLUMNS,
    "last_good_ts",
    "good_payments",
    "next_payment_ts",
    "payment_count",
    "last_payment_ts",
    "renewal_due_ts",
    *RENEWAL_COLUMNS,
    "first_award_id",
    "first_award_at",
    "second_award_id",
    "second_award_at",
    "second_half_paid",
    "granted_ts",
    *STATUS_INDICATOR_COLUMNS,
    "user_name",
)


def get_award_evidence(state: Snapshot, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return one row per stored award and supporting tracking, including trackings that are no longer current."""
    details = scope.table(state, DETAILS).withColumnRenamed(
        "created_at", "detail_created_at"
    )
    trackings = scope.table(state, TRACKINGS).drop("promotion_id", *CYCLE_KEY)
    return details.join(trackings, "tracking_id")


def award_audit(
    sources: Sources,
    state_location: str,
    report_time: datetime,
    sponsors: Sponsors = None,
    rules: BonusRules = BONUS_RULES,
    campaign: int | str | None = None,
) -> DataFrame:
    """Return a campaign's awards with their evidence and renewal validity. Defaults to the active campaign."""
    scope = Scope(_resolve_report_campaign(sources, campaign, report_time), sponsors)
    evidence = _get_evidence_with_renewals(
        sources, Snapshot(sources.spark, state_location), scope, rules
    )
    audit_status = first_match(
        [
            (F.col("half") == FIRST, "USED_FOR_FIRST_HALF"),
            (F.col("has_renewal"), "USED_FOR_SECOND_HALF"),
        ]
    ).otherwise("SECOND_HALF_DETAIL_WITHOUT_VALID_RENEWAL")
    return (
        evidence.withColumn(
            "granted_ts", F.when(F.col("half") == SECOND, F.col("renewal_ts"))
        )
        .withColumn("audit_status", audit_status)
        .select(*AUDIT_REPORT_COLUMNS)
        .orderBy(
            *CYCLE_KEY,
            "award_tier",
            "half",
            "tier",
            "order_ts",
            "order_id",
            "candidate_key",
        )
    )


def renewed_first_tier(
    sources: Sources, state_location: str, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return renewed tier 1 participants (excluding extensions) across all campaigns, with their sponsor's user name."""
    evidence = _get_evidence_with_renewals(
        sources, Snapshot(sources.spark, state_location), FULL_SCOPE, rules
    )
    renewed = evidence.filter(
        (F.col("half") == FIRST) & (F.col("tier") == TIER1) & F.col("has_renewal")
    )
    sponsor_names = skew_join(sources.promoters, sources.users, "user_id").select(
        F.col("promoter_id").alias("sponsor_id"),
        F.col("user_name").alias("sponsor_user_name"),
    )
    return (
        skew_join(renewed, sponsor_names, "sponsor_id")
        .select(
            "sponsor_user_name",
            *CYCLE_KEY,
            "candidate_key",
            "order_id",
            "order_ts",
            *RENEWAL_COLUMNS,
        )
        .drop("has_renewal")
    )


def _resolve_report_campaign(
    sources: Sources, campaign: int | str | None, report_time: datetime
) -> Campaign:
    if campaign is None:
        return find_active_campaign(sources.promotions, report_time)
    return find_campaign(sources.promotions, campaign)


def _get_evidence_with_renewals(
    sources: Sources, state: Snapshot, scope: Scope, rules: BonusRules
) -> DataFrame:
    sources = scope.sources(sources, state)
    with bounded_tasks(sources.orders):
        timestamps = get_order_and_payment_times(
            scope.table(state, TRACKINGS), sources.orders, sources.payments
        )
    return with_linked_renewal(get_award_evidence(state, scope), timestamps, rules)


class StatusScreen:
    """Builds a campaign's status screen at increasing levels of detail. Defaults to the active campaign."""

    def __init__(
        self,
        sources: Sources,
        state_location: str,
        report_time: datetime,
        sponsors: Sponsors = None,
        rules: BonusRules = BONUS_RULES,
        campaign: int | str | None = None,
    ):
        scope = Scope(
            _resolve_report_campaign(sources, campaign, report_time), sponsors
        )
        state = Snapshot(sources.spark, state_location)
        self._stored = {
            name: scope.table(state, name) for name in (TRACKINGS, AWARDS, DETAILS)
        }
        self._sources = scope.sources(sources, state)
        self._today = report_time.date()
        self._rules = rules

    def rows(self) -> DataFrame:
        """Return the participants to display, with their awards and projected dates for open tier windows."""
        display_rows = screen.get_display_rows(
            self._stored[TRACKINGS], self._sources.orders
        )
        return screen.with_projected_windows(
            screen.with_supported_award(display_rows, self._stored[DETAILS]),
            self._rules,
        )

    def statuses(self) -> DataFrame:
        """Return `rows` with statuses based on current orders and payments. Payments are filtered to the displayed orders."""
        display_rows = materialize(self.rows())
        payments = materialize(
            filter_by_keys(
                self._sources.payments.filter(is_successful_payment()),
                display_rows,
                "order_id",
            )
        )
        with_renewals = with_linked_renewal(
            display_rows, get_linked_payment_times(display_rows, payments), self._rules
        )
        return screen.with_status(
            with_payment_totals(with_renewals, good_payments(payments)), self._today
        )

    def report(self, all_columns: bool = False) -> DataFrame:
        """Return the sorted sponsor view or, with `all_columns`, the full view that support staff use for troubleshooting."""
        df = screen.with_display_fields(self.statuses(), self._sources)
        if all_columns:
            df = screen.with_award_headers(df, self._stored[AWARDS]).withColumns(
                {
                    "is_extension": F.col("tier") == TIER1_EXT,
                    "order_status": F.col("status"),
                    "granted_ts": F.when(
                        F.col("second_half_paid"), F.col("renewal_ts")
                    ),
                }
            )
        tier_position = F.array_position(F.lit(list(TIER_LABELS)), F.col("tier"))
        report_df = df.select(
            *(FULL_SCREEN_COLUMNS if all_columns else COMPACT_SCREEN_COLUMNS)
        )
        return report_df.orderBy(*CYCLE_KEY, tier_position, "display_rank")


def build_sponsor_drilldown(
    sources: Sources,
    campaign: int | str,
    sponsors: Sponsors = None,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Return each sponsor's active referred orders, regardless of order date, with their payments and assigned tier."""
    scope = Scope(find_campaign(sources.promotions, campaign), sponsors)
    is_qualifying = rejection_reason(scope.campaign.excluded_products, rules).isNull()
    sources = scope.sources(sources)
    active_sources = scope.recruiting(sources).replacing(
        member_orders=sources.orders.filter(is_active_order())
    )
    referred_orders = materialize(
        get_referred_orders(
            active_sources, scope.of_sponsors(get_all_sponsors(sources.promoters))
        ).select(
            *CYCLE_KEY,
            "candidate_key",
            "candidate_type",
            "customer_id",
            "user_id",
            "order_id",
            "order_ts",
            "product_code",
            is_true(is_in_cycle(rules)).alias("in_cycle"),
            is_true(is_in_cycle(rules) & is_qualifying).alias("is_eligible"),
        )
    )
    join_key = ["sponsor_id", "candidate_key", "order_id"]
    tiers = assign_tiers(participants(referred_orders), rules.window_days).select(
        *join_key, "tier"
    )
    users = sources.users.select("user_id", "user_name", "tenant")
    user_orders = skew_join(
        referred_orders.filter(~F.col("product_code").isin(*UNTRACED_PRODUCTS)),
        users,
        "user_id",
    )
    visible_orders = user_orders.filter(
        (F.col("candidate_type") == PROMOTER) | equals_any("tenant", TENANT)
    )
    payments = scope.good_payments(sources.payments, referred_orders)
    return with_payment_totals(
        with_order_renewal(
            visible_orders.join(tiers, join_key, "left"), payments, rules
        ),
        payments,
    ).select(
        "sponsor_id",
        "candidate_key",
        "candidate_type",
        "order_id",
        "order_ts",
        "user_name",
        "in_cycle",
        "tier",
        "good_payments",
        "has_renewal",
    )
