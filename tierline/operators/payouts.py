"""Compute second-half payouts owed, based on the ledger and card fees rather than on trackings.

Members are joined to qualification windows instead of first halves. A sponsor has at most one
window per day regardless of their number of first halves, so each member matches only a few windows.
First halves are joined last, once the intermediate results are small.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, explode_structs, named_struct
from tierline.functions.money import total
from tierline.functions.times import (
    HOUR,
    WEEK,
    calendar_days_between,
    date_of,
    start_of_day,
    timestamp_ntz_lit,
    time_bucket,
    plus_days,
    plus_months,
)
from tierline.operators import ledger
from tierline.operators.joins import skew_join
from tierline.operators.members import get_member_accounts
from tierline.operators.ordered import top_n_per_group, number_rows
from tierline.operators.products import is_membership, with_product_names
from tierline.rules import AWARD_TIERS, PAIR_SIZE, PAYOUT_RULES, SECOND, PayoutRules
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

WINDOW_KEY = ("promoter_id", "is_standard", "opens_ts")
MEMBER_SORT_ORDER = ("fee_ts", "member_user_id", "order_id", "transaction_id")
MEMBER_FIELDS = ("user_id", "user_name", "order_id", "service", "fee_ts", "renewal_ts")
ACTIVE = "Active"

# Labels for a promoter's `active` code.
QUALIFICATIONS = {0: "Unqualified", 1: "Qualified", 2: "Cancelled"}


def get_open_first_halves(
    bonuses: DataFrame,
    promoters: DataFrame,
    today: date,
    year: int,
    rules: PayoutRules = PAYOUT_RULES,
) -> DataFrame:
    """Return first halves earned between the start of `year` and a month ago that have no later second half.

    A first half earned soon after the sponsor enrolled is flagged `is_standard`, and its window starts at enrollment.
    All others are promotional, and their window is the week ending on the day they were earned.
    """
    latest_second_halves = (
        bonuses.filter(ledger.half_of_entry() == SECOND)
        .withColumn("tier", F.explode(ledger.mentioned_tiers()))
        .groupBy("user_id", "tier")
        .agg(F.max("earned_ts").alias("last_second_ts"))
    )
    period = (
        timestamp_ntz_lit(datetime(year, 1, 1)),
        plus_months(timestamp_ntz_lit(datetime.combine(today, time.min)), -1),
    )
    first_halves = bonuses.filter(
        F.isnotnull("tier")
        & ~ledger.is_second_half_type()
        & F.col("earned_ts").between(*period)
    )
    has_later_second_half = F.col("last_second_ts") > F.col("earned_ts")
    open_first_halves = skew_join(
        first_halves,
        latest_second_halves,
        ["user_id", "tier"],
        "left_anti",
        has_later_second_half,
    )

    is_standard = (
        calendar_days_between("enroll_ts", "earned_ts") <= rules.standard_window_days
    )
    promo_end = F.when(~is_standard, date_of("earned_ts"))
    promo_start = F.date_sub(promo_end, rules.promotional_window_days)
    promo_end_ts = plus_days(start_of_day(promo_end), 1) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    sponsors = promoters.select("promoter_id", "enroll_ts", "agent_status", "active")
    return skew_join(open_first_halves, sponsors, "promoter_id").select(
        "entry_id",
        "user_id",
        "promoter_id",
        "tier",
        "amount",
        "earned_ts",
        "agent_status",
        "active",
        is_standard.alias("is_standard"),
        promo_start.alias("promo_start"),
        promo_end.alias("promo_end"),
        F.coalesce(start_of_day(promo_start), "enroll_ts").alias("opens_ts"),
        F.coalesce(
            promo_end_ts, plus_days("enroll_ts", rules.standard_window_days)
        ).alias("closes_ts"),
    )


def get_window_enrollments(first_halves: DataFrame, sources: Sources) -> DataFrame:
    """Return the membership orders of the members a sponsor enrolled during each qualification window.

    A member with a promoter position is attributed to that position's sponsor. Any other member is
    attributed to the referring user on their account.
    """
    positions = sources.promoters.select(
        "user_id",
        named_struct(
            link_id="sponsor_id", as_recruit=F.lit(True), enroll_ts="enroll_ts"
        ).alias("position"),
    )
    referral = named_struct(
        link_id="sponsor_user_id", as_recruit=F.lit(False), enroll_ts="enroll_ts"
    )
    members = (
        skew_join(get_member_accounts(sources), positions, "user_id", "left")
        .select(
            "customer_id",
            F.col("user_id").alias("member_user_id"),
            F.coalesce("position", referral).alias("link"),
        )
        .select("customer_id", "member_user_id", "link.*")
        .withColumn("week", time_bucket("enroll_ts", WEEK))
    )
    links = [
        named_struct(link_id="promoter_id", as_recruit=F.lit(True)),
        named_struct(link_id="user_id", as_recruit=F.lit(False)),
    ]
    windows = (
        first_halves.select(*WINDOW_KEY, "closes_ts", "user_id")
        .distinct()
        .select(*WINDOW_KEY, "closes_ts", explode_structs(links))
        .withColumn(
            "week",
            F.explode(
                F.sequence(
                    time_bucket("opens_ts", WEEK), time_bucket("closes_ts", WEEK)
                )
            ),
        )
    )
    in_window = F.col("enroll_ts").between(F.col("opens_ts"), F.col("closes_ts"))
    enrollments = (
        skew_join(members, windows, ["link_id", "as_recruit", "week"], where=in_window)
        .groupBy(*WINDOW_KEY, "customer_id", "member_user_id")
        .agg(F.min("enroll_ts").alias("enroll_ts"))
    )
    memberships = with_product_names(sources.orders, sources.products).filter(
        is_membership("product_name")
    )
    return skew_join(
        enrollments,
        memberships.select("customer_id", "order_id", F.col("label").alias("service")),
        "customer_id",
    )


def get_paying_members(
    enrollments: DataFrame, enrollment_renewals: DataFrame
) -> DataFrame:
    """Return one row per enrollment and paid enrollment fee. A member with two fees is counted twice."""
    return skew_join(enrollments, enrollment_renewals, ["member_user_id", "order_id"])


def with_member_seq(members: DataFrame) -> DataFrame:
    """Add `member_seq`, each paying member's row number within their qualification window."""
    numbered = number_rows(
        materialize(members),
        WINDOW_KEY,
        MEMBER_SORT_ORDER,
        time_bucket("fee_ts", HOUR),
        "member_seq",
    )
    return numbered.withColumn("member_seq", F.col("member_seq").cast("int"))


def join_first_halves(df: DataFrame, first_halves: DataFrame) -> DataFrame:
    """Join on the window key, repeating each row for every first half that shares its window."""
    return skew_join(df, first_halves, WINDOW_KEY)


def build_member_pairs(members: DataFrame, first_halves: DataFrame) -> DataFrame:
    """Pair paying members in fee order and return one row per first half and `pair_tier`.

    A standard window has one pair per tier. A promotional window has a single pair, for the tier
    of the first half. The two members are stored in the `member1` and `member2` structs.
    """
    earliest_members = top_n_per_group(
        members,
        WINDOW_KEY,
        MEMBER_SORT_ORDER,
        PAIR_SIZE * len(AWARD_TIERS),
        rank="member_seq",
    )
    member = F.struct(
        F.col("member_user_id").alias("user_id"),
        "order_id",
        "service",
        "fee_ts",
        "renewal_ts",
    )
    is_odd = F.col("member_seq") % PAIR_SIZE == 1
    pairs = (
        earliest_members.groupBy(
            *WINDOW_KEY,
            F.ceil(F.col("member_seq") / PAIR_SIZE).cast("int").alias("pair"),
        )
        .agg(
            F.count("*").cast("int").alias("members"),
            F.count("renewal_ts").cast("int").alias("renewed_members"),
            F.max(F.when(is_odd, member)).alias("member1"),
            F.max(F.when(~is_odd, member)).alias("member2"),
        )
        .filter(F.col("is_standard") | (F.col("pair") == 1))
    )
    pair_tier = F.when(F.col("is_standard"), F.col("pair")).otherwise(F.col("tier"))
    return join_first_halves(pairs, first_halves).withColumn("pair_tier", pair_tier)


def flatten_member_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Flatten both member structs into top-level columns and add their user names."""
    columns = []
    for member in ("member1", "member2"):
        user_names = users.select("user_id", "user_name").toDF(
            f"{member}_user_id", f"{member}_user_name"
        )
        member_columns = {
            f"{member}_{field}": F.col(member)[field]
            for field in MEMBER_FIELDS
            if field != "user_name"
        }
        pairs = skew_join(
            pairs.withColumns(member_columns), user_names, f"{member}_user_id", "left"
        )
        columns += [f"{member}_{field}" for field in MEMBER_FIELDS]
    return pairs.select("entry_id", "pair_tier", "members", "renewed_members", *columns)


def filter_own_tier_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pair matching each first half's tier, which determines its payout eligibility."""
    return pairs.filter(F.col("pair_tier") == F.col("tier"))


def claims(
    pairs: DataFrame, ledger_types: DataFrame, rules: PayoutRules = PAYOUT_RULES
) -> DataFrame:
    """Build a second-half claim, for the same amount, for each first half whose own-tier pair has renewed."""
    renewal_date = date_of(F.greatest("member1.renewal_ts", "member2.renewal_ts"))
    earliest_date = F.date_add(date_of("earned_ts"), rules.earliest_payout_days)
    active_code = F.coalesce("active", F.lit(0))
    payout_types = ledger.get_ledger_type_per_tier(
        ledger_types, ledger.EARNING, second_half=True
    )
    all_claims = (
        filter_own_tier_pairs(pairs)
        .filter(F.col("renewed_members") == PAIR_SIZE)
        .join(payout_types, "tier", "left")
        .select(
            "entry_id",
            "user_id",
            "tier",
            "amount",
            "is_standard",
            "promo_start",
            "promo_end",
            F.col("earned_ts").alias("first_half_ts"),
            renewal_date.alias("renewal_date"),
            F.greatest(renewal_date, earliest_date).alias("earned_date"),
            F.col("type_code").alias("payout_type_code"),
            F.col("type_name").alias("payout_type"),
            F.when(F.col("agent_status") == 1, ACTIVE)
            .otherwise("Inactive")
            .alias("standing"),
            first_match(
                (active_code == code, label) for code, label in QUALIFICATIONS.items()
            ).alias("qualification"),
        )
    )
    sort_order = ["earned_date", "first_half_ts", "entry_id"]
    numbered = number_rows(
        all_claims,
        ["user_id", "tier"],
        sort_order,
        "earned_date",
        "claim_seq",
        size="claim_count",
    )
    return numbered.withColumn("claim_seq", F.col("claim_seq").cast("int"))


def find_duplicate_claims(all_claims: DataFrame) -> DataFrame:
    """Find active sponsors with multiple claims for the same tier. All such claims are held for manual review."""
    return (
        all_claims.filter(F.col("standing") == ACTIVE)
        .groupBy("user_id", "tier")
        .agg(
            F.count("*").alias("claims"),
            total("amount").alias("claimed_amount"),
            F.min_by("entry_id", "claim_seq").alias("first_entry_id"),
            F.max_by("entry_id", "claim_seq").alias("last_entry_id"),
        )
        .filter(F.col("claims") > 1)
    )


def with_hold_reason(
    all_claims: DataFrame, sources: Sources, rules: PayoutRules = PAYOUT_RULES
) -> DataFrame:
    """Add `hold_reason`, the first payout check that a claim fails, or null if it is payable.

    The last check reads the raw ledger, so a second half that was paid and then reversed is not paid again.
    """
    duplicates = find_duplicate_claims(all_claims).select(
        "user_id", "tier", F.lit(True).alias("is_duplicate")
    )
    paid_claims = _find_paid_claims(all_claims, sources, rules).select(
        "entry_id", F.lit(True).alias("was_paid")
    )
    hold_reason = first_match(
        [
            (F.col("standing") != ACTIVE, "SPONSOR_INACTIVE"),
            (F.col("is_duplicate"), "DUPLICATE_CLAIM"),
            (
                start_of_day("renewal_date")
                <= plus_days("first_half_ts", rules.earliest_renewal_days),
                "RENEWED_TOO_SOON",
            ),
            (F.col("was_paid"), "ALREADY_PAID"),
        ]
    )
    return (
        skew_join(all_claims, duplicates, ["user_id", "tier"], "left")
        .join(paid_claims, "entry_id", "left")
        .select(*all_claims.columns, hold_reason.alias("hold_reason"))
    )


def _find_paid_claims(
    all_claims: DataFrame, sources: Sources, rules: PayoutRules
) -> DataFrame:
    payout_types = ledger.get_ledger_type_per_tier(
        sources.ledger_types, ledger.EARNING, second_half=True
    )
    payouts = sources.ledger.join(payout_types, "type_code", "left_semi")
    user_payouts = skew_join(
        payouts, sources.promoters.select("promoter_id", "user_id"), "promoter_id"
    ).select(
        "user_id",
        F.col("type_code").alias("payout_type_code"),
        "amount",
        date_of("earned_ts").alias("paid_date"),
    )
    in_payout_window = calendar_days_between("first_half_ts", "paid_date").between(
        *rules.already_paid_days
    )
    return skew_join(
        all_claims,
        user_payouts.distinct(),
        ["user_id", "payout_type_code", "amount"],
        "left_semi",
        in_payout_window,
    )
