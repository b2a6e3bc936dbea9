"""Determine which ledger entries to post for stored awards and cancellations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import is_true
from tierline.functions.text import equals_any
from tierline.functions.times import calendar_days_between, timestamp_ntz_lit
from tierline.operators import ledger, legacy
from tierline.operators.awards import (
    CAMPAIGN_CYCLE,
    has_two_participants,
    tier_to_level,
)
from tierline.operators.candidates import (
    get_all_sponsors,
    is_in_cycle,
    participants,
    get_referred_orders,
    with_eligibility,
)
from tierline.operators.joins import filter_by_keys, skew_join, union_all
from tierline.operators.tiers import assign_tiers
from tierline.rules import (
    CUSTOMER,
    FIRST,
    FORFEIT_RULES,
    HALVES,
    LEGACY_RULES,
    PAIR_SIZE,
    SECOND,
    ForfeitRules,
    LegacyRules,
)
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

AWARDED_HALF_KEY = ("sponsor_id", "tier", "half")

# Values of a promoter's `active` code.
QUALIFIED, CANCELLED = 1, 2


def with_earlier_entries(
    awards: DataFrame, linked_entries: DataFrame, sources: Sources
) -> DataFrame:
    """Add `tier` and `earlier`, the matching existing ledger entry if any, to one campaign's awards.

    A matching entry was posted manually or by legacy software, is not yet linked to an award, and was earned
    during the award's cycle, which lasts until the sponsor's next cycle. Entries flagged `is_reversed` also
    match, since reposting would undo the reversal, but unreversed entries take precedence.
    """
    cycle_window = Window.partitionBy(*AWARDED_HALF_KEY).orderBy("cycle_start")
    tiered_awards = awards.withColumn("tier", tier_to_level("award_tier"))
    award_cycles = tiered_awards.withColumn(
        "next_cycle_start", F.lead("cycle_start").over(cycle_window)
    )
    unlinked = ledger.flag_reversed_bonuses(
        ledger.get_bonuses_and_reversals(sources)
    ).join(linked_entries, "entry_id", "left_anti")
    entries = unlinked.select(
        F.col("promoter_id").alias("sponsor_id"),
        "tier",
        ledger.half_of_entry().alias("half"),
        "is_reversed",
        "earned_ts",
        "entry_id",
    )
    earned_ts = F.col("earned_ts")
    in_award_cycle = (earned_ts >= F.col("cycle_start")) & ~is_true(
        earned_ts >= F.col("next_cycle_start")
    )
    matches = (
        skew_join(entries, award_cycles, AWARDED_HALF_KEY, where=in_award_cycle)
        .groupBy("commission_id")
        .agg(F.min(F.struct("is_reversed", "earned_ts", "entry_id")).alias("earlier"))
    )
    return tiered_awards.join(matches, "commission_id", "left")


def flag_elite_awards(
    evidence: DataFrame, sources: Sources, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Return `pays_elite` per first half: true if two of its participants are customers or elite recruits."""
    recruit_ranks = sources.promoters.select("promoter_id", "rank_level").toDF(
        "candidate_key", "recruit_rank_level"
    )
    coupons = sources.orders.select(
        "order_id", "promo_coupon", "permanent_promo_coupon"
    )
    evidence_with_ranks = skew_join(
        evidence.filter(F.col("half") == FIRST), recruit_ranks, "candidate_key", "left"
    )
    is_elite = (F.col("candidate_type") == CUSTOMER) | legacy.is_elite_recruit(rules)
    return (
        skew_join(evidence_with_ranks, coupons, "order_id", "left")
        .groupBy("commission_id")
        .agg(has_two_participants("candidate_key", is_elite).alias("pays_elite"))
    )


def with_amounts(awards: DataFrame, sources: Sources) -> DataFrame:
    """Add `type_code` and `amount` to awards that have `tier`, `pays_elite` and `paid_by` (a nullable entry ID).

    A paid award takes both values from its ledger entry. Otherwise a first half uses its ledger type's rate,
    and a second half uses the first half's amount. The columns are null if no ledger type or rate is defined.
    """
    earning_types = union_all(
        ledger.get_ledger_type_per_tier(
            sources.ledger_types, ledger.EARNING, half == SECOND
        ).withColumn("half", F.lit(half))
        for half in HALVES
    )
    entries = sources.ledger.select("entry_id", "type_code", "amount").toDF(
        "paid_by", "paid_type", "paid_amount"
    )
    rate = F.when(F.col("pays_elite"), F.col("elite_amount")).otherwise(
        F.col("mixed_amount")
    )
    first_half_amount = F.max(
        F.when(F.col("half") == FIRST, F.coalesce("paid_amount", rate))
    )
    return skew_join(
        awards.join(earning_types, ["tier", "half"], "left"), entries, "paid_by", "left"
    ).select(
        *awards.columns,
        F.coalesce("paid_type", "type_code").alias("type_code"),
        F.coalesce(
            "paid_amount",
            first_half_amount.over(Window.partitionBy(*CAMPAIGN_CYCLE, "tier")),
        ).alias("amount"),
    )


def find_forfeited_bonuses(
    sources: Sources,
    run_time: datetime,
    rules: LegacyRules = LEGACY_RULES,
    forfeit_rules: ForfeitRules = FORFEIT_RULES,
) -> DataFrame:
    """Find unreversed bonuses, of either half, whose tier dropped below two qualifiers due to early cancellations.

    `qualifiers_before` counts a tier's qualifiers when its first bonus was earned. `qualifiers_left`
    excludes those who cancelled early as of `run_time` and includes any added later. The ledger does
    not record which rule set a bonus was earned under, so each count is the greater of the tier's
    participants under the current rules and the qualifiers in its stored window. Bonuses that lacked a
    pair when earned, or that predate the current cycle, are left for reconciliation.
    """
    in_current_cycle = F.col("earned_ts").between(
        F.col("tier1_start"), timestamp_ntz_lit(run_time)
    )
    bonuses = ledger.get_net_bonuses(sources).filter(
        (F.col("amount") > 0) & F.isnotnull("tier")
    )
    cycle_starts = sources.promoters.select("promoter_id", "tier1_start")
    current_bonuses = materialize(
        skew_join(bonuses, cycle_starts, "promoter_id", "left_semi", in_current_cycle)
    )
    # Each (sponsor, tier) is evaluated as of a different time, so its `case_id` serves as a surrogate sponsor ID.
    cases = current_bonuses.groupBy("promoter_id", "tier").agg(
        F.min("entry_id").alias("case_id"), F.min("earned_ts").alias("first_earned_ts")
    )
    case_promoters = sources.promoters.join(cases, "promoter_id").withColumn(
        "promoter_id", F.col("case_id")
    )
    orders = materialize(_get_case_orders(sources, cases, run_time, forfeit_rules))
    counts = union_all(
        _count_tier_qualifiers(
            orders.filter(predicate), case_promoters, rules
        ).withColumnRenamed("headcount", name)
        for name, predicate in (
            ("qualifiers_before", "was_placed"),
            ("qualifiers_left", "NOT left_early"),
        )
    )
    forfeited_tiers = (
        counts.groupBy(
            F.col("sponsor_id").alias("case_id"), tier_to_level("label").alias("tier")
        )
        .agg(
            *(
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in ("qualifiers_before", "qualifiers_left")
            )
        )
        .filter(
            (F.col("qualifiers_before") >= PAIR_SIZE)
            & (F.col("qualifiers_left") < PAIR_SIZE)
        )
    )
    return skew_join(
        current_bonuses,
        forfeited_tiers.join(cases, ["case_id", "tier"]),
        ["promoter_id", "tier"],
    )


def _get_case_orders(
    sources: Sources, cases: DataFrame, run_time: datetime, forfeit_rules: ForfeitRules
) -> DataFrame:
    """Return each case's referred orders that were not yet cancelled at `first_earned_ts`, marked as active."""
    filtered_sources = sources.replacing(
        member_orders=sources.orders.filter(equals_any("status", "Active", "Cancelled"))
    )
    referred_orders = get_referred_orders(
        filtered_sources,
        get_all_sponsors(filter_by_keys(sources.promoters, cases, "promoter_id")),
    )
    placed_ts = F.coalesce("order_ts", "created_ts")
    cancelled_ts = F.when(equals_any("status", "Cancelled"), F.col("status_ts"))
    is_cancelled = equals_any("status", "Cancelled") | is_true(
        F.col("recruit_active") == CANCELLED
    )
    is_early = (cancelled_ts <= timestamp_ntz_lit(run_time)) & (
        calendar_days_between(placed_ts, cancelled_ts) <= forfeit_rules.within_days
    )
    case_columns = {
        "sponsor_id": F.col("case_id"),
        "was_placed": placed_ts <= F.col("first_earned_ts"),
        "left_early": is_cancelled
        & F.coalesce(is_early, F.lit(forfeit_rules.undated_counts)),
        "status": F.lit("Active"),
    }
    return (
        skew_join(
            referred_orders,
            cases.withColumnRenamed("promoter_id", "sponsor_id").drop("tier"),
            "sponsor_id",
        )
        .filter(~is_true(cancelled_ts <= F.col("first_earned_ts")))
        .withColumns(case_columns)
        .replace(CANCELLED, QUALIFIED, "recruit_active")
        .drop("schedules", "coupon_code")
    )


def _count_tier_qualifiers(
    referred_orders: DataFrame, promoters: DataFrame, rules: LegacyRules
) -> DataFrame:
    """Count qualifiers per sponsor and label, separately under the current and legacy rule sets."""
    current_rules = rules.eligibility
    candidates = with_eligibility(
        referred_orders.filter(is_in_cycle(current_rules)), (), current_rules
    )
    tier_counts = (
        assign_tiers(participants(candidates), current_rules.window_days)
        .groupBy("sponsor_id", "tier")
        .count()
    )
    window_counts = legacy.count_members(
        legacy.get_window_members(
            promoters, legacy.get_qualifiers(referred_orders, rules), rules
        )
    )
    all_counts = tier_counts.union(
        window_counts.select("sponsor_id", "window_name", legacy.qualifier_count())
    )
    return all_counts.toDF("sponsor_id", "label", "headcount")
