"""Bonus programme performance metrics and what-if analysis of alternative rules."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, named_struct
from tierline.functions.times import (
    date_of,
    timestamp_ntz_lit,
    start_of_month,
    plus_days,
)
from tierline.operators import legacy
from tierline.operators.awards import (
    LEVELS,
    level_to_award_tier,
    compute_earned_awards,
    has_two_participants,
    tier_to_level,
    count_earned_levels,
    count_consecutive_levels,
)
from tierline.operators.candidates import CYCLE_KEY, participants, get_sponsor_cycles
from tierline.operators.joins import create_literal_df, skew_join, union_all
from tierline.operators.renewals import good_payments, with_order_renewal
from tierline.operators.static_windows import assign_static_tiers
from tierline.operators.tiers import assign_tiers
from tierline.plans.standings import Standings
from tierline.rules import (
    AWARD_TIERS,
    BONUS_RULES,
    FIRST,
    HALVES,
    LEGACY_RULES,
    PAIR_SIZE,
    TIER1,
    TIER1_EXT,
    TIER2,
    TIER3,
    BonusRules,
    LegacyRules,
)
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources


def build_funnel(standings: Standings) -> DataFrame:
    """Count the sponsors who reached each funnel stage, tier and award half, by cycle start month."""
    rules = standings.rules
    candidates = materialize(standings.candidates)
    tiers = assign_tiers(participants(candidates), rules.window_days)
    events = union_all(
        [
            standings.cycles.select("cycle_start", F.lit(True).alias("began")),
            candidates.groupBy(*CYCLE_KEY).agg(
                F.bool_or("is_eligible").alias("has_eligible")
            ),
            compute_earned_awards(
                tiers, good_payments(standings.sources.payments), rules
            ),
        ]
    )
    return events.groupBy(start_of_month("cycle_start").alias("cycle_month")).agg(
        F.count("began").alias("cycles"),
        F.count("has_eligible").alias("with_candidates"),
        F.count_if("has_eligible").alias("with_eligible"),
        *(
            F.count_if((F.col("half") == half) & (F.col("award_tier") == tier)).alias(
                f"{half.lower()}_half_{level}"
            )
            for half in HALVES
            for level, tier in enumerate(AWARD_TIERS, start=1)
        ),
        F.count_if((F.col("half") == FIRST) & F.col("via_extension")).alias(
            "by_extension"
        ),
    )


def summarize_rejections(candidates: DataFrame) -> DataFrame:
    """Count rejected candidates by type, reason and product, with rollup subtotals."""
    return (
        candidates.filter(~F.col("is_eligible"))
        .rollup("candidate_type", "reason", "product_code")
        .agg(
            F.count("*").alias("candidates"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("sponsor_id").alias("sponsors"),
        )
    )


def find_sponsors_near_next_tier(
    sources: Sources,
    campaign: int | str,
    as_of: datetime,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Return the next attainable tier, participants needed and deadline for sponsors with an open window at `as_of`."""
    as_of_ts = timestamp_ntz_lit(as_of)
    window_days = rules.window_days
    is_active_cycle = F.col("cycle_start").between(
        plus_days(as_of_ts, -rules.cycle_days), as_of_ts
    )
    active_cycles = get_sponsor_cycles(sources.promoters).filter(is_active_cycle)
    progress = (
        Standings(sources, campaign, rules, active_cycles)
        .tiers.groupBy("sponsor_id")
        .agg(
            *(F.max(name).alias(name) for name in ("tier2_start", "tier3_start")),
            *(
                F.count_if(F.col("tier") == tier).alias(tier)
                for tier in (TIER1_EXT, TIER2, TIER3)
            ),
        )
    )

    def build_goal(tier: str, count_col: str, deadline: Column) -> Column:
        needed = (PAIR_SIZE - F.coalesce(count_col, F.lit(0))).cast("int")
        return named_struct(next_tier=F.lit(tier), needed=needed, deadline_ts=deadline)

    next_goal = first_match(
        [
            (
                F.isnotnull("tier3_start"),
                build_goal(TIER3, TIER3, plus_days("tier3_start", window_days)),
            ),
            (
                F.isnotnull("tier2_start"),
                build_goal(TIER2, TIER2, plus_days("tier2_start", window_days)),
            ),
            (
                plus_days("cycle_start", window_days) >= as_of_ts,
                build_goal(TIER1, TIER1_EXT, plus_days("cycle_start", window_days)),
            ),
        ]
    ).otherwise(
        build_goal(TIER1_EXT, TIER1_EXT, plus_days("cycle_start", rules.extension_days))
    )
    return (
        active_cycles.join(progress, "sponsor_id", "left")
        .select("sponsor_id", next_goal.alias("goal"))
        .select("sponsor_id", "goal.*")
        .filter((F.col("needed") > 0) & (F.col("deadline_ts") >= as_of_ts))
    )


def renewals_to_chase(standings: Standings, today: date) -> DataFrame:
    """Return participants who can still renew towards a pending second-half award, with their renewal deadline.

    A tier is pending if it has earned its first half but has fewer than two renewals, and both it and
    every lower tier can still reach two. Only an order's first two payments count, so an order that
    has made both without renewing is excluded regardless of its deadline.
    """
    rules = standings.rules
    tiered_participants = standings.tiers.withColumn(
        "award_tier", level_to_award_tier(tier_to_level("tier"))
    ).filter(F.isnotnull("award_tier"))
    renewal_status = materialize(
        with_order_renewal(
            tiered_participants, good_payments(standings.sources.payments), rules
        ).select(
            "sponsor_id",
            "award_tier",
            "candidate_key",
            "order_id",
            "has_renewal",
            "second_payment_id",
            F.date_add(date_of("order_ts"), rules.latest_renewal_day).alias("last_day"),
        )
    )
    pending_tiers = (
        renewal_status.groupBy("sponsor_id", "award_tier")
        .agg(
            F.count("*").alias("participants"),
            (PAIR_SIZE - F.count_if("has_renewal")).alias("renewals_needed"),
        )
        .filter((F.col("participants") >= PAIR_SIZE) & (F.col("renewals_needed") > 0))
    )
    can_renew = (
        ~F.col("has_renewal")
        & F.isnull("second_payment_id")
        & (F.col("last_day") >= F.lit(today))
    )
    level = tier_to_level("award_tier")
    reachable_flags = [
        F.count_if((level == target_level) & (F.col("has_renewal") | can_renew))
        >= PAIR_SIZE
        for target_level in LEVELS
    ]
    reachable_levels = renewal_status.groupBy("sponsor_id").agg(
        count_consecutive_levels(reachable_flags).alias("reachable_levels")
    )
    pending_tiers = pending_tiers.join(reachable_levels, "sponsor_id").filter(
        level <= F.col("reachable_levels")
    )
    return skew_join(
        renewal_status.filter(can_renew), pending_tiers, ["sponsor_id", "award_tier"]
    ).select(
        "sponsor_id",
        "award_tier",
        "candidate_key",
        "order_id",
        "last_day",
        "renewals_needed",
    )


def analyze_window_sensitivity(
    sources: Sources,
    campaign: int | str,
    lengths: Sequence[int],
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Count awards for each window length, and how many are gained or lost relative to the current length.

    A participant's first qualifying order is the same for every length that includes it, so candidates
    are computed once for the longest window and tiers are then assigned for all lengths in one pass.
    """
    all_lengths = sorted({*lengths, rules.window_days})
    max_window_standings = Standings(
        sources, campaign, replace(rules, window_days=max(all_lengths))
    )
    window_days = F.col("window_days")
    scenario_key = [*CYCLE_KEY, "window_days"]
    scenario_participants = max_window_standings.participants.withColumn(
        "window_days", F.explode(F.lit(all_lengths))
    ).filter(
        F.col("order_ts") <= plus_days("cycle_start", window_days * len(AWARD_TIERS))
    )
    awards = compute_earned_awards(
        assign_tiers(scenario_participants, window_days, scenario_key),
        good_payments(sources.payments),
        rules,
        scenario_key,
    )
    lengths_by_award = awards.groupBy("sponsor_id", "award_tier", "half").agg(
        F.collect_set(window_days).alias("lengths")
    )
    award_types = [
        named_struct(award_tier=F.lit(tier), half=F.lit(half))
        for tier in AWARD_TIERS
        for half in HALVES
    ]
    in_scenario = F.array_contains("lengths", window_days)
    in_baseline = F.array_contains("lengths", rules.window_days)
    return (
        union_all([lengths_by_award, create_literal_df(sources.spark, award_types)])
        .withColumn("window_days", F.explode(F.lit(sorted(set(lengths)))))
        .groupBy("window_days", "award_tier", "half")
        .agg(
            F.count_if(in_scenario).alias("awards"),
            F.count_if(in_scenario & ~in_baseline).alias("gained"),
            F.count_if(in_baseline & ~in_scenario).alias("lost"),
        )
    )


def compare_rule_sets(
    standings: Standings, legacy_rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Count first-half awards for each sponsor with a cycle under the current, static-window and legacy rules."""
    sources = standings.sources
    levels_from_pairs = count_earned_levels(
        {
            name: has_two_participants("candidate_key", F.col("tier") == name)
            for name in legacy.WINDOW_NAMES
        }
    )
    levels_from_windows = count_earned_levels(
        {name: F.bool_or(F.col("window_name") == name) for name in legacy.WINDOW_NAMES}
    )
    full_windows = legacy.compute_window_counts(
        sources, sources.promoters, legacy_rules
    ).filter(legacy.qualifier_count() == PAIR_SIZE)
    rule_sets = {
        "current_tiers": (standings.tiers, levels_from_pairs),
        "static_tiers": (assign_static_tiers(sources, legacy_rules), levels_from_pairs),
        "legacy_tiers": (full_windows, levels_from_windows),
    }
    comparison = standings.cycles.select("sponsor_id")
    for name, (df, earned_levels) in rule_sets.items():
        comparison = comparison.join(
            df.groupBy("sponsor_id").agg(earned_levels.alias(name)),
            "sponsor_id",
            "left",
        )
    return comparison.fillna(0).withColumn(
        "all_agree", F.least(*rule_sets) == F.greatest(*rule_sets)
    )
