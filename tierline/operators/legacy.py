"""Legacy rules: post a first-half bonus directly to the ledger when a stored window has exactly two qualifiers.

Throughout this module, `sponsors` is the subset of the promoters table to evaluate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import (
    first_match,
    is_true,
    explode_structs,
    named_struct,
)
from tierline.functions.times import plus_days
from tierline.operators.awards import LEVELS, tier_to_level
from tierline.operators.candidates import (
    get_all_sponsors,
    get_referred_orders,
    rejection_reason,
)
from tierline.operators.joins import filter_by_keys, skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.rules import (
    AWARD_TIERS,
    LEGACY_RULES,
    PAIR_SIZE,
    PROMOTER,
    TIER1,
    TIER1_EXT,
    TIER2,
    TIER3,
    LegacyRules,
)
from tierline.sources.tables import Sources

WINDOW_NAMES = (TIER1, TIER1_EXT, TIER2, TIER3)
ELITE_PLAN, MIXED_PLAN = "Elite", "Mixed"
FIRST_HALF_TEXT = "First Half"


def with_direct_sponsors(
    promoters: DataFrame, changed_ids: DataFrame | None
) -> DataFrame:
    """Return the promoters whose `promoter_id` is in `changed_ids` and their direct sponsors, or all if it is None."""
    if changed_ids is None:
        return promoters
    self_and_sponsor_ids = F.explode(F.array("promoter_id", "sponsor_id")).alias(
        "promoter_id"
    )
    return filter_by_keys(
        promoters,
        filter_by_keys(promoters, changed_ids, "promoter_id").select(
            self_and_sponsor_ids
        ),
        "promoter_id",
    )


def is_elite_recruit(rules: LegacyRules = LEGACY_RULES) -> Column:
    """Return whether a recruit joined at the elite rank and paid for this order without a coupon."""
    has_coupon = is_true("promo_coupon") | is_true("permanent_promo_coupon")
    return is_true(F.col("recruit_rank_level") == rules.elite_rank) & ~has_coupon


def get_qualifiers(
    referred_orders: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Return the qualifiers: recruits with an eligible order, dated by enrolment, and eligible customer orders."""
    is_eligible = rejection_reason(
        (), rules.eligibility, waived=["PROMOTER_INACTIVE"]
    ).isNull()
    is_recruit = F.col("candidate_type") == PROMOTER
    return (
        referred_orders.filter(is_eligible)
        .groupBy(
            "sponsor_id",
            is_recruit.alias("is_recruit"),
            F.when(is_recruit, F.col("recruit_enroll_ts"))
            .otherwise(F.col("order_ts"))
            .alias("joined_ts"),
            F.when(is_recruit, F.col("candidate_key"))
            .otherwise(F.col("order_id"))
            .alias("qualifier_id"),
        )
        .agg(
            F.bool_or(is_true(F.col("recruit_active") == 1)).alias("is_active"),
            F.bool_or(~is_recruit | is_elite_recruit(rules)).alias("is_elite"),
        )
    )


def _window_bounds(rules: LegacyRules) -> dict[str, tuple[Column, Column]]:
    stored_bounds = {
        tier: (F.col(f"tier{n}_start"), F.col(f"tier{n}_end"))
        for n, tier in enumerate(AWARD_TIERS, start=1)
    }
    return stored_bounds | {
        TIER1_EXT: (
            F.col("tier1_start"),
            plus_days("tier1_start", rules.extension_days),
        )
    }


def _get_stored_windows(sponsors: DataFrame) -> DataFrame:
    bound_columns = (
        f"tier{level}_{bound}" for level in LEVELS for bound in ("start", "end")
    )
    return sponsors.select(F.col("promoter_id").alias("sponsor_id"), *bound_columns)


def get_window_members(
    sponsors: DataFrame, qualifiers: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Return the qualifiers in each window: all of its customer orders and its first two recruits.

    Tiers 2 and 3 exclude recruits selected for earlier regular tiers, so only the first six recruits
    per window can affect the result.
    """
    joined_ts = F.col("joined_ts")
    matching_windows = (
        F.when(
            (joined_ts >= start)
            & ((joined_ts < end) | (F.col("is_recruit") & (joined_ts == end))),
            name,
        )
        for name, (start, end) in _window_bounds(rules).items()
    )
    in_window = skew_join(
        qualifiers, _get_stored_windows(sponsors), "sponsor_id"
    ).select(
        *qualifiers.columns,
        F.explode(F.array_compact(F.array(*matching_windows))).alias("window_name"),
    )
    recruit = F.struct(
        "joined_ts", "qualifier_id", "is_recruit", "is_active", "is_elite"
    )
    earliest_recruits = top_n_per_group(
        in_window.filter("is_recruit"),
        ["sponsor_id", "window_name"],
        ["joined_ts", "qualifier_id"],
        PAIR_SIZE * len(LEVELS),
    )
    recruit_arrays = earliest_recruits.groupBy("sponsor_id").agg(
        *(
            F.sort_array(
                F.collect_list(F.when(F.col("window_name") == name, recruit))
            ).alias(name)
            for name in WINDOW_NAMES
        )
    )
    selections = {name: F.slice(name, 1, PAIR_SIZE) for name in (TIER1, TIER1_EXT)}
    selections[TIER2] = F.slice(F.array_except(TIER2, selections[TIER1]), 1, PAIR_SIZE)
    selections[TIER3] = F.slice(
        F.array_except(TIER3, F.concat(selections[TIER1], selections[TIER2])),
        1,
        PAIR_SIZE,
    )
    selected_per_window = recruit_arrays.select(
        "sponsor_id",
        explode_structs(
            named_struct(window_name=F.lit(name), picks=selection)
            for name, selection in selections.items()
        ),
    )
    recruits = selected_per_window.select(
        "sponsor_id", "window_name", F.inline("picks")
    )
    return recruits.unionByName(in_window.filter(~F.col("is_recruit")))


def count_members(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each window's members and determine its rate plan. Inactive recruits occupy a slot but are not counted."""
    return members.groupBy("sponsor_id", *extra_keys, "window_name").agg(
        F.count_if("is_active").alias("active_promoters"),
        F.count_if(~F.col("is_recruit")).alias("elite_orders"),
        F.when(F.count_if("is_elite") >= PAIR_SIZE, ELITE_PLAN)
        .otherwise(MIXED_PLAN)
        .alias("plan"),
    )


def compute_window_counts(
    sources: Sources, sponsors: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Return the counts and rate plan of every stored window with non-null bounds, including empty windows."""
    bounded_windows = (
        F.when(
            start.isNotNull() & end.isNotNull(), named_struct(window_name=F.lit(name))
        )
        for name, (start, end) in _window_bounds(rules).items()
    )
    windows = _get_stored_windows(sponsors).select(
        "sponsor_id", explode_structs(bounded_windows)
    )
    qualifiers = get_qualifiers(
        get_referred_orders(sources, get_all_sponsors(sponsors)), rules
    )
    return count_members(
        union_all([get_window_members(sponsors, qualifiers, rules), windows])
    )


def qualifier_count() -> Column:
    """Return the total number of qualifiers in a row of window counts."""
    return F.col("active_promoters") + F.col("elite_orders")


def compute_due_entries(
    window_counts: DataFrame,
    sponsors: DataFrame,
    sources: Sources,
    rules: LegacyRules = LEGACY_RULES,
    replaying: bool = False,
) -> DataFrame:
    """Return the ledger entries to post, given window counts per sponsor and `run_ts`.

    Each tier is posted at most once since its window's start. Tier 2 requires exactly one tier 1 entry
    that is at least a few minutes old, so the two are never posted in the same run. Tier 3 requires
    tier 2 and two recruits. When `replaying` past runs, a tier 2 entry created after `run_ts` does not
    satisfy that requirement.
    """
    type_code = F.get(
        F.lit(list(rules.first_half_types)), tier_to_level("window_name") - 1
    ).cast("long")
    rate = F.when(F.col("plan") == ELITE_PLAN, F.col("elite_amount")).otherwise(
        F.col("mixed_amount")
    )
    entry = named_struct(type_code="type_code", window_name="window_name", amount=rate)
    qualified = (
        window_counts.filter(
            (qualifier_count() == PAIR_SIZE)
            & ((F.col("window_name") != TIER3) | (F.col("elite_orders") == 0))
        )
        .withColumn("type_code", type_code)
        .join(sources.ledger_types, "type_code", "left")
        .groupBy("sponsor_id", "run_ts")
        .agg(
            *(
                F.max(F.when(F.col("window_name") == name, entry)).alias(name)
                for name in WINDOW_NAMES
            )
        )
    )
    run_ts = F.col("run_ts")
    is_unposted = {
        level: F.coalesce(f"posted{level}", F.lit(0)) == 0 for level in LEVELS
    }
    is_wait_elapsed = F.col("first_posted_ts1") < run_ts - F.make_dt_interval(
        mins=F.lit(rules.second_tier_wait_minutes)
    )
    tier1_entry = F.when(
        is_unposted[1],
        F.when(F.col(TIER1)["amount"] > 0, F.col(TIER1)).otherwise(F.col(TIER1_EXT)),
    )
    tier2_entry = F.when(
        is_unposted[2] & (F.col("posted1") == 1) & is_wait_elapsed, F.col(TIER2)
    )
    is_tier2_posted = (
        F.col("first_posted_ts2") <= run_ts if replaying else ~is_unposted[2]
    )
    is_tier2_due = tier2_entry.isNotNull() & (run_ts >= F.col("tier2_start"))
    tier3_entry = F.when(
        is_unposted[3] & (is_tier2_posted | is_tier2_due), F.col(TIER3)
    )
    sponsor_state = _get_stored_windows(sponsors).join(
        _summarize_posted_entries(sponsors, sources.ledger, rules), "sponsor_id", "left"
    )
    return skew_join(qualified, sponsor_state, "sponsor_id").select(
        F.col("sponsor_id").alias("promoter_id"),
        explode_structs([tier1_entry, tier2_entry, tier3_entry]),
        run_ts.alias("earned_ts"),
        plus_days(run_ts, rules.payment_delay_days).alias("payment_ts"),
        F.lit(FIRST_HALF_TEXT).alias("description"),
    )


def _summarize_posted_entries(
    sponsors: DataFrame, ledger: DataFrame, rules: LegacyRules
) -> DataFrame:
    """Return the count and earliest creation time of first-half entries since window start, per sponsor and tier."""
    first_halves = ledger.filter(F.col("type_code").isin(*rules.first_half_types))
    entries = first_halves.withColumnRenamed("promoter_id", "sponsor_id")
    created_ts = F.col("created_ts")
    posted_ts_by_level = {
        level: F.when(
            (F.col("type_code") == code) & (created_ts >= F.col(f"tier{level}_start")),
            created_ts,
        )
        for level, code in enumerate(rules.first_half_types, start=1)
    }
    return (
        skew_join(entries, _get_stored_windows(sponsors), "sponsor_id")
        .groupBy("sponsor_id")
        .agg(
            *(
                F.count(ts).alias(f"posted{level}")
                for level, ts in posted_ts_by_level.items()
            ),
            *(
                F.min(ts).alias(f"first_posted_ts{level}")
                for level, ts in posted_ts_by_level.items()
            ),
        )
    )


def advance_windows(
    promoters: DataFrame, entries: DataFrame, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Update each window start from the latest posted entry that affects it; `advanced` flags updated rows.

    A regular award starts the next tier's window. An extension award backdates the tier 2 and tier 3
    starts instead.
    """
    window_name = F.col("window_name")
    earned_ts = F.col("earned_ts")
    extension_case = (
        window_name == TIER1_EXT,
        plus_days(earned_ts, -rules.extension_setback_days),
    )
    new_starts = {
        "tier2_start": first_match([(window_name == TIER1, earned_ts), extension_case]),
        "tier3_start": first_match([(window_name == TIER2, earned_ts), extension_case]),
    }
    latest_starts = entries.groupBy("promoter_id").agg(
        *(
            F.max_by(
                start, F.when(start.isNotNull(), F.struct("earned_ts", "type_code"))
            ).alias(f"moved_{name}")
            for name, start in new_starts.items()
        )
    )
    return (
        promoters.join(latest_starts, "promoter_id", "left")
        .withColumns({name: F.coalesce(f"moved_{name}", name) for name in new_starts})
        .select(
            *promoters.columns,
            F.coalesce(*(f"moved_{name}" for name in new_starts))
            .isNotNull()
            .alias("advanced"),
        )
    )
