"""Compute awards. Each tier pays its first half when a pair qualifies, and its second when that pair and all lower ones renew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import (
    ColumnOrName,
    to_column,
    first_match,
    is_true,
    explode_structs,
    named_struct,
    stable_id,
)
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.candidates import CYCLE_KEY
from tierline.operators.joins import skew_join
from tierline.operators.renewals import with_order_renewal, with_renewal_flag
from tierline.rules import (
    AWARD_TIERS,
    BONUS_RULES,
    FIRST,
    PAIR_SIZE,
    SECOND,
    TIER1,
    TIER1_EXT,
    TIER2,
    TIER3,
    BonusRules,
)
from tierline.sizing import materialize_if_large
from tierline.sources.scratch import materialize

CAMPAIGN_CYCLE = ("promotion_id", *CYCLE_KEY)
AWARD_KEY = (*CAMPAIGN_CYCLE, "award_tier", "half")
LEVELS = (1, 2, 3)

# Spark compares the first sort key column without fetching rows, so the low-cardinality campaign id goes last.
_SPONSOR_FIRST_KEY = (*CYCLE_KEY, "promotion_id")


def with_commission_id(rows: DataFrame) -> DataFrame:
    """Prepend a deterministic `commission_id` column derived from the award key."""
    return rows.select(stable_id(*AWARD_KEY).alias("commission_id"), "*")


def tier_to_level(tier: ColumnOrName) -> Column:
    """Map a tier label to the award level it counts towards, or null if there is none."""
    label = to_column(tier)
    return first_match(
        [(label.isin(TIER1, TIER1_EXT), 1), (label == TIER2, 2), (label == TIER3, 3)]
    )


def level_to_award_tier(level: Column) -> Column:
    """Map an award level to its tier label. Returns null for a null level."""
    return F.get(F.lit(list(AWARD_TIERS)), level - 1)


def count_consecutive_levels(conditions: Sequence[Column]) -> Column:
    """Count the consecutive levels whose condition is true, starting from the first."""
    return first_match(
        (~is_true(condition), count) for count, condition in enumerate(conditions)
    ).otherwise(len(conditions))


def count_earned_levels(tier_conditions: dict[str, Column]) -> Column:
    """Count the first halves earned, given a condition per tier. The extension earns level 1 but unlocks no higher level."""
    return F.greatest(
        count_consecutive_levels([tier_conditions[tier] for tier in AWARD_TIERS]),
        is_true(tier_conditions[TIER1_EXT]).cast("int"),
    )


def has_two_participants(participant: ColumnOrName, condition: Column) -> Column:
    """Aggregate: whether the rows matching `condition` have at least two distinct participants. Avoids a distinct count."""
    matching_participant = F.when(condition, to_column(participant))
    return is_true(F.min(matching_participant) < F.max(matching_participant))


def compute_earned_awards(
    classified: DataFrame,
    good_payments: DataFrame,
    rules: BonusRules = BONUS_RULES,
    cycle_key: Sequence[str] = CYCLE_KEY,
) -> DataFrame:
    """Compute the awards earned from freshly classified participants and good payments, ignoring earlier runs."""
    with_level = classified.withColumn("level", tier_to_level("tier")).filter(
        F.isnotnull("level")
    )
    at_level = {level: F.col("level") == level for level in LEVELS}
    counts = (
        with_order_renewal(with_level, good_payments, rules)
        .groupBy(*cycle_key)
        .agg(
            F.bool_or(F.col("tier") == TIER1_EXT).alias("via_extension"),
            *(
                F.count_if(at_level[level]).alias(f"participants{level}")
                for level in LEVELS
            ),
            *(
                F.count_if(at_level[level] & F.col("has_renewal")).alias(
                    f"renewed{level}"
                )
                for level in LEVELS
            ),
        )
    )
    max_level_by_half = {
        half: count_consecutive_levels(
            [F.col(f"{prefix}{level}") >= PAIR_SIZE for level in LEVELS]
        )
        for half, prefix in ((FIRST, "participants"), (SECOND, "renewed"))
    }

    def build_award(level: int, half: str) -> Column:
        return named_struct(
            award_tier=F.lit(AWARD_TIERS[level - 1]),
            half=F.lit(half),
            participants=f"participants{level}",
            renewed=f"renewed{level}",
        )

    awards = (
        F.when(max_level_by_half[half] >= level, build_award(level, half))
        for level in LEVELS
        for half in max_level_by_half
    )
    return counts.select(*cycle_key, explode_structs(awards), "via_extension")


def build_award_details(
    trackings: DataFrame,
    stored_details: DataFrame | None,
    orders: DataFrame,
    payments: DataFrame,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Return one row per award and supporting tracking, taking previously stored details into account.

    Evidence is never withdrawn: a tracking that once supported a first half can still renew, and so
    earn the second half, after it has been retired. A second half is supported by the renewed trackings
    of its own tier and of all lower tiers.
    """
    with_level = trackings.withColumn("level", tier_to_level("tier")).filter(
        F.isnotnull("level")
    )
    flagged = _with_support_flag(
        with_renewal_flag(with_level, orders, payments, rules), with_level
    ).select(
        *CAMPAIGN_CYCLE,
        "tracking_id",
        "candidate_key",
        "level",
        "has_renewal",
        "supports",
    )
    evidence = _first_half_evidence(materialize(flagged), stored_details)
    level = F.col("level")
    renewed_levels = count_consecutive_levels(
        [has_two_participants("candidate_key", level == n) for n in LEVELS]
    )
    cycle_renewals = (
        evidence.filter("has_renewal")
        .groupBy(*CAMPAIGN_CYCLE)
        .agg(renewed_levels.alias("renewed_levels"))
    )
    first_half = named_struct(award_tier=level_to_award_tier(level), half=F.lit(FIRST))
    second_halves = [
        F.when(
            F.col("has_renewal")
            & F.lit(award_level).between(level, F.col("renewed_levels")),
            named_struct(award_tier=F.lit(tier), half=F.lit(SECOND)),
        )
        for award_level, tier in enumerate(AWARD_TIERS, start=1)
    ]
    return (
        skew_join(evidence, cycle_renewals, _SPONSOR_FIRST_KEY, "left")
        .select(
            *CAMPAIGN_CYCLE,
            explode_structs([first_half, *second_halves]),
            "tracking_id",
        )
        .select("tracking_id", *AWARD_KEY)
        .transform(with_commission_id)
    )


def _with_support_flag(rows: DataFrame, trackings: DataFrame) -> DataFrame:
    """Add `supports`: whether the row currently counts towards the first half of its `level`, given its cycle's trackings."""
    tier = F.col("tier")
    has_pair = {
        label: has_two_participants("candidate_key", tier == label)
        for label in (*AWARD_TIERS, TIER1_EXT)
    }
    cycle_summary = (
        trackings.filter("is_current")
        .groupBy(*CAMPAIGN_CYCLE)
        .agg(
            count_earned_levels(has_pair).alias("earned_levels"),
            F.bool_or(tier == TIER1).alias("has_regular_tier1"),
        )
    )
    is_superseded = (tier == TIER1_EXT) & F.col("has_regular_tier1")
    supports = (
        F.col("is_current")
        & (F.col("level") <= F.col("earned_levels"))
        & ~is_superseded
    )
    return skew_join(rows, cycle_summary, _SPONSOR_FIRST_KEY, "left").withColumn(
        "supports", is_true(supports)
    )


def _first_half_evidence(
    trackings: DataFrame, stored_details: DataFrame | None
) -> DataFrame:
    """Return trackings that support a first half now or did in an earlier run. Only non-supporting rows need a lookup."""
    supporting = trackings.filter("supports")
    non_supporting = trackings.filter("NOT supports")
    if stored_details is None:
        return supporting
    stored_first_halves = prefilter_if_large(
        stored_details.filter(F.col("half") == FIRST), non_supporting, "tracking_id"
    )
    return supporting.unionByName(
        materialize_if_large(
            non_supporting.join(stored_first_halves, "tracking_id", "left_semi")
        )
    )
