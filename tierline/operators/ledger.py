"""Extract bonuses from the ledger, largely by matching type names and free text, and assign ids to new entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true
from tierline.functions.text import contains
from tierline.operators.awards import LEVELS
from tierline.operators.joins import skew_join
from tierline.operators.ordered import number_rows
from tierline.rules import FIRST, SECOND
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

EARNING, REVERSAL = 0, 1

# Sentinel `reverses_id` for an entry that does not reference another entry.
UNLINKED = 0

# Keywords matched in type names and descriptions. "econd" also matches a missing or misspelt first letter.
BONUS_NAME = "Launch Bonus"
BONUS_ABBREVIATION = "LNB"
SECOND_HALF_TYPE = "2nd Half"
SECOND_HALF_KEYWORDS = ("econd", "2nd", "Part 2")
ADMIN_TYPE = "Admin"
ADMIN_REVERSAL_KEYWORDS = ("Launch", BONUS_ABBREVIATION)
ADMIN_EXCLUDED_KEYWORD = "Token"

# New entries get ids above this value, which the source system's id sequence never reaches.
RESERVED_ID_START = 2**62
# Number of hash buckets used to number new entries in parallel.
NUMBERING_SLICES = 4096


def _mentions_tier(column: str, level: int) -> Column:
    return contains(column, f"{BONUS_NAME} {level}")


def tier_from_type() -> Column:
    """Return the lowest tier mentioned in an entry's type name, or null if there is none."""
    return first_match((_mentions_tier("type_name", level), level) for level in LEVELS)


def mentioned_tiers() -> Column:
    """Return an array of all tiers mentioned in an entry's type name or description."""

    def is_mentioned(level: int) -> Column:
        has_abbreviation = contains("description", f"{BONUS_ABBREVIATION}{level}")
        return (
            _mentions_tier("type_name", level)
            | _mentions_tier("description", level)
            | has_abbreviation
        )

    return F.array_compact(
        F.array(*(F.when(is_mentioned(level), level) for level in LEVELS))
    )


def is_second_half_type() -> Column:
    """Return whether an entry has a second-half ledger type."""
    return contains("type_name", SECOND_HALF_TYPE)


def half_of_entry() -> Column:
    """Return which half of a bonus an entry pays, based on its type name or description."""
    return F.when(
        is_second_half_type() | contains("description", *SECOND_HALF_KEYWORDS), SECOND
    ).otherwise(FIRST)


def get_ledger_type_per_tier(
    ledger_types: DataFrame, kind: int, second_half: bool = False
) -> DataFrame:
    """Return each tier's active ledger type for the given kind and half, taking the lowest code if several match."""
    matching_types = ledger_types.filter(
        F.col("active")
        & (F.col("kind") == kind)
        & (is_second_half_type() == second_half)
    )
    tiers = F.array_compact(
        F.array(
            *(F.when(_mentions_tier("type_name", level), level) for level in LEVELS)
        )
    )
    return (
        matching_types.withColumn("tier", F.explode(tiers))
        .groupBy("tier")
        .agg(
            F.min(
                F.struct("type_code", "type_name", "elite_amount", "mixed_amount")
            ).alias("type")
        )
        .select("tier", "type.*")
    )


def get_bonuses_and_reversals(sources: Sources) -> DataFrame:
    """Return bonus (`is_bonus`) and reversal (`is_reversal`) entries with the promoter's `user_id`.

    Some reversals were booked as negative admin entries and can only be identified by their description.
    """
    is_bonus_type = F.col("active") & contains("type_name", BONUS_NAME)
    relevant_types = sources.ledger_types.filter(
        is_bonus_type | contains("type_name", ADMIN_TYPE)
    )
    is_admin_reversal = (
        contains("type_name", ADMIN_TYPE)
        & (F.col("amount") < 0)
        & contains("description", *ADMIN_REVERSAL_KEYWORDS)
        & ~contains("description", ADMIN_EXCLUDED_KEYWORD)
    )
    entries = (
        sources.ledger.drop("kind")
        .join(relevant_types, "type_code")
        .select(
            "entry_id",
            "promoter_id",
            "type_code",
            "type_name",
            "description",
            "amount",
            "earned_ts",
            "reverses_id",
            tier_from_type().alias("tier"),
            (is_bonus_type & (F.col("kind") == EARNING)).alias("is_bonus"),
            ((is_bonus_type & (F.col("kind") == REVERSAL)) | is_admin_reversal).alias(
                "is_reversal"
            ),
        )
        .filter(F.col("is_bonus") | F.col("is_reversal"))
    )
    promoters_with_user = skew_join(
        sources.promoters, sources.users.select("user_id"), "user_id", "left_semi"
    )
    return skew_join(
        entries, promoters_with_user.select("promoter_id", "user_id"), "promoter_id"
    )


def flag_reversed_bonuses(
    entries: DataFrame, reversals: DataFrame | None = None
) -> DataFrame:
    """Return the bonuses in `entries` with an `is_reversed` flag, based on `reversals` (default: `entries`).

    A linked reversal cancels the entry it references, which is also flagged `is_named`. An unlinked
    reversal cancels every bonus its user had earned up to that time, regardless of tier or amount.
    """
    reversals = (entries if reversals is None else reversals).filter("is_reversal")
    referenced_ids = reversals.select(
        F.col("reverses_id").alias("entry_id"), F.lit(True).alias("is_named")
    ).distinct()
    unlinked_reversals = reversals.filter(F.col("reverses_id") == UNLINKED)
    reversal_cutoffs = unlinked_reversals.groupBy("user_id").agg(
        F.max("earned_ts").alias("swept_until")
    )
    bonuses = entries.filter("is_bonus").join(referenced_ids, "entry_id", "left")
    return skew_join(bonuses, reversal_cutoffs, "user_id", "left").select(
        *entries.columns,
        is_true("is_named").alias("is_named"),
        is_true(F.col("is_named") | (F.col("earned_ts") <= F.col("swept_until"))).alias(
            "is_reversed"
        ),
    )


def get_net_bonuses(sources: Sources) -> DataFrame:
    """Return the bonus entries that have not been reversed, whether paid or unpaid."""
    return flag_reversed_bonuses(get_bonuses_and_reversals(sources)).filter(
        ~F.col("is_reversed")
    )


def assign_reserved_ids(
    entries: DataFrame, ledger: DataFrame, key: list[str]
) -> DataFrame:
    """Assign consecutive reserved ids above every id the ledger contains or references.

    `entries` must be unique by `key`.
    """
    reserved_entries = ledger.filter(
        (F.col("entry_id") > RESERVED_ID_START)
        | (F.col("reverses_id") > RESERVED_ID_START)
    )
    max_id = (
        reserved_entries.agg(F.max(F.greatest("entry_id", "reverses_id"))).first()[0]
        or RESERVED_ID_START
    )
    sliced = materialize(
        entries.withColumn("slice", F.pmod(F.xxhash64(*key), F.lit(NUMBERING_SLICES)))
    )
    numbered = number_rows(sliced, [], ["slice", *key], "slice", "entry_id")
    return numbered.withColumn("entry_id", F.col("entry_id") + max_id).drop("slice")
