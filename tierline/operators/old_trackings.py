"""Normalize, backfill and validate trackings from an older release, which lack columns, log rows and clean labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import normalize_text
from tierline.operators.constraints import Constraints, find_violations
from tierline.operators.history import CANDIDATE_KEY, change_type
from tierline.operators.joins import skew_join
from tierline.rules import CANDIDATE_TYPES, PROMOTER, TIER_LABELS
from tierline.sources.schemas import SCHEMAS

CONSTRAINTS = Constraints(
    "tracking_id",
    required=("customer_id", "user_id", "candidate_type", "is_current"),
    allowed={"tier": TIER_LABELS, "candidate_type": CANDIDATE_TYPES},
    natural_key=(*CANDIDATE_KEY, "folded_tier"),
    foreign_keys={"promotion_id": ("promotions", "promotion_id")},
)


def _participant_key() -> Column:
    return F.coalesce("promoter_id", -F.col("customer_id"))


def _is_current() -> Column:
    return F.coalesce("is_current", F.lit(True))


def add_missing_columns(trackings: DataFrame) -> DataFrame:
    """Add the nullable columns that are missing from an older schema, filled with nulls."""
    missing_fields = [
        field
        for field in SCHEMAS["stored_trackings"]
        if field.nullable and field.name not in trackings.columns
    ]
    return trackings.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def normalize_old_trackings(trackings: DataFrame) -> DataFrame:
    """Prepare old trackings for the award job: derive `candidate_key`, clean tier labels and default `is_current`."""
    return add_missing_columns(trackings).withColumns(
        {
            "candidate_key": _participant_key(),
            "tier": F.upper(F.rtrim("tier")),
            "is_current": _is_current(),
        }
    )


def backfill_trackings(
    trackings: DataFrame, promoters: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Fill nulls in the audit and participant columns; `changed` flags rows where any value was filled.

    A recruit's customer, user and type are filled only if the recruit has a customer account.
    """
    first_accounts = accounts.groupBy("user_id").agg(
        F.min("customer_id").alias("own_customer_id")
    )
    promoter_accounts = skew_join(
        promoters.select("promoter_id", "user_id"), first_accounts, "user_id"
    ).select(
        "promoter_id",
        "own_customer_id",
        F.col("user_id").alias("own_user_id"),
        F.lit(PROMOTER).alias("own_type"),
    )
    filled_columns = {
        "customer_id": F.coalesce("customer_id", "own_customer_id"),
        "user_id": F.coalesce("user_id", "own_user_id"),
        "candidate_type": F.coalesce("candidate_type", "own_type"),
        "is_current": _is_current(),
        "first_seen_at": F.coalesce("first_seen_at", "created_at"),
        "last_seen_at": F.coalesce("last_seen_at", "created_at"),
    }
    is_changed = F.greatest(
        *(
            F.col(name).isNull() & value.isNotNull()
            for name, value in filled_columns.items()
        )
    )
    return (
        skew_join(
            add_missing_columns(trackings), promoter_accounts, "promoter_id", "left"
        )
        .withColumns({**filled_columns, "changed": is_changed})
        .drop("own_customer_id", "own_user_id", "own_type")
    )


def backfill_transition_log(trackings: DataFrame) -> DataFrame:
    """Build a transition log row for each tracking that was inactivated before the log existed.

    Its replacement is the latest current tracking with the same cycle, participant and order.
    """
    normalized = normalize_old_trackings(trackings)
    replacements = (
        normalized.filter("is_current")
        .groupBy(*CANDIDATE_KEY)
        .agg(F.max("tracking_id").alias("replacement_tracking_id"))
    )
    unlogged = normalized.filter(
        ~F.col("is_current") & F.isnull("transition_logged_at")
    )
    return skew_join(unlogged, replacements, CANDIDATE_KEY, "left").select(
        F.col("tracking_id").alias("previous_tracking_id"),
        "replacement_tracking_id",
        change_type().alias("change_type"),
        F.coalesce("inactivated_at", "last_seen_at", "created_at").alias("created_at"),
    )


def find_tracking_violations(trackings: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per tracking, violated constraint and offending column."""
    keyed = add_missing_columns(trackings).withColumns(
        {"candidate_key": _participant_key(), "folded_tier": normalize_text("tier")}
    )
    return find_violations(keyed, CONSTRAINTS, {"promotions": promotions}.get)
