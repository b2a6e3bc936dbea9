"""Find the orders attributed to each sponsor and evaluate their bonus eligibility.

A participant is a recruited promoter or a referred customer account. Both are identified by `candidate_key`:
the promoter ID or the negated customer ID. An order linked to a sponsor through both paths counts twice.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true
from tierline.functions.text import equals_any
from tierline.functions.times import plus_days
from tierline.operators.joins import skew_join, union_all
from tierline.rules import BONUS_RULES, CUSTOMER, PROMOTER, BonusRules
from tierline.sources.tables import Sources

CYCLE_KEY = ("sponsor_id", "cycle_start")
ELIGIBILITY_FLAGS = (
    "is_elite",
    "promo_coupon",
    "permanent_promo_coupon",
    "free_commission",
    "dag_customer",
    "promo_price",
)


def is_active_order() -> Column:
    """Return whether an order's status is Active."""
    return equals_any("status", "Active")


def get_all_sponsors(promoters: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every promoter as a sponsor. `cycle_start` is null unless the tier 1 window has a start and an end."""
    return promoters.select(
        F.col("promoter_id").alias("sponsor_id"),
        F.col("user_id").alias("sponsor_user_id"),
        F.when(F.isnotnull("tier1_end"), F.col("tier1_start")).alias("cycle_start"),
        *extra_columns,
    )


def get_sponsor_cycles(promoters: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the sponsors that have a bonus cycle."""
    return get_all_sponsors(
        promoters.filter(F.isnotnull("tier1_start") & F.isnotnull("tier1_end")),
        *extra_columns,
    )


def get_recruit_accounts(sources: Sources, sponsors: DataFrame) -> DataFrame:
    """Return the customer accounts of each sponsor's recruited promoters, with the recruit's status columns."""
    recruits = sources.promoters.select(
        "sponsor_id",
        "user_id",
        F.col("promoter_id").alias("candidate_key"),
        F.lit(PROMOTER).alias("candidate_type"),
        *(
            F.col(name).alias(f"recruit_{name}")
            for name in ("active", "free_type", "rank_level", "enroll_ts")
        ),
    )
    profiles = sources.users.select(
        "user_id", F.isnotnull("special_code").alias("recruit_is_special")
    )
    enriched_recruits = skew_join(
        skew_join(recruits, sponsors, "sponsor_id"), profiles, "user_id"
    )
    return skew_join(
        enriched_recruits, sources.accounts.select("user_id", "customer_id"), "user_id"
    )


def get_referred_accounts(sources: Sources, sponsors: DataFrame) -> DataFrame:
    """Return the customer accounts referred by each sponsor's user, excluding self-referrals."""
    accounts = sources.accounts.filter(
        F.col("user_id") != F.col("sponsor_user_id")
    ).select(
        "sponsor_user_id",
        "user_id",
        "customer_id",
        (-F.col("customer_id")).alias("candidate_key"),
        F.lit(CUSTOMER).alias("candidate_type"),
    )
    return skew_join(accounts, sponsors, "sponsor_user_id")


def get_sponsored_accounts(sources: Sources, sponsors: DataFrame) -> DataFrame:
    """Return one row per sponsor, participant and account, covering both recruits and referrals."""
    return union_all(
        [
            get_recruit_accounts(sources, sponsors),
            get_referred_accounts(sources, sponsors),
        ]
    )


def get_referred_orders(sources: Sources, sponsors: DataFrame) -> DataFrame:
    """Return one row per sponsor, participant and order, regardless of order date or status."""
    return skew_join(
        sources.orders, get_sponsored_accounts(sources, sponsors), "customer_id"
    )


def is_in_cycle(rules: BonusRules = BONUS_RULES) -> Column:
    """Return whether a referred order was placed during its sponsor's cycle."""
    return F.col("order_ts").between(
        F.col("cycle_start"), plus_days("cycle_start", rules.cycle_days)
    )


def get_candidate_orders(
    sources: Sources, cycles: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return the referred orders placed during the given cycles."""
    return get_referred_orders(sources, cycles).filter(is_in_cycle(rules))


def rejection_reason(
    excluded_products: Collection[int],
    rules: BonusRules = BONUS_RULES,
    waived: Collection[str] = (),
) -> Column:
    """Return the first rule that a referred order fails, skipping `waived` rules, or null if it is eligible."""
    product = F.col("product_code")
    is_promoter = F.col("candidate_type") == PROMOTER
    is_customer = F.col("candidate_type") == CUSTOMER
    rejection_conditions = {
        "PROMOTER_INACTIVE": is_promoter & (F.col("recruit_active") != 1),
        "PROMOTER_FREETYPE": is_promoter & (F.col("recruit_free_type") != 0),
        "PROMOTER_SPECIALCODE": is_promoter & F.col("recruit_is_special"),
        "ORDER_STATUS": ~is_active_order(),
        "EXCLUDED_PRODUCT": product.isin(list(excluded_products)),
        "PROMOTER_PRODUCT": is_promoter & ~product.isin(list(rules.promoter_products)),
        "CUSTOMER_PRODUCT": is_customer & ~product.isin(list(rules.customer_products)),
        "NOT_ELITE": is_customer & ~is_true("is_elite"),
        "PROMO_COUPON": is_customer & F.col("promo_coupon"),
        "PERMANENT_PROMO_COUPON": is_customer & F.col("permanent_promo_coupon"),
        "FREE_COMMISSION": F.col("free_commission"),
        "DAG_CUSTOMER": F.col("dag_customer"),
        "PROMO_PRICE": F.col("promo_price"),
    }
    return first_match(
        (condition, reason)
        for reason, condition in rejection_conditions.items()
        if reason not in waived
    )


def evaluate_candidates(
    sources: Sources,
    cycles: DataFrame,
    excluded_products: Collection[int],
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Return all candidate orders in the given cycles with their eligibility flag and rejection reason."""
    return with_eligibility(
        get_candidate_orders(sources, cycles, rules), excluded_products, rules
    )


def with_eligibility(
    orders: DataFrame,
    excluded_products: Collection[int],
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Select the candidate output columns and add the rejection `reason` and `is_eligible`."""
    candidates = orders.select(
        *CYCLE_KEY,
        "sponsor_user_id",
        "candidate_key",
        "candidate_type",
        "customer_id",
        "user_id",
        "order_id",
        "order_ts",
        "product_code",
        F.coalesce("status", F.lit("")).alias("order_status"),
        *ELIGIBILITY_FLAGS,
        F.col("product_code")
        .isin(list(excluded_products))
        .alias("is_excluded_product"),
        rejection_reason(excluded_products, rules).alias("reason"),
    )
    return candidates.withColumn("is_eligible", F.isnull("reason"))


def participants(candidates: DataFrame) -> DataFrame:
    """Return the earliest eligible order for each cycle and participant."""
    earliest_order = F.min(
        F.struct("order_ts", "order_id", "candidate_type", "customer_id", "user_id")
    )
    return (
        candidates.filter("is_eligible")
        .groupBy(*CYCLE_KEY, "candidate_key")
        .agg(earliest_order.alias("earliest"))
        .select(*CYCLE_KEY, "candidate_key", "earliest.*")
    )


def mark_first_orders(candidates: DataFrame) -> DataFrame:
    """Add `is_first`, which flags each participant's earliest eligible order in the cycle."""
    join_keys = [*CYCLE_KEY, "candidate_key", "order_id"]
    first_orders = participants(candidates).select(
        *join_keys, F.lit(True).alias("is_first")
    )
    return candidates.join(first_orders, join_keys, "left").withColumn(
        "is_first", is_true("is_first")
    )
