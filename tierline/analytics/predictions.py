"""Classifiers for forecasting bonus cost. Each trains on records before a cutoff and scores the rest."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.analytics.classifier import train_and_score
from tierline.functions.columns import is_true
from tierline.functions.text import normalize_text
from tierline.functions.times import (
    calendar_days_between,
    date_of,
    timestamp_ntz_lit,
    plus_days,
)
from tierline.operators.candidates import (
    ELIGIBILITY_FLAGS,
    get_candidate_orders,
    rejection_reason,
    get_sponsor_cycles,
)
from tierline.operators.joins import skew_join
from tierline.operators.renewals import good_payments, with_order_renewal
from tierline.plans.standings import Standings
from tierline.rules import BONUS_RULES, PAIR_SIZE, TIER2, BonusRules
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

# Length of the observation window, from the cycle start, used to predict tier 2 attainment.
EARLY_DAYS = 3
# Eligibility rules to skip because they depend on a status that may have changed since the observation window.
STATUS_RULES = (
    "PROMOTER_INACTIVE",
    "PROMOTER_FREETYPE",
    "PROMOTER_SPECIALCODE",
    "ORDER_STATUS",
)


def predict_renewal_propensity(
    sources: Sources, location: str, cutoff: datetime, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Predict each order's renewal probability from features known at order time and its referrer's renewal history."""
    promoters = sources.promoters.select(
        "user_id", F.lit(True).alias("is_promoter")
    ).distinct()
    buyers = skew_join(sources.accounts, promoters, "user_id", "left")
    flag_cols = ("turbo", *ELIGIBILITY_FLAGS)
    labeled_orders = with_order_renewal(
        sources.orders.filter(F.isnotnull("order_ts")),
        good_payments(sources.payments),
        rules,
    )
    orders = materialize(
        skew_join(labeled_orders, buyers, "customer_id", "left").select(
            "order_id",
            "product_code",
            "coupon_code",
            *flag_cols,
            "sponsor_user_id",
            "is_promoter",
            F.col("has_renewal").alias("renewed"),
            (F.col("order_ts") < timestamp_ntz_lit(cutoff)).alias("is_training"),
        )
    )
    referrer_history = (
        orders.filter("is_training")
        .groupBy("sponsor_user_id")
        .agg(F.count("*").alias("trials"), F.count_if("renewed").alias("hits"))
    )
    current_row_trial = F.col("is_training").cast("int")
    current_row_hit = (F.col("is_training") & F.col("renewed")).cast("int")
    features = {
        "product": F.col("product_code"),
        "offer": F.concat_ws("/", "product_code", is_true("promo_coupon")),
        "has_coupon": F.isnotnull("coupon_code"),
        "buyer_is_promoter": is_true("is_promoter"),
        "referrer_record": _binned_log_odds(
            F.col("hits") - current_row_hit, F.col("trials") - current_row_trial
        ),
        **{f"has_{flag}": is_true(flag) for flag in flag_cols},
    }
    return _predict(
        skew_join(orders, referrer_history, "sponsor_user_id", "left"),
        ["order_id"],
        "renewed",
        features,
        location,
    )


def predict_tier_attainment(
    standings: Standings, location: str, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a sponsor earns tier 2 from the first `EARLY_DAYS` days of their cycle."""
    sources = standings.sources
    rules = standings.rules
    is_provisionally_eligible = rejection_reason(
        standings.campaign.excluded_products, rules, waived=STATUS_RULES
    ).isNull()
    early_counts = (
        get_candidate_orders(sources, standings.cycles, rules)
        .filter(F.col("order_ts") <= plus_days("cycle_start", EARLY_DAYS))
        .groupBy("sponsor_id", "candidate_key")
        .agg(F.bool_or(is_provisionally_eligible).alias("is_promising"))
        .groupBy("sponsor_id")
        .agg(
            F.count("*").alias("early_participants"),
            F.count_if("is_promising").alias("promising"),
        )
    )
    tier2_counts = (
        standings.tiers.filter(F.col("tier") == TIER2)
        .groupBy("sponsor_id")
        .agg(F.count("*").alias("placed"))
    )
    cycles = (
        get_sponsor_cycles(sources.promoters, "rank_level", "enroll_ts")
        .join(early_counts, "sponsor_id", "left")
        .join(tier2_counts, "sponsor_id", "left")
        .fillna(0, ["early_participants", "promising", "placed"])
        .withColumns(
            {
                "reached": F.col("placed") >= PAIR_SIZE,
                "is_training": F.col("cycle_start") < timestamp_ntz_lit(cutoff),
            }
        )
    )
    features = {
        "rank": F.col("rank_level"),
        "is_restart": calendar_days_between("enroll_ts", "cycle_start") > 0,
        **{
            f"over_{threshold}_early": F.col("early_participants") > threshold
            for threshold in range(5)
        },
        **{
            f"over_{threshold}_promising": F.col("promising") > threshold
            for threshold in range(5)
        },
    }
    return _predict(
        cycles, ["sponsor_id", "early_participants"], "reached", features, location
    )


def predict_charge_declines(
    transactions: DataFrame, location: str, cutoff: datetime
) -> DataFrame:
    """Predict each card charge's decline probability from its attributes and the payer's history on prior days."""
    charges = materialize(
        transactions.filter((F.col("amount") > 0) & F.isnotnull("success"))
        .select(
            "transaction_id",
            "gateway",
            "type_name",
            "amount",
            F.coalesce("order_id", -F.col("promoter_id")).alias("payer"),
            date_of("created_ts").alias("day"),
            (~F.col("success")).alias("declined"),
            (F.col("created_ts") < timestamp_ntz_lit(cutoff)).alias("is_training"),
        )
        .distinct()
    )
    prior_days_window = (
        Window.partitionBy("payer")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    payer_history = (
        charges.filter(F.isnotnull("payer"))
        .groupBy("payer", "day")
        .agg(
            F.sum(F.count("*")).over(prior_days_window).alias("trials"),
            F.sum(F.count_if("declined")).over(prior_days_window).alias("hits"),
            F.last(F.bool_or("declined")).over(prior_days_window).alias("last_failed"),
        )
    )
    features = {
        "processor": F.col("gateway"),
        "purpose": normalize_text("type_name"),
        "size": F.floor(F.log2("amount")),
        "payer_record": _binned_log_odds(F.col("hits"), F.col("trials")),
        "follows_decline": F.col("last_failed"),
    }
    charges_with_history = skew_join(charges, payer_history, ["payer", "day"], "left")
    return _predict(
        charges_with_history, ["transaction_id"], "declined", features, location
    )


def _binned_log_odds(positives: Column, trials: Column) -> Column:
    """Bin the Laplace-smoothed log-odds in steps of 0.5 for use as a categorical feature; null if there are no trials."""
    return F.when(
        trials > 0,
        F.round(2 * F.log((positives + 1) / (trials - positives + 1))).cast("int"),
    )


def _predict(
    df: DataFrame,
    passthrough_cols: list[str],
    label: str,
    features: dict[str, Column],
    location: str,
) -> DataFrame:
    examples = df.select(
        *passthrough_cols,
        label,
        "is_training",
        *(feature.alias(name) for name, feature in features.items()),
    )
    return train_and_score(examples, list(features), label, location)
