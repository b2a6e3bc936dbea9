"""Queries for each bonus calculation stage, from cycles to awards, computed directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.times import plus_days
from tierline.operators import candidates, renewals
from tierline.operators.campaigns import with_campaign_at_start
from tierline.operators.candidates import CYCLE_KEY, get_sponsor_cycles
from tierline.queries.period import build_standings
from tierline.rules import BONUS_RULES
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

_CANDIDATE_COLUMNS = (
    *CYCLE_KEY,
    "candidate_key",
    "candidate_type",
    "customer_id",
    "user_id",
    "order_id",
    "order_ts",
)


def cycle_campaigns(spark: SparkSession, extract: str) -> DataFrame:
    """Return each sponsor's bonus cycle with the campaign that was active at the cycle start."""
    sources = Sources.from_folder(spark, extract)
    cycle_end = plus_days("cycle_start", BONUS_RULES.cycle_days).alias("cycle_end")
    return with_campaign_at_start(
        get_sponsor_cycles(sources.promoters).select(*CYCLE_KEY, cycle_end),
        sources.promotions,
    )


def candidate_orders(spark: SparkSession, extract: str) -> DataFrame:
    """Return all orders placed by a sponsor's recruits and referred customers during the sponsor's cycle."""
    sources = Sources.from_folder(spark, extract)
    return candidates.get_candidate_orders(
        sources, get_sponsor_cycles(sources.promoters)
    ).select(*_CANDIDATE_COLUMNS, "product_code")


def candidate_eligibility(spark: SparkSession, extract: str) -> DataFrame:
    """Return each order's eligibility, first failed rule, and whether it is the candidate's first eligible order."""
    evaluated_df = materialize(
        build_standings(spark, extract).candidates.select(
            *_CANDIDATE_COLUMNS, "reason", "is_eligible"
        )
    )
    return candidates.mark_first_orders(evaluated_df).select(
        "sponsor_id",
        "candidate_key",
        "candidate_type",
        "order_id",
        "reason",
        "is_eligible",
        "is_first",
    )


def tier_classification(spark: SparkSession, extract: str) -> DataFrame:
    """Return the tier of each qualifying participant."""
    return build_standings(spark, extract).tiers.select(*_CANDIDATE_COLUMNS, "tier")


def order_renewals(spark: SparkSession, extract: str) -> DataFrame:
    """Return each order's first two successful payments, renewal and payment totals."""
    sources = Sources.from_folder(spark, extract)
    return sources.per_order(
        lambda chunk: renewals.build_order_renewals(chunk.orders, chunk.payments)
    )


def bonus_awards(spark: SparkSession, extract: str) -> DataFrame:
    """Return the first-half and second-half awards each sponsor has earned per tier."""
    return build_standings(spark, extract).awards
