"""Queries for model predictions, sponsor segmentation and abuse ranking."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import predictions
from tierline.analytics.abuse import rank_sponsors_by_abuse
from tierline.analytics.segments import publish_segments
from tierline.queries.period import (
    CHARGE_TRAINING_CUTOFF,
    ORDER_TRAINING_CUTOFF,
    build_standings,
)
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources


def renewal_propensity(spark: SparkSession, extract: str) -> DataFrame:
    """Return the renewal probability as of order time and the actual outcome for recent orders."""
    sources = Sources.from_folder(spark, extract)
    return predictions.predict_renewal_propensity(
        sources, scratch_location(spark, "model"), ORDER_TRAINING_CUTOFF
    )


def tier_attainment_model(spark: SparkSession, extract: str) -> DataFrame:
    """Return the probability of reaching tier 2, predicted after three days, and the actual outcome for recent cycles."""
    model_path = scratch_location(spark, "model")
    return predictions.predict_tier_attainment(
        build_standings(spark, extract), model_path, ORDER_TRAINING_CUTOFF
    )


def charge_decline_model(spark: SparkSession, extract: str) -> DataFrame:
    """Return the decline probability, based on pre-charge features, and the actual outcome for recent card charges."""
    transactions_df = Sources.from_folder(spark, extract).transactions
    return predictions.predict_charge_declines(
        transactions_df, scratch_location(spark, "model"), CHARGE_TRAINING_CUTOFF
    )


def sponsor_segments(spark: SparkSession, extract: str) -> DataFrame:
    """Group sponsors into five segments by recruiting activity and earnings."""
    return publish_segments(
        Sources.from_folder(spark, extract), scratch_location(spark, "segments")
    )


def bonus_abuse_ranking(spark: SparkSession, extract: str) -> DataFrame:
    """Rank sponsors by anomalies in sign-up bursts, linked accounts, early cancellations and refunds."""
    return rank_sponsors_by_abuse(Sources.from_folder(spark, extract))
