"""Queries for earnings, revenue and cost forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import finance
from tierline.operators.ledger import get_net_bonuses
from tierline.plans.attribution import build_attributed_transactions
from tierline.queries.period import FIRST_FULL_WEEK, FULL_WEEKS
from tierline.sizing import bounded_tasks, materialize_if_large
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources


def sponsor_leaderboard(spark: SparkSession, extract: str) -> DataFrame:
    """Return each month's top ten bonus earners, net of reversals."""
    sources = Sources.from_folder(spark, extract)
    return finance.build_leaderboard(get_net_bonuses(sources), sources.users)


def service_revenue(spark: SparkSession, extract: str) -> DataFrame:
    """Return monthly revenue and refunds per attributed service."""
    sources = Sources.from_folder(spark, extract)
    with bounded_tasks(sources.transactions):
        return materialize_if_large(
            finance.service_revenue(build_attributed_transactions(sources))
        )


def promoter_statements(spark: SparkSession, extract: str) -> DataFrame:
    """Return each promoter's monthly ledger statement, with a running unpaid balance."""
    return finance.publish_statements(
        Sources.from_folder(spark, extract).ledger,
        scratch_location(spark, "statements"),
    )


def bonus_cost_forecast(spark: SparkSession, extract: str) -> DataFrame:
    """Forecast the next eight weeks of bonus cost per tier from the weekly linear trend."""
    return finance.forecast_bonus_cost(
        get_net_bonuses(Sources.from_folder(spark, extract)),
        FIRST_FULL_WEEK,
        FULL_WEEKS,
    )


def bonus_payback(spark: SparkSession, extract: str) -> DataFrame:
    """Compare each cycle-start month cohort's bonus cost with card revenue from the members its sponsors referred."""
    return finance.compute_cohort_payback(Sources.from_folder(spark, extract))
