"""Financial reports on revenue, bonus costs and promoter balances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.functions.money import TOTAL_TYPE, sum_inflows, sum_outflows, total
from tierline.functions.text import normalize_text
from tierline.functions.times import calendar_days_between, start_of_month
from tierline.operators.awards import LEVELS
from tierline.operators.candidates import get_candidate_orders, get_sponsor_cycles
from tierline.operators.joins import create_literal_df, skew_join, union_all
from tierline.operators.ledger import get_net_bonuses
from tierline.operators.members import get_member_transactions
from tierline.operators.ordered import top_n_per_group
from tierline.sources.scratch import materialize
from tierline.sources.store import publishing
from tierline.sources.tables import Sources

STATEMENTS_TABLE = "promoter_statements"
DAYS_PER_WEEK = 7


def build_leaderboard(
    bonuses: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top earners by unreversed bonus amount, with the monthly total across all earners."""
    user_totals = bonuses.groupBy(
        start_of_month("earned_ts").alias("earned_month"), "user_id"
    ).agg(F.count("*").alias("entries"), total("amount").alias("amount"))
    monthly_totals = user_totals.groupBy("earned_month").agg(
        total("amount").alias("month_amount")
    )
    return (
        top_n_per_group(
            user_totals,
            ["earned_month"],
            [F.desc("amount"), "user_id"],
            top_n,
            rank="place",
        )
        .join(monthly_totals, "earned_month")
        .join(users, "user_id")
        .select(
            "earned_month",
            "place",
            "user_id",
            "user_name",
            "entries",
            "amount",
            "month_amount",
        )
    )


def service_revenue(attributed_transactions: DataFrame) -> DataFrame:
    """Aggregate charges, refunds and net revenue by month and service."""
    amount = F.col("amount")
    service = F.coalesce(normalize_text("service"), F.lit("unattributed"))
    return attributed_transactions.groupBy(
        start_of_month("created_ts").alias("charge_month"), service.alias("service")
    ).agg(
        F.count_if(amount > 0).alias("charges"),
        sum_inflows(amount).alias("charged"),
        F.count_if(amount < 0).alias("refunds"),
        sum_outflows(amount).alias("refunded"),
        total(amount).alias("net"),
        F.count_distinct(F.when(amount > 0, F.col("user_id"))).alias("payers"),
    )


def compute_cohort_payback(sources: Sources) -> DataFrame:
    """Compute monthly bonus payback for sponsor cohorts, defined by cycle start month and highest tier.

    For each month since the cycle start, unreversed bonuses are compared with net card revenue from users
    with candidate orders in that cycle. A user with several sponsors is attributed to the earliest cycle.
    `balance` is the running total of revenue minus bonus cost.
    """
    cycles = get_sponsor_cycles(sources.promoters)
    since_cycle_start = F.col("ts") >= F.col("cycle_start")
    bonuses = get_net_bonuses(sources).selectExpr(
        "promoter_id AS sponsor_id", "tier", "earned_ts AS ts", "amount AS cost"
    )
    costs = materialize(
        skew_join(bonuses, cycles, "sponsor_id", where=since_cycle_start)
    )
    top_tiers = costs.groupBy("sponsor_id").agg(F.max("tier").alias("top_tier"))
    earliest_cycle = F.min(F.struct("cycle_start", "sponsor_id")).alias("cycle")
    members = (
        get_candidate_orders(sources, cycles)
        .groupBy("user_id")
        .agg(earliest_cycle)
        .select("user_id", "cycle.*")
    )
    charges = get_member_transactions(sources).selectExpr(
        "user_id", "created_ts AS ts", "amount AS taken"
    )
    revenue = skew_join(
        charges,
        skew_join(members, top_tiers, "sponsor_id", "left"),
        "user_id",
        where=since_cycle_start,
    )
    monthly_totals = (
        union_all([skew_join(costs, top_tiers, "sponsor_id"), revenue])
        .fillna({"top_tier": 0})
        .groupBy(
            start_of_month("cycle_start").alias("cycle_month"),
            "top_tier",
            start_of_month("ts").alias("activity_month"),
        )
        .agg(
            F.count_distinct(F.when(F.col("taken") > 0, F.col("user_id"))).alias(
                "payers"
            ),
            total("taken").alias("takings"),
            total("cost").alias("bonus_cost"),
        )
    )
    running_window = Window.partitionBy("cycle_month", "top_tier").orderBy(
        "activity_month"
    )
    return monthly_totals.withColumn(
        "balance",
        F.sum(F.col("takings") - F.col("bonus_cost"))
        .over(running_window)
        .cast(TOTAL_TYPE),
    )


def build_statements(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by promoter and month earned, with a running unpaid balance."""
    running_window = Window.partitionBy("promoter_id").orderBy("earned_month")
    return (
        ledger.groupBy("promoter_id", start_of_month("earned_ts").alias("earned_month"))
        .agg(
            F.count("*").alias("entries"),
            sum_inflows("amount").alias("credited"),
            sum_outflows("amount").alias("debited"),
            total("amount", F.col("paid")).alias("paid_out"),
        )
        .withColumn(
            "balance",
            F.sum(F.col("credited") - F.col("debited") - F.col("paid_out"))
            .over(running_window)
            .cast(TOTAL_TYPE),
        )
    )


def publish_statements(ledger: DataFrame, location: str) -> DataFrame:
    """Overwrite the statements table with the output of `build_statements`, partitioned by month, and return it."""
    rebalanced_df = build_statements(ledger).hint("rebalance", "earned_month")
    with publishing(ledger.sparkSession, location) as draft:
        return draft.replace(
            STATEMENTS_TABLE, rebalanced_df, partition_by=["earned_month"]
        )


def forecast_bonus_cost(
    bonuses: DataFrame, first_week: date, history_weeks: int, weeks_ahead: int = 8
) -> DataFrame:
    """Forecast each tier's weekly bonus cost by extrapolating a least-squares linear trend, floored at zero.

    Centering the week index on the midpoint of the history reduces the fit to two exact sums per tier.
    Weeks with no cost contribute nothing to either sum, so they need no zero-filling.
    """
    if history_weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    week = F.col("week")
    last_week_index = history_weeks - 1
    costs = bonuses.withColumn(
        "week",
        F.floor(calendar_days_between(F.lit(first_week), "earned_ts") / DAYS_PER_WEEK),
    )
    all_tiers = create_literal_df(
        bonuses.sparkSession, (named_struct(tier=F.lit(level)) for level in LEVELS)
    )
    week_sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12
    trends = (
        union_all(
            [
                costs.filter(week.between(0, last_week_index)).filter(
                    F.isnotnull("tier")
                ),
                all_tiers,
            ]
        )
        .groupBy("tier")
        .agg(
            (
                total(F.col("amount") * (2 * week - last_week_index).cast("int")).cast(
                    "double"
                )
                / (2 * week_sum_of_squares)
            ).alias("slope"),
            (total("amount").cast("double") / history_weeks).alias("mean"),
        )
    )
    return trends.withColumn(
        "week",
        F.explode(
            F.sequence(F.lit(history_weeks), F.lit(last_week_index + weeks_ahead))
        ),
    ).select(
        "tier",
        F.date_add(F.lit(first_week), week * DAYS_PER_WEEK).alias("week_start"),
        "slope",
        F.greatest(
            F.col("mean") + F.col("slope") * (week - last_week_index / 2), F.lit(0.0)
        ).alias("forecast"),
    )
