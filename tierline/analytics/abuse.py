"""Rank sponsors for abuse review by how anomalous their referred members are relative to the population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.analytics.network import group_users_by_login
from tierline.functions.columns import is_true, named_struct
from tierline.functions.money import TOTAL_TYPE, sum_inflows
from tierline.functions.text import equals_any
from tierline.functions.times import HOUR, calendar_days_between, time_bucket
from tierline.operators.candidates import get_all_sponsors, get_referred_orders
from tierline.operators.joins import skew_join
from tierline.operators.members import get_member_transactions
from tierline.operators.ordered import agg_after, with_running_aggregates
from tierline.operators.renewals import good_payments, with_order_renewal
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import run_in_parallel
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

SIGNALS = ("burst_signups", "linked_logins", "early_cancellations", "refunded_members")
SCORE_DECIMALS = 4

# Members of the same sponsor are correlated even without abuse. Without an overdispersion correction,
# a tiny deviation in a very large team would look significant.
INTRA_TEAM_CORRELATION = 0.02


def compute_abuse_signals(
    sources: Sources, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Count each sponsor's referred `members` and how many of them trigger each of the `SIGNALS`.

    `burst_signups` is the number of sign-ups in the sponsor's peak hour, minus one. A login is linked if it
    is the sponsor's own, or appears to belong to the same person as the sponsor or another of their members.
    """
    members, login_groups = run_in_parallel(
        sources.spark,
        [
            lambda: materialize(_get_sponsor_members(sources, rules)),
            lambda: group_users_by_login(sources.users),
        ],
    )
    members_with_groups = skew_join(members, login_groups, "user_id", "left")
    members_with_groups = skew_join(
        members_with_groups,
        login_groups.toDF("sponsor_user_id", "sponsor_group_id"),
        "sponsor_user_id",
        "left",
    )
    non_sponsor_identity = F.nullif(
        F.coalesce("group_id", "user_id"),
        F.coalesce("sponsor_group_id", "sponsor_user_id"),
    )
    signal_counts = members_with_groups.groupBy("sponsor_id").agg(
        F.count("*").alias("members"),
        (F.count("*") - F.count_distinct(non_sponsor_identity)).alias("linked_logins"),
        F.count_if("cancelled_early").alias("early_cancellations"),
        F.count_if("was_refunded").alias("refunded_members"),
    )
    hourly_signups = members.groupBy(
        "sponsor_id", time_bucket("signed_up_ts", HOUR)
    ).count()
    bursts = hourly_signups.groupBy("sponsor_id").agg(
        (F.max("count") - 1).alias("burst_signups")
    )
    return signal_counts.join(bursts, "sponsor_id").select(
        "sponsor_id", "members", *SIGNALS
    )


def _get_sponsor_members(sources: Sources, rules: BonusRules) -> DataFrame:
    """Return one row per sponsor and user with an order attributed to that sponsor.

    A user counts as refunded if a refund references one of those orders, or has no order ID and
    references the user's billing record.
    """
    refunds = sources.transactions.filter(F.col("success") & (F.col("amount") < 0))
    refunded_orders = refunds.select(
        "order_id", F.lit(True).alias("was_refunded")
    ).distinct()
    member_refunds = get_member_transactions(
        sources.replacing(card_transactions=refunds)
    )
    refunded_users = member_refunds.select(
        "user_id", F.lit(True).alias("user_was_refunded")
    ).distinct()
    orders_with_renewal = with_order_renewal(
        sources.orders, good_payments(sources.payments), rules
    )
    orders = orders_with_renewal.join(refunded_orders, "order_id", "left")
    cancelled_early = (
        equals_any("status", "Cancelled")
        & ~F.col("has_renewal")
        & (calendar_days_between("order_ts", "status_ts") <= rules.latest_renewal_day)
    )
    return (
        get_referred_orders(
            sources.replacing(member_orders=orders), get_all_sponsors(sources.promoters)
        )
        .groupBy("sponsor_id", "sponsor_user_id", "user_id")
        .agg(
            F.min(F.coalesce("order_ts", "created_ts")).alias("signed_up_ts"),
            F.bool_or(is_true(cancelled_early)).alias("cancelled_early"),
            F.bool_or(is_true("was_refunded")).alias("was_refunded"),
        )
        .transform(skew_join, refunded_users, "user_id", "left")
        .withColumn(
            "was_refunded", F.col("was_refunded") | is_true("user_was_refunded")
        )
    )


def rank_sponsors_by_abuse(
    sources: Sources, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return all sponsors with at least one member, ordered by `review_rank`. Tied scores share a rank.

    Each signal is scored as the number of standard deviations by which its count exceeds the count expected
    at the population rate, so team size alone adds nothing and very small teams score low. `score` sums the
    four signal scores, `main_signal` names the highest, and `earnings` shows the financial exposure.
    """
    signals = materialize(compute_abuse_signals(sources, rules))
    total_members, *signal_totals = (
        signals.agg(*(F.sum(name) for name in ("members", *SIGNALS))).fillna(0).first()
    )
    signal_scores = {
        name: _deviance_score(
            F.col(name), F.col("members"), (count + 0.5) / (total_members + 1)
        )
        for name, count in zip(SIGNALS, signal_totals, strict=True)
    }
    top_signal = F.greatest(
        *(
            named_struct(surprise=value, name=F.lit(name))
            for name, value in signal_scores.items()
        )
    )
    scored = signals.withColumns(
        {
            "points": F.round(sum(signal_scores.values()) * 10**SCORE_DECIMALS).cast(
                "long"
            ),
            "main_signal": F.when(top_signal["surprise"] > 0, top_signal["name"]),
        }
    )
    score_bucket = F.floor(F.col("points") / 10**SCORE_DECIMALS)
    ranks = with_running_aggregates(
        scored.groupBy("points").count(),
        [],
        ["points"],
        score_bucket,
        ahead=agg_after(F.sum, "count"),
    )
    earnings = (
        sources.ledger.groupBy("promoter_id")
        .agg(sum_inflows("amount"))
        .toDF("sponsor_id", "earnings")
    )
    ranked = (
        skew_join(scored, ranks, "points")
        .join(earnings, "sponsor_id", "left")
        .select(
            "sponsor_id",
            (F.col("ahead") + 1).alias("review_rank"),
            (F.col("points") / 10**SCORE_DECIMALS).alias("score"),
            "main_signal",
            "members",
            *SIGNALS,
            F.coalesce("earnings", F.lit(0)).cast(TOTAL_TYPE).alias("earnings"),
        )
    )
    return ranked.orderBy("review_rank", "sponsor_id")


def _deviance_score(hits: Column, trials: Column, rate: float) -> Column:
    """Return the overdispersion-adjusted binomial deviance residual, or 0 if `hits` is at or below its expected value."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    deviance = deviance_term(hits, trials * rate) + deviance_term(
        trials - hits, trials * (1 - rate)
    )
    dispersion = 1 + (trials - 1) * INTRA_TEAM_CORRELATION
    return F.when(
        hits > trials * rate, F.sqrt(F.greatest(deviance / dispersion, F.lit(0.0)))
    ).otherwise(0.0)
