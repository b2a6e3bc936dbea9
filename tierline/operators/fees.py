"""Extract Elite enrollment and renewal fees from card transactions, net of refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import optimizer_barrier, first_match
from tierline.functions.text import contains, normalize_text
from tierline.functions.times import DAY, time_bucket, plus_days, plus_months
from tierline.operators.attribution import attribute_transactions
from tierline.operators.joins import skew_join
from tierline.rules import (
    ELITE_ENROLLMENT_TYPE,
    ELITE_RENEWAL_TYPE,
    ENROLLMENT_TYPE,
    PAYOUT_RULES,
    PayoutRules,
)
from tierline.sizing import bounded_tasks, materialize_if_large
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

ENROLLMENT, RENEWAL = "ENROLLMENT", "RENEWAL"

# Description substring that identifies a plan change as an Elite enrollment.
UPGRADE_KEYWORD = "to Elite"

SHORTEST_MONTH_DAYS, LONGEST_MONTH_DAYS = 28, 31


def fee_kind(normalized_type: Column, rules: PayoutRules = PAYOUT_RULES) -> Column:
    """Classify a transaction as ENROLLMENT, RENEWAL or null. An amount on the boundary between the two is neither."""
    amount = F.col("amount")
    is_excluded_type = normalized_type.isin(
        [normalize_text(F.lit(name)) for name in rules.never_fee_types]
    )
    is_enrollment = normalized_type.contains(ELITE_ENROLLMENT_TYPE.lower()) | contains(
        "description", UPGRADE_KEYWORD
    )
    is_renewal_amount = (amount > rules.renewal_fee_above) & (
        amount < rules.enrollment_fee_above
    )
    return first_match(
        [
            (normalized_type.isNull() | is_excluded_type, None),
            ((amount > rules.enrollment_fee_above) & is_enrollment, ENROLLMENT),
            (
                is_renewal_amount
                & normalized_type.contains(ELITE_RENEWAL_TYPE.lower()),
                RENEWAL,
            ),
        ]
    )


def get_net_fees(
    sources: Sources, rules: PayoutRules = PAYOUT_RULES, users: DataFrame | None = None
) -> DataFrame:
    """Return member fees with their attributed order, excluding fees fully refunded within a month.

    Only fees, refunds and the enrollments they may inherit an order from are attributed. Long descriptions
    are replaced by a hash, `wording`, before the first shuffle. For `users`, see `attribute_transactions`.

    Lowercasing a type name that contains a symbol such as the trademark sign (U+2122) is slow, so it runs
    once per transaction, and only after the cheaper filters on success and user.
    """
    normalized_type = F.col("folded_type")
    text_hash = F.sha2(
        F.to_json(F.array(normalized_type, normalize_text("description"))), 256
    )
    is_fee = F.isnotnull("fee_kind")
    is_refund = F.col("amount") < rules.refund_below
    relevant_transactions = (
        sources.transactions.withColumn(
            "folded_type", optimizer_barrier(normalize_text("type_name"))
        )
        .withColumn("fee_kind", fee_kind(normalized_type, rules))
        .filter(is_fee | is_refund | normalized_type.contains(ENROLLMENT_TYPE.lower()))
        .withColumn("wording", F.when(F.col("fee_kind") == ENROLLMENT, text_hash))
        .drop("folded_type")
    )
    with bounded_tasks(sources.transactions):
        attributed = materialize(
            attribute_transactions(
                sources.replacing(card_transactions=relevant_transactions), users=users
            )
            .filter(is_fee | is_refund)
            .select(
                "transaction_id",
                "user_id",
                "order_id",
                "fee_kind",
                "created_ts",
                "amount",
                "wording",
            )
        )
        return materialize_if_large(
            drop_refunded_fees(attributed.filter(is_fee), attributed.filter(is_refund))
        )


def drop_refunded_fees(fees: DataFrame, refunds: DataFrame) -> DataFrame:
    """Drop fees fully covered within one calendar month by a single refund for the same user and order.

    For each four-week bucket and amount, refunds of at least that size are aggregated to their first and
    last timestamps. No month is shorter than four weeks, so the month after a fee contains such a refund if
    and only if it overlaps that range. Only amounts that widen the range are kept, which limits join fan-out.
    """
    bucket_width = SHORTEST_MONTH_DAYS * DAY
    join_keys = ["user_id", "order_id", "period"]
    cumulative_window = Window.partitionBy(*join_keys).orderBy("amount")
    fee_periods = F.sequence(
        time_bucket(plus_days("first_ts", -LONGEST_MONTH_DAYS), bucket_width), "period"
    )
    refund_ranges = (
        refunds.withColumn("period", time_bucket("created_ts", bucket_width))
        .groupBy(*join_keys, "amount")
        .agg(
            F.min(F.min("created_ts")).over(cumulative_window).alias("first_ts"),
            F.max(F.max("created_ts")).over(cumulative_window).alias("last_ts"),
        )
        .groupBy(*join_keys, "first_ts", "last_ts")
        .agg(F.min("amount").alias("refund"))
        .withColumn("period", F.explode(fee_periods))
    )
    is_fully_refunded = (
        (F.col("amount") + F.col("refund") <= 0)
        & (F.col("last_ts") >= F.col("created_ts"))
        & (F.col("first_ts") <= plus_months("created_ts", 1))
    )
    bucketed_fees = fees.withColumn("period", time_bucket("created_ts", bucket_width))
    return skew_join(
        bucketed_fees, refund_ranges, join_keys, "left_anti", is_fully_refunded
    ).drop("period")


def match_enrollment_renewals(
    fees: DataFrame, rules: PayoutRules = PAYOUT_RULES
) -> DataFrame:
    """Return each enrollment fee with its renewal deadline and the order's first renewal, if before the deadline.

    Identical enrollment fees with the same timestamp are deduplicated. The matched renewal fee
    may predate the enrollment fee.
    """
    enrollments = (
        fees.filter(F.col("fee_kind") == ENROLLMENT)
        .groupBy(
            "user_id",
            "order_id",
            F.col("created_ts").alias("fee_ts"),
            "amount",
            "wording",
        )
        .agg(F.min("transaction_id").alias("transaction_id"))
    )
    renewals = fees.filter(F.col("fee_kind") == RENEWAL)
    first_renewals = renewals.groupBy("user_id", "order_id").agg(
        F.min("created_ts").alias("renewal_ts")
    )
    last_grace_day = F.date_add(
        plus_months("fee_ts", 1).cast("date"), rules.renewal_grace_days
    )
    deadline = plus_days(last_grace_day.cast("timestamp_ntz"), 1)
    return skew_join(
        enrollments, first_renewals, ["user_id", "order_id"], "left"
    ).select(
        F.col("user_id").alias("member_user_id"),
        "order_id",
        "transaction_id",
        "fee_ts",
        deadline.alias("deadline_ts"),
        F.when(F.col("renewal_ts") < deadline, F.col("renewal_ts")).alias("renewal_ts"),
    )
