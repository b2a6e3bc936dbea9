"""Renewal diagnostics: uncounted payments, failed attempts and payment-to-charge matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import is_true, named_struct
from tierline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    calendar_days_between,
    to_micros,
)
from tierline.operators.fees import match_enrollment_renewals, get_net_fees
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import agg_after
from tierline.operators.renewals import (
    filter_valid_payments,
    good_payments,
    is_in_renewal_window,
    is_successful_payment,
    with_order_renewal,
)
from tierline.operators.timelines import Timelines
from tierline.rules import BONUS_RULES, PAIR_SIZE, PAYOUT_RULES, BonusRules, PayoutRules
from tierline.sizing import bounded_tasks, materialize_if_large
from tierline.sources.tables import Sources


def hidden_renewals(
    orders: DataFrame, payments: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return orders whose first payment in the renewal window is not counted because at least two payments precede it.

    Only payments made before the window can precede it, so counting them gives its position without a sort.
    """
    days = F.col("days")
    return (
        skew_join(
            filter_valid_payments(payments),
            orders.select("order_id", "order_ts"),
            "order_id",
        )
        .withColumn("days", calendar_days_between("order_ts", "payment_ts"))
        .filter(days <= rules.latest_renewal_day)
        .distinct()
        .groupBy("order_id")
        .agg(
            (F.count_if(days < rules.earliest_renewal_day) + 1)
            .cast("int")
            .alias("payment_number"),
            F.min(
                F.when(
                    is_in_renewal_window(days, rules),
                    F.struct("payment_ts", "payment_id", "days"),
                )
            ).alias("valid"),
        )
        .filter(F.isnotnull("valid") & (F.col("payment_number") > PAIR_SIZE))
        .select(
            "order_id",
            "valid.payment_id",
            "payment_number",
            "valid.payment_ts",
            "valid.days",
        )
    )


def find_retry_episodes(
    orders: DataFrame, payments: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return each run of consecutive failed payments, with its recovery time and whether it caused a missed renewal.

    Failures belong to the same episode if and only if they share the same next successful payment.
    """
    sort_cols = ["created_ts", "payment_id"]
    failures = (
        payments.filter(~is_successful_payment())
        .select("order_id", *sort_cols)
        .distinct()
    )
    successes = (
        payments.filter(is_successful_payment())
        .select("order_id", *sort_cols)
        .distinct()
    )
    recoveries = successes.withColumn("success", F.struct(*sort_cols))
    episodes = (
        Timelines(
            recoveries, "order_id", sort_cols, recovery=agg_after(F.min, "success")
        )
        .look_up(failures)
        .groupBy("order_id", "recovery")
        .agg(F.min(F.struct(*sort_cols)).alias("first"), F.count("*").alias("failures"))
    )
    started_in_window = is_in_renewal_window(
        calendar_days_between("order_ts", "first.created_ts"), rules
    )
    recovered_by_deadline = (
        calendar_days_between("order_ts", "recovery.created_ts")
        <= rules.latest_renewal_day
    )
    return skew_join(
        episodes, orders.select("order_id", "order_ts"), "order_id", "left"
    ).select(
        "order_id",
        F.col("first.payment_id").alias("first_payment_id"),
        F.col("first.created_ts").alias("started_ts"),
        "failures",
        F.col("recovery.created_ts").alias("recovered_ts"),
        (is_true(started_in_window) & ~is_true(recovered_by_deadline)).alias(
            "missed_renewal"
        ),
    )


def match_charges(
    payments: DataFrame, transactions: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Match each valid payment to its order's nearest card charge within the tolerance, and count the candidates.

    Payments and charges are unioned, partitioned by order and hour, and scanned once in each direction.
    Charges near an hour boundary are replicated into both buckets. This avoids a range join that would
    pair each payment with every nearby charge.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    event_time = F.col("at")

    def hour_bucket(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(HOUR * MICROS_PER_SECOND))

    valid_payments = good_payments(payments).select(
        "order_id", "payment_id", to_micros("payment_ts").alias("at")
    )
    charges = (
        transactions.filter(
            F.col("success") & (F.col("amount") > 0) & F.isnotnull("order_id")
        )
        .select(
            "order_id", "transaction_id", "amount", to_micros("created_ts").alias("at")
        )
        .distinct()
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    hour_bucket(event_time - tolerance_micros),
                    hour_bucket(event_time + tolerance_micros),
                )
            ),
        )
    )
    hour_window = Window.partitionBy("order_id", "hour")

    def count_charges_up_to(offset: int) -> Column:
        return F.count("transaction_id").over(
            hour_window.orderBy(event_time).rangeBetween(
                Window.unboundedPreceding, offset
            )
        )

    def last_charge_by(sort_key: Column) -> Column:
        charge = named_struct(
            behind=-sort_key,
            transaction_id="transaction_id",
            amount="amount",
            at=event_time,
        )
        return F.min(F.when(F.isnotnull("transaction_id"), charge)).over(
            hour_window.orderBy(sort_key)
        )

    def charge_within_tolerance(col_name: str) -> Column:
        gap = F.abs(F.col(col_name)["at"] - event_time)
        return F.when(
            gap <= tolerance_micros,
            F.struct(
                gap.alias("gap"), f"{col_name}.transaction_id", f"{col_name}.amount"
            ),
        )

    return (
        union_all([valid_payments.withColumn("hour", hour_bucket(event_time)), charges])
        .withColumns(
            {
                "possible_charges": count_charges_up_to(tolerance_micros)
                - count_charges_up_to(-tolerance_micros - 1),
                "earlier": last_charge_by(event_time),
                "later": last_charge_by(-event_time),
            }
        )
        .filter(F.isnotnull("payment_id"))
        .withColumn(
            "nearest",
            F.least(
                charge_within_tolerance("earlier"), charge_within_tolerance("later")
            ),
        )
        .select(
            "payment_id",
            "order_id",
            "possible_charges",
            "nearest.transaction_id",
            "nearest.amount",
        )
    )


def renewal_disagreements(
    sources: Sources,
    rules: BonusRules = BONUS_RULES,
    payout_rules: PayoutRules = PAYOUT_RULES,
) -> DataFrame:
    """Return orders with an enrolment fee that renewed according to either PAYMENTS or card FEES, but not both.

    Awards are based on payments and the payout list on fees, so the two disagree on these orders.
    """
    fee_renewals = (
        match_enrollment_renewals(get_net_fees(sources, payout_rules), payout_rules)
        .groupBy("order_id")
        .agg(
            F.min("fee_ts").alias("fee_ts"), F.min("renewal_ts").alias("fee_renewal_ts")
        )
    )
    enrolled_orders = sources.orders.join(fee_renewals, "order_id")
    mismatches = (
        with_order_renewal(enrolled_orders, good_payments(sources.payments), rules)
        .filter(F.col("has_renewal") == F.isnull("fee_renewal_ts"))
        .select(
            "order_id",
            "order_ts",
            "fee_ts",
            F.when(F.col("has_renewal"), "PAYMENTS")
            .otherwise("FEES")
            .alias("renewed_by"),
            F.coalesce("renewal_ts", "fee_renewal_ts").alias("renewal_ts"),
        )
    )
    with bounded_tasks(sources.transactions, sources.payments):
        return materialize_if_large(mismatches)
