"""Derive order renewals from payments.

A payment is valid ("good") if it succeeded and was not reverted. An order has renewed if one of its first
two valid payments falls within the allowed calendar days after the order; later payments never count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, is_true, named_struct
from tierline.functions.text import equals_any
from tierline.functions.times import calendar_days_between
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.rules import BONUS_RULES, BonusRules

SLOTS = ("first", "second")
PAYMENT_ID_COLUMNS = ("first_payment_id", "second_payment_id")
PAYMENT_COLUMNS = tuple(
    f"{slot}_payment_{suffix}" for slot in SLOTS for suffix in ("id", "ts", "days")
)
RENEWAL_COLUMNS = (
    "renewal_payment_id",
    "renewal_ts",
    "renewal_source",
    "renewal_days",
    "has_renewal",
)


def is_successful_payment() -> Column:
    """Return whether a billing attempt succeeded, even if it was later reverted."""
    return equals_any("status", "SUCCESS")


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Filter the feed to valid payments, without deduplicating redelivered rows."""
    valid_payments = payments.filter(is_successful_payment() & ~is_true("reverted"))
    return valid_payments.select(
        "order_id", "payment_id", F.col("created_ts").alias("payment_ts")
    )


def good_payments(payments: DataFrame) -> DataFrame:
    """Return valid payments, deduplicated to one row per payment."""
    return filter_valid_payments(payments).distinct()


def is_in_renewal_window(days: Column, rules: BonusRules = BONUS_RULES) -> Column:
    """Return whether a payment made `days` calendar days after its order is in the renewal window."""
    return days.between(rules.earliest_renewal_day, rules.latest_renewal_day)


def get_first_two_payments(valid_payments: DataFrame) -> DataFrame:
    """Return the IDs and timestamps of the first two valid payments for each order that has any."""
    ranked = top_n_per_group(
        valid_payments,
        ["order_id"],
        ["payment_ts", "payment_id"],
        len(SLOTS),
        rank="number",
    )
    return ranked.groupBy("order_id").agg(
        *(
            F.max(F.when(F.col("number") == rank, F.col(name))).alias(f"{slot}_{name}")
            for rank, slot in enumerate(SLOTS, start=1)
            for name in ("payment_id", "payment_ts")
        )
    )


def get_payment_links(valid_payments: DataFrame) -> DataFrame:
    """Return only the IDs from `get_first_two_payments`, as stored on a tracking."""
    return get_first_two_payments(valid_payments).select(
        "order_id", *PAYMENT_ID_COLUMNS
    )


def compute_payment_totals(valid_payments: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of valid payments for each order that has any."""
    return valid_payments.groupBy("order_id").agg(
        F.count("*").alias("good_payments"), F.max("payment_ts").alias("last_good_ts")
    )


def with_payment_totals(df: DataFrame, valid_payments: DataFrame) -> DataFrame:
    """Add the totals from `compute_payment_totals` for each row's order."""
    return skew_join(
        df, compute_payment_totals(valid_payments), "order_id", "left"
    ).fillna({"good_payments": 0})


def with_renewal(df: DataFrame, rules: BonusRules = BONUS_RULES) -> DataFrame:
    """Add payment day offsets and `RENEWAL_COLUMNS`. Requires `order_ts` and both payments' IDs and timestamps."""
    days_by_slot = {
        slot: calendar_days_between("order_ts", f"{slot}_payment_ts") for slot in SLOTS
    }

    def build_renewal_struct(slot: str) -> Column:
        return named_struct(
            renewal_payment_id=f"{slot}_payment_id",
            renewal_ts=f"{slot}_payment_ts",
            renewal_source=F.lit(slot.upper()),
            renewal_days=days_by_slot[slot],
        )

    renewal = first_match(
        (is_in_renewal_window(days_by_slot[slot], rules), build_renewal_struct(slot))
        for slot in SLOTS
    )
    return (
        df.withColumns(
            {f"{slot}_payment_days": days_by_slot[slot] for slot in SLOTS}
            | {"renewal": renewal}
        )
        .select("*", "renewal.*", F.isnotnull("renewal").alias("has_renewal"))
        .drop("renewal")
    )


def with_order_renewal(
    df: DataFrame, valid_payments: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Add the first two valid payments and the renewal columns for each row's order."""
    return with_renewal(
        skew_join(df, get_first_two_payments(valid_payments), "order_id", "left"), rules
    )


def get_linked_payment_times(trackings: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payment timestamps per order and payment pair stored on a tracking; null if no longer valid."""
    links = trackings.select("order_id", *PAYMENT_ID_COLUMNS)
    exploded_links = links.withColumn(
        "payment_id", F.explode(F.array(*PAYMENT_ID_COLUMNS))
    )
    linked_payments = skew_join(
        filter_valid_payments(payments).drop("order_id"), exploded_links, "payment_id"
    )
    ts_by_slot = {
        slot: F.when(
            F.col("payment_id") == F.col(f"{slot}_payment_id"), F.col("payment_ts")
        )
        for slot in SLOTS
    }
    grouped_by_pair = union_all([linked_payments, links]).groupBy(*links.columns)
    return grouped_by_pair.agg(
        *(F.max(ts).alias(f"{slot}_payment_ts") for slot, ts in ts_by_slot.items())
    )


def get_order_and_payment_times(
    trackings: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return `get_linked_payment_times` plus `order_ts`, so wide rows get all three timestamps in one join."""
    payment_ids = trackings.select(
        F.explode(F.array(*PAYMENT_ID_COLUMNS)).alias("payment_id")
    )
    payment_times = get_linked_payment_times(
        trackings, prefilter_if_large(payments, payment_ids, "payment_id")
    )
    return with_order_time(
        payment_times, prefilter_if_large(orders, trackings, "order_id")
    )


def with_linked_renewal(
    df: DataFrame, payment_times: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Add renewal columns to trackings from their linked payment times. An invalidated payment keeps only its ID."""
    return with_renewal(_join_on_payment_links(df, payment_times), rules)


def with_renewal_flag(
    trackings: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    rules: BonusRules = BONUS_RULES,
) -> DataFrame:
    """Add only `has_renewal`, as in `with_linked_renewal`. Checks payments individually and joins back only renewals."""
    exploded_links = trackings.select(
        "order_id",
        *PAYMENT_ID_COLUMNS,
        F.explode(F.array(*PAYMENT_ID_COLUMNS)).alias("payment_id"),
    )
    valid_payments = filter_valid_payments(
        prefilter_if_large(payments, exploded_links, "payment_id")
    ).drop("order_id")
    linked_payments = with_order_time(
        skew_join(valid_payments, exploded_links, "payment_id"),
        prefilter_if_large(orders, trackings, "order_id"),
    )
    renewals = linked_payments.filter(
        is_in_renewal_window(calendar_days_between("order_ts", "payment_ts"), rules)
    )
    renewed_links = (
        renewals.select("order_id", *PAYMENT_ID_COLUMNS)
        .distinct()
        .withColumn("has_renewal", F.lit(True))
    )
    return _join_on_payment_links(trackings, renewed_links).withColumn(
        "has_renewal", is_true("has_renewal")
    )


def _join_on_payment_links(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on `order_id` and both payment IDs, using null-safe equality for the nullable payment IDs."""
    right_aliases = {name: f"timed_{name}" for name in PAYMENT_ID_COLUMNS}
    same_payments = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return skew_join(
        left, right.withColumnsRenamed(right_aliases), "order_id", "left", same_payments
    ).drop(*right_aliases.values())


def with_order_time(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each row's `order_ts`; null for an unknown order."""
    return skew_join(df, orders.select("order_id", "order_ts"), "order_id", "left")


def build_order_renewals(
    orders: DataFrame, payments: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Return one row per order with its first two valid payments, renewal columns and payment totals.

    Every join input has one row per order, so plain joins can reuse the aggregates' partitioning.
    """
    valid_payments = good_payments(payments)
    joined = orders.join(
        get_first_two_payments(valid_payments), "order_id", "left"
    ).join(compute_payment_totals(valid_payments), "order_id", "left")
    return (
        with_renewal(joined, rules)
        .select(
            "order_id",
            *PAYMENT_COLUMNS,
            *RENEWAL_COLUMNS,
            "good_payments",
            "last_good_ts",
        )
        .fillna({"good_payments": 0})
    )
