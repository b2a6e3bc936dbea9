"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import calendar_days_between, start_of_month
from tierline.operators.joins import skew_join
from tierline.operators.renewals import filter_valid_payments
from tierline.rules import BONUS_RULES, BonusRules

# 2**14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The rank error of a percentile is at most row count / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error of a frequency estimate is less than 4 * row count / MAX_TRACKED_PAYERS.
MAX_TRACKED_PAYERS = 10_000


def estimate_paying_customers(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate distinct customers with a valid payment by month and product, with subtotals and a grand total.

    HyperLogLog sketches are built once per month and product and merged for the totals. Duplicates don't affect them.
    """
    return (
        skew_join(filter_valid_payments(payments), orders, "order_id")
        .groupBy(start_of_month("payment_ts").alias("paid_month"), "product_code")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"))
        .cube("paid_month", "product_code")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def estimate_renewal_delays(
    orders: DataFrame, payments: DataFrame, rules: BonusRules = BONUS_RULES
) -> DataFrame:
    """Estimate percentiles of days from order to first renewal payment, and count late renewals, per product."""
    delays = (
        skew_join(filter_valid_payments(payments), orders, "order_id")
        .withColumn("days", calendar_days_between("order_ts", "payment_ts"))
        .filter(F.col("days") >= rules.earliest_renewal_day)
        .groupBy("order_id", "product_code")
        .agg(F.min("days").alias("delay"))
    )
    percentiles = F.percentile_approx(
        "delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return delays.groupBy("product_code").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("delay") > rules.latest_renewal_day).alias("late_orders"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def find_heavy_hitter_payers(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return billing records that account for at least `min_share` of a month's card transactions.

    Counts are approximate, so the threshold is lowered by 25% to avoid false negatives.
    """
    threshold = 0.75 * min_share
    top_k_payers = F.expr(
        f"approx_top_k(promoter_id, {int(1 / threshold) + 1}, {MAX_TRACKED_PAYERS})"
    )
    return (
        transactions.filter(F.isnotnull("promoter_id"))
        .select(
            "transaction_id",
            "promoter_id",
            start_of_month("created_ts").alias("charge_month"),
        )
        .distinct()
        .groupBy("charge_month")
        .agg(F.count("*").alias("month_transactions"), top_k_payers.alias("frequent"))
        .select(
            "charge_month",
            F.inline("frequent").alias("promoter_id", "transactions"),
            "month_transactions",
        )
        .filter(F.col("transactions") >= threshold * F.col("month_transactions"))
    )
