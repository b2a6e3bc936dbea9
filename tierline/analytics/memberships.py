"""Order lifecycle analytics: product history and survival estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.times import (
    HOUR,
    calendar_days_between,
    timestamp_ntz_lit,
    time_bucket,
)
from tierline.operators.candidates import is_active_order
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import agg_after, agg_before, with_running_aggregates
from tierline.sources.scratch import materialize


def build_product_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's product history as contiguous validity periods (SCD Type 2).

    The first period has a null `valid_from` and the last has a null `valid_to`. Changes with the same
    timestamp are deduplicated to the highest `change_id`, and a change to the same product is ignored.
    """
    initial_products = changes.groupBy("order_id").agg(
        F.min_by("previous_product_code", F.struct("created_ts", "change_id")).alias(
            "product_code"
        )
    )
    deduped_changes = changes.groupBy(
        "order_id", F.col("created_ts").alias("valid_from")
    ).agg(F.max_by("new_product_code", "change_id").alias("product_code"))
    order_ids = orders.select("order_id")
    events = materialize(
        skew_join(
            union_all([deduped_changes, initial_products]),
            order_ids,
            "order_id",
            "left_semi",
        )
    )
    hour_bucket = F.coalesce(time_bucket("valid_from", HOUR), F.lit(-1))
    events_with_state = events.withColumn(
        "state", F.struct("valid_from", "product_code")
    )
    period_starts = materialize(
        with_running_aggregates(
            events_with_state,
            ["order_id"],
            ["valid_from"],
            hour_bucket,
            earlier=agg_before(F.max, "state"),
        )
        .filter(~F.col("product_code").eqNullSafe(F.col("earlier.product_code")))
        .select("order_id", "valid_from", "product_code", F.lit(1).alias("one"))
    )
    periods = with_running_aggregates(
        period_starts,
        ["order_id"],
        ["valid_from"],
        hour_bucket,
        preceding=agg_before(F.sum, "one"),
        valid_to=agg_after(F.min, "valid_from"),
    )
    unchanged_orders = orders.join(
        events.filter(F.isnull("valid_from")), "order_id", "left_anti"
    )
    return union_all(
        [periods, unchanged_orders.select("order_id", "product_code")]
    ).select(
        "order_id",
        (F.coalesce("preceding", F.lit(0)) + 1).cast("int").alias("period_number"),
        "product_code",
        "valid_from",
        "valid_to",
    )


def estimate_survival(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each product's orders, by days since the order was placed.

    Active orders are right-censored at `as_of`. Ended orders without a valid end timestamp are excluded.
    The cumulative product runs over data pre-aggregated to one row per product and day.
    """
    as_of_ts = timestamp_ntz_lit(as_of)
    has_valid_end = F.col("status_ts").between(F.col("order_ts"), as_of_ts)
    observed_until = F.when(is_active_order(), as_of_ts).otherwise(F.col("status_ts"))
    product_window = Window.partitionBy("product_code")
    return (
        orders.filter(
            (F.col("order_ts") < as_of_ts) & (is_active_order() | has_valid_end)
        )
        .groupBy(
            "product_code",
            calendar_days_between("order_ts", observed_until).alias("days"),
        )
        .agg(
            F.count("*").alias("orders"), F.count_if(~is_active_order()).alias("ended")
        )
        .withColumn(
            "at_risk", F.sum("orders").over(product_window.orderBy(F.desc("days")))
        )
        .filter(F.col("ended") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(
                product_window.orderBy("days")
            ),
        )
        .select("product_code", "days", "at_risk", "ended", "survival")
    )
