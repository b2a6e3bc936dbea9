"""Static-window rule set: assign each recruit order to a tier using the sponsor's stored windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, first_match
from tierline.functions.times import calendar_days_between, plus_days
from tierline.operators.candidates import (
    CYCLE_KEY,
    is_active_order,
    get_recruit_accounts,
    get_sponsor_cycles,
)
from tierline.operators.joins import skew_join
from tierline.operators.renewals import is_successful_payment
from tierline.operators.tiers import BOUNDARY_COLUMNS
from tierline.rules import LEGACY_RULES, TIER1, TIER1_EXT, TIER2, TIER3, LegacyRules
from tierline.sources.tables import Sources


def assign_static_tiers(
    sources: Sources, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Assign recruits' active orders to the first matching stored window and drop unmatched orders.

    Every window extends one day past its end. The extension is checked before tier 2 and usually shadows it.
    """
    order_ts = F.col("order_ts")

    def is_before_cutoff(window_end: ColumnOrName) -> Column:
        return order_ts < plus_days(window_end, 1)

    tier = first_match(
        [
            ((order_ts >= F.col("cycle_start")) & is_before_cutoff("tier1_end"), TIER1),
            ((order_ts > F.col("tier1_end")) & is_before_cutoff("ext_end"), TIER1_EXT),
            ((order_ts >= F.col("tier2_start")) & is_before_cutoff("tier2_end"), TIER2),
            ((order_ts >= F.col("tier3_start")) & is_before_cutoff("tier3_end"), TIER3),
        ]
    )
    windows = sources.promoters.withColumn(
        "ext_end", plus_days("tier1_start", rules.extension_days)
    )
    orders = sources.orders.filter(
        is_active_order()
        & ~F.col("product_code").isin(list(rules.static_excluded_products))
    )
    return (
        skew_join(
            orders,
            get_recruit_accounts(
                sources, get_sponsor_cycles(windows, *BOUNDARY_COLUMNS)
            ),
            "customer_id",
        )
        .withColumn("tier", tier)
        .select(
            *CYCLE_KEY,
            "candidate_key",
            "candidate_type",
            "customer_id",
            "user_id",
            "order_id",
            "tier",
            *BOUNDARY_COLUMNS
        )
        .filter(F.isnotnull("tier"))
    )


def with_static_payments(
    df: DataFrame, sources: Sources, rules: LegacyRules = LEGACY_RULES
) -> DataFrame:
    """Add the IDs of each order's first successful payment and its first in the renewal window, even if reverted."""
    payment = F.struct("created_ts", "payment_id")
    in_renewal_window = calendar_days_between("order_ts", "created_ts").between(
        *rules.static_renewal_days
    )
    payment_links = (
        skew_join(
            sources.payments.filter(is_successful_payment()),
            sources.orders.select("order_id", "order_ts"),
            "order_id",
        )
        .groupBy("order_id")
        .agg(
            F.min(payment)["payment_id"].alias("first_payment_id"),
            F.min(F.when(in_renewal_window, payment))["payment_id"].alias(
                "second_payment_id"
            ),
        )
    )
    return skew_join(df, payment_links, "order_id", "left")
