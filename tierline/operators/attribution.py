"""Attribute each member's card transaction to the order and service it paid for.

Many transactions have no order id, and an order's product can change over time. Starting from the
transaction's own order, each step applies a candidate match from `find_order_matches` to the rows its
rule covers. A transaction is unattributed (open) while its service is null.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import first_match, named_struct
from tierline.functions.text import normalize_text
from tierline.functions.times import SECOND, time_bucket
from tierline.operators.joins import skew_join
from tierline.operators.order_matches import find_order_matches
from tierline.operators.products import (
    is_membership,
    is_subscription,
    with_product_names,
    service_name,
)
from tierline.operators.timelines import SLICE_COLUMN
from tierline.rules import (
    APP_FEE_TYPE,
    ELITE,
    ELITE_ENROLLMENT_TYPE,
    ENROLLMENT_TYPE,
    TERMS_TYPE,
    TURBO_TYPE,
)
from tierline.sources.tables import Sources

ORDER_FLAGS = (
    "turbo",
    "promo_coupon",
    "permanent_promo_coupon",
    "promo_price",
    "free_commission",
)

# Prices and coupon suffixes that identify special enrolments.
COMMISSION_FREE_ELITE_PRICE = Decimal(99)
ENTRY_LEVEL_PRICE = Decimal("19.97")
COMMISSION_FREE_COUPON_ENDING = "99"

_MATCHES_IF_OPEN = (
    "app_order",
    "namesake",
    "only_membership",
    "latest_change",
    "latest_order",
)


def link_enrollments(rows: DataFrame) -> DataFrame:
    """Match enrolment charges to their orders and propagate each match to the accompanying terms acceptance."""
    is_enrollment = _type_contains(ENROLLMENT_TYPE)
    rows = _apply_match(
        rows, F.when(is_enrollment & F.isnull("order_id"), F.col("newest_membership"))
    )
    rows = _apply_match(
        rows,
        F.when(
            _type_equals(ELITE_ENROLLMENT_TYPE) & _is_unattributed(),
            F.col("elite_order"),
        ),
    )
    pruned = rows.withColumns(
        {name: F.when(_is_unattributed(), F.col(name)) for name in _MATCHES_IF_OPEN}
    )
    return _copy_from_enrollment(
        pruned.drop("newest_membership", "elite_order"),
        takes=_type_equals(TERMS_TYPE) & _is_unattributed(),
        gives=is_enrollment & ~_is_unattributed(),
        same="created_ts",
        copied=["order_id", "service"],
    )


def link_by_type(rows: DataFrame) -> DataFrame:
    """Attribute the remaining transactions by type name, falling back to the customer's only unchanged membership."""
    name_match = named_struct(
        order_id=F.coalesce("order_id", "first_order_id"), service="namesake"
    )
    best_match = F.coalesce(
        F.when(_type_equals(APP_FEE_TYPE), F.col("app_order")),
        F.when(F.isnotnull("namesake"), name_match),
        "only_membership",
    )
    return _apply_match(rows, F.when(_is_unattributed(), best_match)).drop(
        "app_order", "namesake", "first_order_id", "only_membership"
    )


def link_by_history(rows: DataFrame) -> DataFrame:
    """Attribute transactions by the customer's latest product change, falling back to their latest order.

    The latest membership change overrides even the transaction's own order id, and a
    non-subscription service is replaced by the customer's main subscription.
    """
    history_match = F.when(
        _is_unattributed(), F.coalesce("latest_change", "latest_order")
    ).otherwise(F.col("membership_change"))
    rows = _apply_match(
        _apply_match(rows, history_match),
        F.when(~_is_unattributed() & ~is_subscription("service"), F.col("main_order")),
    )
    return rows.drop("membership_change", "latest_change", "latest_order", "main_order")


ATTRIBUTION_STEPS = (link_enrollments, link_by_type, link_by_history)


def attribute_transactions(
    sources: Sources,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = ATTRIBUTION_STEPS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return member transactions, optionally limited to `users`, with `order_id` and `service`; either may be null.

    To see which rule attributed a transaction, pass only the first few `ATTRIBUTION_STEPS`.
    """
    product_name_lookup = sources.products.groupBy(
        normalize_text("name").alias("plain_name")
    ).agg(F.min_by("name", "product_code").alias("namesake"))
    is_sign_up = _type_contains(ENROLLMENT_TYPE) | _type_contains(TERMS_TYPE)
    helper_columns = {
        "second": time_bucket("created_ts", SECOND),
        "apart": F.when(is_sign_up, 0).otherwise(F.col("transaction_id")),
        "plain_name": _type_without_trademark(),
    }
    rows = find_order_matches(sources, users).withColumn(
        "folded_type", normalize_text("type_name")
    )
    rows = skew_join(
        rows.withColumns(helper_columns), product_name_lookup, "plain_name", "left"
    ).drop("plain_name")
    for step in steps:
        rows = step(rows)
    return rows


def with_order_flags(attributed: DataFrame, sources: Sources) -> DataFrame:
    """Add each order's `ORDER_FLAGS` and `coupon_code`, overriding service and flags where the charge implies other values."""
    entry_level_lookup = (
        sources.products.filter(
            is_membership("name") & (F.col("price") == ENTRY_LEVEL_PRICE)
        )
        .groupBy(F.col("price").alias("amount"))
        .agg(F.min_by("name", "product_code").alias("entry_level_name"))
    )
    has_order = F.isnotnull("order_id")
    service = F.col("service")
    is_enrollment = has_order & _type_contains(ENROLLMENT_TYPE)
    is_elite_enrollment = has_order & _type_equals(ELITE_ENROLLMENT_TYPE)
    service_by_price = first_match(
        [(is_elite_enrollment, ELITE), (is_enrollment, F.col("entry_level_name"))]
    )
    with_price_overrides = skew_join(
        attributed, entry_level_lookup, "amount", "left"
    ).withColumns(
        {
            "service": F.coalesce(service_by_price, service),
            "free_by_price": F.when(
                is_elite_enrollment, F.col("amount") == COMMISSION_FREE_ELITE_PRICE
            ),
        }
    )
    propagated = _copy_from_enrollment(
        with_price_overrides,
        takes=_type_contains(TERMS_TYPE),
        gives=is_enrollment,
        same="order_id",
        copied=["service", "free_by_price"],
    )
    service_by_type = first_match(
        [
            (_type_contains(TURBO_TYPE) & F.col("turbo"), F.col("label")),
            (
                has_order
                & (_type_without_trademark() == ELITE.lower())
                & service.isNotNull(),
                ELITE,
            ),
        ]
    ).otherwise(service)
    has_free_coupon = normalize_text("coupon_code").endswith(
        COMMISSION_FREE_COUPON_ENDING
    )
    free_by_coupon = F.when(
        has_free_coupon & (F.col("created_ts") >= F.col("promoter_since")), True
    )
    orders = with_product_names(sources.orders, sources.products).select(
        "order_id", "label", "is_elite", "coupon_code", *ORDER_FLAGS
    )
    return (
        skew_join(propagated, orders, "order_id", "left")
        .withColumn("service", service_name(service_by_type, "is_elite"))
        .withColumn(
            "free_commission",
            F.coalesce(free_by_coupon, "free_by_price", "free_commission"),
        )
        .select(*attributed.columns, *ORDER_FLAGS, "coupon_code")
        .drop("folded_type", SLICE_COLUMN, "second", "apart")
    )


def _is_unattributed() -> Column:
    return F.isnull("service")


def _type_equals(name: str) -> Column:
    return F.col("folded_type") == name.lower()


def _type_contains(substring: str) -> Column:
    return F.col("folded_type").contains(substring.lower())


def _type_without_trademark() -> Column:
    return F.rtrim(F.replace("folded_type", F.lit("™")))


def _apply_match(rows: DataFrame, match: Column) -> DataFrame:
    """Overwrite `order_id` and `service` with the non-null fields of `match`."""
    updates = {
        name: F.coalesce(f"match.{name}", name) for name in ("order_id", "service")
    }
    return rows.withColumn("match", match).withColumns(updates).drop("match")


def _copy_from_enrollment(
    rows: DataFrame, takes: Column, gives: Column, same: str, copied: list[str]
) -> DataFrame:
    """Copy the `copied` columns to rows matching `takes` from the lowest-id row matching `gives` with an equal `same` column.

    Each window partition holds one user's enrolments and terms acceptances within one clock second; `apart` isolates
    every other transaction. The input is already partitioned by user and slice, so this needs no shuffle.
    """
    sign_up_window = Window.partitionBy(
        "user_id", SLICE_COLUMN, "second", "apart"
    ).orderBy(same)
    peer_window = sign_up_window.rangeBetween(Window.currentRow, Window.currentRow)
    source_row = F.min(F.when(gives, F.struct("transaction_id", *copied))).over(
        peer_window
    )
    should_update = takes & F.isnotnull("donor")
    updates = {
        name: F.when(should_update, F.col(f"donor.{name}")).otherwise(F.col(name))
        for name in copied
    }
    return rows.withColumn("donor", source_row).withColumns(updates).drop("donor")
