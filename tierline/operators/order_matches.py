"""Find the orders a card transaction might have paid for, with one candidate per matching strategy.

A match is a struct of `order_id` and `service`, or null. A member's orders and product changes are
interleaved with their transactions and scanned once, which avoids a many-to-many join.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column, named_struct
from tierline.functions.text import contains, equals_any, normalize_text
from tierline.operators import members
from tierline.operators.joins import skew_join, union_all
from tierline.operators.ordered import agg_after, agg_before
from tierline.operators.products import (
    is_membership,
    is_subscription,
    with_product_names,
    service_name,
)
from tierline.operators.timelines import (
    SLICE_COLUMN,
    UnboundedAggregate,
    Timelines,
    join_timelines,
)
from tierline.rules import APP_FAMILY, ELITE, PRO
from tierline.session import run_in_parallel
from tierline.sizing import bounded_tasks, materialize_for_shuffle
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

# An order or change may be recorded up to this long after the charge that caused it and still count as of that charge.
RECORDING_DELAY = "INTERVAL 500 MILLISECONDS"

_ORDER_OWNER_COLUMNS = ("user_id", "customer_id", "order_id", "created_ts")
_ORDER_FACT_COLUMNS = ("order_id", "created_ts", "order_ts", "product_name", "is_elite")


def match_struct(order_id: ColumnOrName, service: ColumnOrName) -> Column:
    """Return a struct of `order_id` and `service`, or null if `order_id` is null."""
    return F.when(
        to_column(order_id).isNotNull(),
        named_struct(order_id=order_id, service=service),
    )


def find_order_matches(sources: Sources, users: DataFrame | None = None) -> DataFrame:
    """Return member transactions, optionally only for `users`, with one column per matching strategy:

    newest_membership  the last changed membership, else the unchanged one with the highest id, as of the charge
    elite_order        the order with the highest id that was Pro or Elite as of the charge, labelled Elite
    app_order          the app subscription with the lowest id
    only_membership    the customer's never-changed membership, if there is exactly one
    membership_change  the order with the latest membership change, with its service as of the charge
    latest_change      the same for the transaction's own subscription, else for any subscription
    latest_order       the most recently ordered subscription, preferring those recorded as of the charge
    main_order         the subscription whose name sorts last

    `service` is the service of the transaction's own order as of the charge, and `first_order_id` is the
    customer's lowest order id across all products. The `description` and `gateway` columns are dropped.
    The result is partitioned by `user_id` and time slice, after three shuffles: by route, by transaction,
    and by that final partitioning.
    """
    enriched_sources = sources.replacing(
        member_orders=with_product_names(sources.orders, sources.products)
    )
    with (
        bounded_tasks(sources.transactions) if users is None else nullcontext(1)
    ) as num_tasks:
        routes = materialize(
            members.build_member_routes(
                enriched_sources, [*_ORDER_FACT_COLUMNS, "label"], users
            )
        )
        orders = routes.filter(~F.col("by_billing"))
        charges, events = run_in_parallel(
            sources.spark,
            [
                lambda: materialize_for_shuffle(
                    _get_member_charges(
                        sources,
                        routes.drop(*_ORDER_FACT_COLUMNS),
                        of_everyone=users is None,
                    )
                ),
                lambda: materialize_for_shuffle(
                    union_all(
                        [
                            _build_change_events(orders, sources),
                            _build_order_events(orders, sources),
                        ]
                    )
                ),
            ],
        )
    timelines = [_build_order_timelines(events), _build_customer_timelines(events)]
    has_single_unchanged_membership = F.col("first_plain.order_id") == F.col(
        "last_plain_id"
    )
    return join_timelines(
        charges, timelines, "user_id", ["transaction_id"], num_tasks
    ).select(
        *charges.drop("label").columns,
        SLICE_COLUMN,
        "newest_membership",
        "app_order",
        "first_order_id",
        F.when(F.col("was_changed"), F.col("last_switch.service"))
        .otherwise(F.col("label"))
        .alias("service"),
        match_struct(F.greatest("premium_before", "premium_after"), F.lit(ELITE)).alias(
            "elite_order"
        ),
        F.when(has_single_unchanged_membership, F.col("first_plain")).alias(
            "only_membership"
        ),
        _point_in_time_match(F.col("last_membership_change")).alias(
            "membership_change"
        ),
        _point_in_time_match(F.coalesce("own_change", "any_change")).alias(
            "latest_change"
        ),
        F.coalesce("latest_in_time", "latest_ever")["match"].alias("latest_order"),
        F.col("greatest_name.match").alias("main_order"),
    )


def _get_member_charges(
    sources: Sources, routes: DataFrame, of_everyone: bool
) -> DataFrame:
    pruned_sources = sources.replacing(
        card_transactions=sources.transactions.drop("description", "gateway")
    )
    matched = (
        members.join_member_routes(pruned_sources.transactions, routes)
        if of_everyone
        else members.join_member_routes_prefiltered(pruned_sources, routes)
    )
    return members.deduplicate_transactions(matched).drop("promoter_id")


def _build_order_events(orders: DataFrame, sources: Sources) -> DataFrame:
    """Build a creation event for each order. The leading fields of each struct are its sort key."""
    changed_orders = sources.product_changes.select(
        "order_id", F.lit(True).alias("was_changed")
    ).distinct()
    is_unchanged_membership = F.isnull("was_changed") & is_membership("product_name")
    order_match = named_struct(order_id="order_id", service="label")
    return orders.join(changed_orders, "order_id", "left").select(
        *_ORDER_OWNER_COLUMNS,
        F.when(
            is_unchanged_membership,
            _membership_struct(F.lit(None), "order_id", "product_name"),
        ).alias("membership"),
        F.when(is_unchanged_membership, _premium_order_id("product_name")).alias(
            "premium_since"
        ),
        F.when(is_unchanged_membership, order_match).alias("plain_membership"),
        F.when(
            contains("product_name", APP_FAMILY),
            match_struct("order_id", "product_name"),
        ).alias("app"),
        F.when(
            is_subscription("product_name"),
            named_struct(ts="order_ts", match=order_match),
        ).alias("by_date"),
        F.when(
            is_subscription("product_name"),
            named_struct(
                name=normalize_text("product_name"), ts="created_ts", match=order_match
            ),
        ).alias("by_name"),
    )


def _build_change_events(orders: DataFrame, sources: Sources) -> DataFrame:
    """Build an event for each product change.

    `switch` requires the new product to be in the catalogue; `change` requires both product names to be non-null.
    """
    catalogue = sources.products.select("product_code", "name", F.lit(True))
    new_service = service_name("new_name", "is_elite_upgrade")
    is_flagged_elite = equals_any("product_name", PRO) & F.col("is_elite")
    change = named_struct(
        ts="created_ts",
        id="change_id",
        order_id="order_id",
        before="old_name",
        after=F.when(is_flagged_elite, ELITE).otherwise(new_service),
    )
    has_both_names = F.isnotnull("old_name") & F.isnotnull("new_name")
    membership = _membership_struct(
        "created_ts", "change_id", F.coalesce("new_name", "product_name")
    )
    return (
        skew_join(sources.product_changes, orders.drop("created_ts"), "order_id")
        .join(
            catalogue.toDF("new_product_code", "new_name", "new_is_known"),
            "new_product_code",
            "left",
        )
        .join(
            catalogue.toDF("previous_product_code", "old_name", "old_is_known"),
            "previous_product_code",
            "left",
        )
        .select(
            *_ORDER_OWNER_COLUMNS,
            F.when(is_membership("product_name"), membership).alias("membership"),
            _premium_order_id("new_name").alias("premium_since"),
            _premium_order_id("old_name").alias("premium_until"),
            F.when(
                F.col("new_is_known"),
                named_struct(ts="created_ts", id="change_id", service=new_service),
            ).alias("switch"),
            F.when(has_both_names & is_subscription("product_name"), change).alias(
                "change"
            ),
            F.when(has_both_names & is_membership("product_name"), change).alias(
                "membership_change"
            ),
            F.lit(True).alias("is_change"),
        )
    )


def _membership_struct(
    changed_at: ColumnOrName, tiebreaker: str, product_name: ColumnOrName
) -> Column:
    """Build the membership struct used to match enrolments, where Pro is always treated as Elite."""
    return named_struct(
        ts=changed_at,
        id=tiebreaker,
        order_id="order_id",
        service=service_name(product_name, F.lit(True)),
    )


def _premium_order_id(name_column: str) -> Column:
    return F.when(equals_any(name_column, PRO, ELITE), F.col("order_id"))


def _build_order_timelines(events: DataFrame) -> Timelines:
    return Timelines(
        events.filter("is_change"),
        "order_id",
        ["created_ts"],
        last_switch=agg_before(F.max, "switch"),
        was_changed=UnboundedAggregate(F.max, "is_change"),
        own_change=UnboundedAggregate(F.max, "change"),
    )


def _build_customer_timelines(events: DataFrame) -> Timelines:
    return Timelines(
        events.withColumn("created_ts", F.col("created_ts") - F.expr(RECORDING_DELAY)),
        "customer_id",
        ["created_ts"],
        premium_after=agg_after(F.max, "premium_until"),
        premium_before=agg_before(F.max, "premium_since"),
        newest_membership=agg_before(F.max, "membership"),
        latest_in_time=agg_before(F.max, "by_date"),
        latest_ever=UnboundedAggregate(F.max, "by_date"),
        greatest_name=UnboundedAggregate(F.max, "by_name"),
        first_order_id=UnboundedAggregate(F.min, "order_id"),
        app_order=UnboundedAggregate(F.min, "app"),
        first_plain=UnboundedAggregate(F.min, "plain_membership"),
        last_plain_id=UnboundedAggregate(F.max, "plain_membership.order_id"),
        any_change=UnboundedAggregate(F.max, "change"),
        last_membership_change=UnboundedAggregate(F.max, "membership_change"),
    )


def _point_in_time_match(change: Column) -> Column:
    is_effective = change["ts"] <= F.col("created_ts") + F.expr(RECORDING_DELAY)
    service = F.when(is_effective, change["after"]).otherwise(change["before"])
    return match_struct(change["order_id"], service)
