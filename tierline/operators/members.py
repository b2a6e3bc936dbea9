"""Link card transactions to members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.functions.text import equals_any
from tierline.operators.bloom import BloomFilter, screened
from tierline.operators.joins import salted_join, filter_by_keys, skew_join, union_all
from tierline.operators.ordered import top_n_per_group
from tierline.rules import TENANT
from tierline.sources.scratch import materialize
from tierline.sources.tables import Sources

ROUTE_KEY = ("link_id", "by_billing")


def get_member_accounts(sources: Sources) -> DataFrame:
    """Return the customer accounts of users that belong to our tenant."""
    members = sources.users.filter(equals_any("tenant", TENANT)).select("user_id")
    return skew_join(sources.accounts, members, "user_id", "left_semi")


def get_member_transactions(sources: Sources) -> DataFrame:
    """Return one row per successful member transaction, with the member's user, account and promoter.

    A transaction is linked to a member through its subscription's order, falling back to the promoter
    who owns its billing record. `link_path` records which route was used; `order_id` is null for the
    billing route.
    """
    return deduplicate_transactions(
        join_member_routes(sources.transactions, build_member_routes(sources))
    )


def build_member_routes(
    sources: Sources, order_columns: Sequence[str] = (), users: DataFrame | None = None
) -> DataFrame:
    """Map each order and each promoter to its member, optionally only for the `user_id` values in `users`.

    When a user has several promoter positions or accounts to choose from, the lowest id is used.
    """
    if users is not None:
        sources = _prefilter_sources(sources, users)
    accounts = filter_by_keys(get_member_accounts(sources), users, "user_id").select(
        "customer_id", "user_id"
    )
    positions = filter_by_keys(sources.promoters, users, "user_id").select(
        "promoter_id", "user_id", F.col("enroll_ts").alias("promoter_since")
    )
    first_positions = positions.groupBy("user_id").agg(
        F.min("promoter_id").alias("promoter_id"),
        F.min_by("promoter_since", "promoter_id").alias("promoter_since"),
    )
    first_accounts = accounts.groupBy("user_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    order_links = sources.orders.select(
        F.col("order_id").alias("link_id"),
        F.lit(False).alias("by_billing"),
        "customer_id",
        *order_columns
    )
    billing_links = positions.withColumns(
        {"link_id": F.col("promoter_id"), "by_billing": F.lit(True)}
    )
    return union_all(
        [
            skew_join(
                order_links,
                skew_join(accounts, first_positions, "user_id", "left"),
                "customer_id",
            ),
            skew_join(billing_links, first_accounts, "user_id"),
        ]
    )


def join_member_routes(transactions: DataFrame, routes: DataFrame) -> DataFrame:
    """Join successful transactions to the routes from `build_member_routes`, covering both route types in one join."""
    join_keys = F.array(
        named_struct(link_id="order_id", by_billing=F.lit(False)),
        named_struct(link_id="promoter_id", by_billing=F.lit(True)),
    )
    exploded = (
        transactions.filter("success")
        .select("*", F.inline(join_keys))
        .drop("promoter_id", "success")
    )
    return salted_join(exploded, routes, ROUTE_KEY, "transaction_id")


def join_member_routes_prefiltered(sources: Sources, routes: DataFrame) -> DataFrame:
    """Run `join_member_routes` for the routes of a subset of users.

    Bloom filters remove nearly all other users' transactions and orders before the shuffle. A billing
    route is dropped if the transaction references any member's order, so those orders are looked up.
    """
    route_filter = BloomFilter(routes.select(*ROUTE_KEY))
    might_match = route_filter.might_contain(
        "order_id", "false"
    ) | route_filter.might_contain("promoter_id", "true")
    referenced_order_id = F.when(F.col("by_billing"), F.col("order_id"))
    matched = materialize(
        join_member_routes(sources.transactions.filter(might_match), routes).withColumn(
            "claim", referenced_order_id
        )
    )

    orders = screened(
        sources.orders,
        matched.select(F.col("claim").alias("order_id")).dropna(),
        "order_id",
    )
    accounts = screened(sources.accounts, orders, "customer_id")
    filtered_sources = sources.replacing(
        customer_accounts=accounts,
        user_profiles=screened(sources.users, accounts, "user_id"),
    )
    member_orders = skew_join(
        orders,
        get_member_accounts(filtered_sources).select("customer_id"),
        "customer_id",
        "left_semi",
    )
    return skew_join(
        matched,
        member_orders.select(F.col("order_id").alias("claim")),
        "claim",
        "left_anti",
    ).drop("claim")


def deduplicate_transactions(matched: DataFrame) -> DataFrame:
    """Keep one row per transaction, preferring the order route. This also drops redelivered duplicates."""
    return (
        top_n_per_group(matched, ["transaction_id"], ["by_billing"], 1)
        .withColumn(
            "link_path",
            F.when(F.col("by_billing"), "BILLING").otherwise("SUBSCRIPTION"),
        )
        .withColumn("order_id", F.when(~F.col("by_billing"), F.col("order_id")))
        .drop(*ROUTE_KEY)
    )


def _prefilter_sources(sources: Sources, users: DataFrame) -> Sources:
    """Bloom-filter profiles, promoters, accounts and orders to the given users. A few false positives may remain."""
    might_match = BloomFilter(
        users.select(F.col("user_id").cast("long"))
    ).might_contain("user_id")
    filtered_tables = {
        name: sources.table(name).filter(might_match)
        for name in ("user_profiles", "promoters", "customer_accounts")
    }
    return sources.replacing(
        **filtered_tables,
        member_orders=screened(
            sources.orders, filtered_tables["customer_accounts"], "customer_id"
        )
    )
