"""Queries for each stage of attributing members' card transactions to an order and service."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import members
from tierline.operators.attribution import (
    ORDER_FLAGS,
    attribute_transactions,
    link_by_history,
    link_by_type,
    link_enrollments,
)
from tierline.operators.vouchers import get_voucher_usage
from tierline.plans.attribution import publish_attribution
from tierline.sources.scratch import scratch_location
from tierline.sources.tables import Sources


def _run_attribution(
    spark: SparkSession, extract: str, *steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return attribute_transactions(Sources.from_folder(spark, extract), steps).select(
        "transaction_id", "order_id", "service"
    )


def member_transactions(spark: SparkSession, extract: str) -> DataFrame:
    """Return successful card transactions joined to their member by subscription or billing record."""
    transactions = members.get_member_transactions(Sources.from_folder(spark, extract))
    member_columns = ("link_path", "user_id", "customer_id", "promoter_id", "order_id")
    return transactions.select(
        "transaction_id",
        *member_columns,
        "type_name",
        "created_ts",
        "amount",
        "description"
    )


def service_at_charge_time(spark: SparkSession, extract: str) -> DataFrame:
    """Return the product on each transaction's own order as of the charge time."""
    return _run_attribution(spark, extract)


def link_enrollment_charges(spark: SparkSession, extract: str) -> DataFrame:
    """Return each transaction's order and service after linking enrollment charges and their terms acceptances."""
    return _run_attribution(spark, extract, link_enrollments)


def link_charges_by_type(spark: SparkSession, extract: str) -> DataFrame:
    """Return each transaction's order and service after also matching on type name or the customer's only membership."""
    return _run_attribution(spark, extract, link_enrollments, link_by_type)


def link_charges_by_history(spark: SparkSession, extract: str) -> DataFrame:
    """Return each transaction's order and service after also matching on the customer's latest product change or order."""
    return _run_attribution(
        spark, extract, link_enrollments, link_by_type, link_by_history
    )


def payment_references(spark: SparkSession, extract: str) -> DataFrame:
    """Return the guest pass, token and coupon used for each card transaction."""
    sources = Sources.from_folder(spark, extract)
    return get_voucher_usage(sources.transactions, sources.orders, sources.promotions)


def transaction_attribution(spark: SparkSession, extract: str) -> DataFrame:
    """Publish and return members' transactions with their order, service and order flags."""
    published = publish_attribution(
        Sources.from_folder(spark, extract), scratch_location(spark, "attribution")
    )
    return published.select(
        "transaction_id",
        "user_id",
        "created_ts",
        "amount",
        "order_id",
        "service",
        *ORDER_FLAGS
    )
