"""Queries on order history and the payments and card charges that determine renewals."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import billing, estimates, memberships
from tierline.queries.period import NOW
from tierline.sources.tables import Sources


def hidden_renewals(spark: SparkSession, extract: str) -> DataFrame:
    """Return orders whose valid renewal payment is not counted only because two earlier payments precede it."""
    sources = Sources.from_folder(spark, extract)
    return billing.hidden_renewals(sources.orders, sources.payments)


def payment_retry_episodes(spark: SparkSession, extract: str) -> DataFrame:
    """Return runs of consecutive failed billing attempts, and whether a retry succeeded in time to count as a renewal."""
    sources = Sources.from_folder(spark, extract)
    return billing.find_retry_episodes(sources.orders, sources.payments)


def payment_charge_reconciliation(spark: SparkSession, extract: str) -> DataFrame:
    """Match each successful payment to card charges made on the same order within one minute of it."""
    sources = Sources.from_folder(spark, extract)
    return billing.match_charges(sources.payments, sources.transactions)


def renewal_disagreements(spark: SparkSession, extract: str) -> DataFrame:
    """Return orders whose renewal status differs between their payments and their card fees."""
    return billing.renewal_disagreements(Sources.from_folder(spark, extract))


def order_product_periods(spark: SparkSession, extract: str) -> DataFrame:
    """Convert the product change log to contiguous validity periods, so an order has one product at any point in time."""
    sources = Sources.from_folder(spark, extract)
    return memberships.build_product_periods(sources.orders, sources.product_changes)


def membership_survival(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate how long each product's orders stay active, treating still-active orders as right-censored."""
    return memberships.estimate_survival(
        Sources.from_folder(spark, extract).orders, NOW
    )


def approx_paying_customers(spark: SparkSession, extract: str) -> DataFrame:
    """Return approximate distinct counts of paying customers by month and product, with totals."""
    sources = Sources.from_folder(spark, extract)
    return estimates.estimate_paying_customers(sources.orders, sources.payments)


def approx_renewal_delay_quantiles(spark: SparkSession, extract: str) -> DataFrame:
    """Return approximate percentiles of the number of days from an order to its first subsequent payment."""
    sources = Sources.from_folder(spark, extract)
    return estimates.estimate_renewal_delays(sources.orders, sources.payments)


def approx_heavy_payers(spark: SparkSession, extract: str) -> DataFrame:
    """Return billing records that account for at least 1% of a month's card transactions."""
    return estimates.find_heavy_hitter_payers(
        Sources.from_folder(spark, extract).transactions
    )
