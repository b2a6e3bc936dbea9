"""Queries for the sponsor hierarchy and linked accounts that likely belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import network
from tierline.sources.tables import Sources


def sponsor_tree(spark: SparkSession, extract: str) -> DataFrame:
    """Return each promoter's root and depth, flagging circular and orphaned sponsor references."""
    return network.sponsor_tree(Sources.from_folder(spark, extract).promoters)


def downline_totals(spark: SparkSession, extract: str) -> DataFrame:
    """Return the size, depth and ledger earnings of each promoter's entire downline."""
    sources = Sources.from_folder(spark, extract)
    return network.downline_totals(sources.promoters, sources.ledger)


def nearest_qualified_upline(spark: SparkSession, extract: str) -> DataFrame:
    """Return each promoter's nearest upline, skipping unqualified and inactive sponsors."""
    return network.nearest_qualified_upline(
        Sources.from_folder(spark, extract).promoters
    )


def linked_account_groups(spark: SparkSession, extract: str) -> DataFrame:
    """Return groups of accounts linked by email or user name, with the number of sponsorships within each group."""
    sources = Sources.from_folder(spark, extract)
    return network.find_linked_account_groups(sources.users, sources.promoters)
