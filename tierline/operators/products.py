"""Classify and label products. Elite is sold both as a standalone product and as Pro with an elite flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column
from tierline.functions.text import contains, equals_any
from tierline.rules import APP_FAMILY, ELITE, MEMBERSHIP_FAMILY, PRO


def is_membership(name: ColumnOrName) -> Column:
    """Return whether a product name belongs to the membership family."""
    return contains(name, MEMBERSHIP_FAMILY)


def is_subscription(name: ColumnOrName) -> Column:
    """Return whether a product name belongs to a family with recurring billing (membership or app)."""
    return contains(name, MEMBERSHIP_FAMILY, APP_FAMILY)


def service_name(name: ColumnOrName, is_elite: ColumnOrName) -> Column:
    """Return Elite for a Pro product with the elite flag, otherwise the stored product name."""
    return F.when(equals_any(name, PRO) & to_column(is_elite), ELITE).otherwise(
        to_column(name)
    )


def with_product_names(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_name` and `label` (the service name) to orders. Both are null for an unknown product."""
    product_names = products.select("product_code", F.col("name").alias("product_name"))
    return orders.join(product_names, "product_code", "left").withColumn(
        "label", service_name("product_name", "is_elite")
    )
