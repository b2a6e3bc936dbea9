"""Exact decimal aggregations for monetary amounts. Summing no rows returns zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column

AMOUNT_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(29,4)"


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching `where`."""
    filtered_amount = amount if where is None else F.when(where, to_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_inflows(amount: ColumnOrName) -> Column:
    """Sum the positive amounts."""
    return total(amount, to_column(amount) > 0)


def sum_outflows(amount: ColumnOrName) -> Column:
    """Sum the negative amounts, as a positive number."""
    return total(-to_column(amount), to_column(amount) < 0)
