"""String comparisons that follow the source database's collation, ignoring case and trailing spaces.

Leading spaces and accents are significant. Every predicate returns false for null input, so it is safe to negate.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, is_true


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim trailing spaces for comparison and grouping."""
    return F.rtrim(F.lower(text))


def equals_any(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values."""
    return is_true(
        normalize_text(text).isin([value.rstrip(" ").lower() for value in values])
    )


def contains(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the literal substrings."""
    lowercased = F.lower(text)
    return is_true(
        reduce(
            operator.or_,
            (lowercased.contains(substring.lower()) for substring in substrings),
        )
    )


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, treating null as an empty string."""
    return F.concat(
        F.coalesce(first_name, F.lit("")), F.lit(" "), F.coalesce(last_name, F.lit(""))
    )
