"""Helpers for building column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Evaluate a nullable flag or condition, treating null as false."""
    return to_column(flag).eqNullSafe(True)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from `(condition, value)` pairs. The default is null unless `otherwise` is chained."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with named fields. Structs compare field by field, nulls first, so they also work as sort keys."""
    return F.struct(*(to_column(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the non-null structs into rows, with one column per field."""
    return F.inline(F.array_compact(F.array(*structs)))


def optimizer_barrier(value: Column) -> Column:
    """Stop the optimizer from inlining an expression into later filters and lambdas, which would recompute it."""
    return F.explode(F.array(value))


def stable_id(*key: ColumnOrName) -> Column:
    """Derive a 128-bit id from a non-null natural key. The id is deterministic across reruns and task retries."""
    key_string = F.concat_ws("|", *(to_column(part).cast("string") for part in key))
    return F.substring(F.sha2(key_string, 256), 1, 32)


def rows_checksum(columns: Sequence[str], weight: Column | int = 1) -> Column:
    """Aggregate rows into an order-independent checksum (an array of sums) for comparing two datasets.

    With a `weight` of 1 for one dataset and -1 for the other, equal datasets sum to zeros. Null differs from every value.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_halves = (
        F.shiftright(row_hash, 32),
        F.shiftright(F.shiftleft(row_hash, 32), 32),
    )
    return F.array(*(F.sum(part * weight) for part in (F.lit(1), *hash_halves)))
