"""Validate not-null, allowed-value, uniqueness and foreign-key constraints, which Parquet cannot enforce."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.errors import ConstraintViolationError
from tierline.functions.text import equals_any
from tierline.operators.bloom import prefilter_if_large
from tierline.operators.joins import skew_join, union_all

TableLoader = Callable[[str], DataFrame]
ForeignKeys = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. `foreign_keys` maps a column to the table and unique column it references."""

    row_id: str
    required: tuple[str, ...]
    natural_key: tuple[str, ...]
    foreign_keys: ForeignKeys
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


def find_violations(
    df: DataFrame, constraints: Constraints, load_table: TableLoader
) -> DataFrame:
    """Return one row per invalid row, `violation` and `column_name`. Natural key comparison is null-safe."""
    natural_key = F.struct(*constraints.natural_key).alias("natural_key")
    duplicate_keys = _find_duplicate_keys(df, constraints).select(natural_key)
    duplicates = skew_join(
        df.select(constraints.row_id, natural_key),
        duplicate_keys,
        "natural_key",
        "left_semi",
    )
    fk_violations = find_foreign_key_violations(
        df, constraints.row_id, constraints.foreign_keys, load_table
    )
    return union_all(
        [
            _find_invalid_values(df, constraints),
            duplicates.select(
                constraints.row_id,
                F.lit("UNIQUE").alias("violation"),
                F.lit("natural_key").alias("column_name"),
            ),
            fk_violations.withColumn("violation", F.lit("FOREIGN_KEY")).drop(
                "missing_value"
            ),
        ]
    )


def find_foreign_key_violations(
    df: DataFrame, row_id: str, foreign_keys: ForeignKeys, load_table: TableLoader
) -> DataFrame:
    """Return one row per orphaned row and foreign-key `column_name`, with the unmatched key as `missing_value`."""

    def find_orphans(fk_column: str, ref_table: str, ref_column: str) -> DataFrame:
        ref_keys = load_table(ref_table).select(ref_column).toDF(fk_column)
        orphans = skew_join(
            df.filter(F.isnotnull(fk_column)), ref_keys, fk_column, "left_anti"
        )
        return orphans.select(
            row_id,
            F.lit(fk_column).alias("column_name"),
            F.col(fk_column).alias("missing_value"),
        )

    return union_all(
        find_orphans(fk_column, *reference)
        for fk_column, reference in foreign_keys.items()
    )


def observe_invalid_values(
    df: DataFrame, constraints: Constraints, observation: Observation
) -> DataFrame:
    """Attach `observation` to count the rows that violate a not-null or allowed-value constraint during the write."""
    return df.observe(
        observation,
        F.count_if(
            reduce(or_, _value_violation_conditions(constraints).values())
        ).alias("bad_rows"),
    )


def enforce_constraints(
    table_name: str,
    df: DataFrame,
    observation: Observation,
    constraints: Constraints,
    load_table: TableLoader,
) -> None:
    """Validate written rows, raising `ConstraintViolationError` with a count and example per violated constraint.

    `observation` already holds the invalid row count from `observe_invalid_values`, so only key columns are
    reread when the data is valid. Natural keys are checked by hash first, avoiding a full comparison for valid data.
    """

    def load_referenced_rows(table: str) -> DataFrame:
        references = {
            fk_column: ref_column
            for fk_column, (ref_table, ref_column) in constraints.foreign_keys.items()
            if ref_table == table
        }
        ref_column, *other_ref_columns = set(references.values())
        fk_values = union_all(
            df.select(F.col(fk_column).alias(ref_column)) for fk_column in references
        )
        return (
            load_table(table)
            if other_ref_columns
            else prefilter_if_large(load_table(table), fk_values, ref_column)
        )

    fk_violations = find_foreign_key_violations(
        df, constraints.row_id, constraints.foreign_keys, load_referenced_rows
    )
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*constraints.natural_key).alias("hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    if (
        union_all([duplicate_hashes, fk_violations]).count()
        + observation.get["bad_rows"]
        == 0
    ):
        return
    grouped_violations = find_violations(df, constraints, load_table).groupBy(
        "violation", "column_name"
    )
    summary = grouped_violations.agg(
        F.count("*").alias("rows"), F.min(constraints.row_id).alias("example")
    ).collect()
    messages = sorted(
        f"{r.violation} {r.column_name} in {r.rows} row(s), such as {r.example}"
        for r in summary
    )
    if messages:
        raise ConstraintViolationError(f"{table_name}: {'; '.join(messages)}")


def _value_violation_conditions(constraints: Constraints) -> dict[str, Column]:
    conditions = {f"NOT_NULL:{name}": F.isnull(name) for name in constraints.required}
    for name, allowed_values in constraints.allowed.items():
        conditions[f"ALLOWED_VALUE:{name}"] = F.isnotnull(name) & ~equals_any(
            name, *allowed_values
        )
    return conditions


def _find_invalid_values(df: DataFrame, constraints: Constraints) -> DataFrame:
    conditions = _value_violation_conditions(constraints)
    rule_parts = F.split("rule", ":")
    return (
        df.withColumns(conditions)
        .filter(" OR ".join(f"`{name}`" for name in conditions))
        .unpivot(constraints.row_id, list(conditions), "rule", "fails")
        .filter("fails")
        .select(
            constraints.row_id,
            rule_parts[0].alias("violation"),
            rule_parts[1].alias("column_name"),
        )
    )


def _find_duplicate_keys(df: DataFrame, constraints: Constraints) -> DataFrame:
    return df.groupBy(*constraints.natural_key).count().filter(F.col("count") > 1)
