"""Test helpers for collecting and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tierline.operators.joins import create_literal_df
from tierline.sources.schemas import SCHEMAS
from tierline.sources.store import Snapshot


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, selecting the given columns (all by default)."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def index_by(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    records = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[column] for column in key): row
        for row in records
    }
    assert len(rows_by_key) == len(records)
    return rows_by_key


def ids(spark: SparkSession, column_name: str, *values: int) -> DataFrame:
    """Create a single-column DataFrame of IDs."""
    return create_literal_df(
        spark,
        (F.struct(F.lit(value).cast("long").alias(column_name)) for value in values),
    )


def contents(snapshot: Snapshot, without: Iterable[str] = ()) -> dict[str, Counter]:
    """Collect the rows of every published table, dropping the columns in ``without``."""
    return {
        name: rows(snapshot.table(name).drop(*without)) for name in snapshot.folders()
    }


def run_sql(extract_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query against an extract in DuckDB and return the column names and rows."""
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.execute(f"CREATE VIEW {name} AS FROM '{extract_dir}/{name}.parquet'")
        result = db.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = [tuple(row) for row in actual], list(expected)
    if not any(isinstance(value, float) for row in expected for value in row):
        assert not Counter(actual) - Counter(expected), "unexpected rows"
        assert not Counter(expected) - Counter(actual), "missing rows"
        return
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, since writes do most of a job's work."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


class Crash(Exception):
    """Simulates a job being killed externally."""


def crash(*_arguments, **_options):
    """Raise ``Crash``. Patch this over a function to inject a failure at that point in a job."""
    raise Crash
