"""Helpers for building small test DataFrames. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.llm.tables import BROADCAST_SETTING

NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "document",
    "words",
    "lines",
    "line",
    "digest",
    "score",
    "fingerprint",
    "count",
    "value",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns that an operator must neither read nor drop. Each holds its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs and add the conflicting columns."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def words(seed: object, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate `count` random words from a seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_sentence(
    seed: object, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a sentence of `count` random words from a seed."""
    return " ".join(words(seed, count, alphabet)).capitalize() + "."


def replace_words(text: str, *positions: int, word: str = "zzz") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if position in positions else token
        for position, token in enumerate(text.split(" "))
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
