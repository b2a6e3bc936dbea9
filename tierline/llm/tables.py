"""Corpus table schemas, and helpers for joining operator results back to those tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.sources.scratch import materialize
from tierline.sources.tables import extract_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Config key and default for the broadcast threshold, measured in fixed-width values per table.
BROADCAST_SETTING = "spark.tierline.broadcastValues"
BROADCAST_VALUES = 2_000_000


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(corpus, name))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null IDs and sorts by ID, nulls last."""
    return named_struct(
        no_id=F.isnull("doc_id"), doc_id="doc_id", digest=F.xxhash64("text")
    )


def materialize_lookup_table(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a numeric lookup table and add a broadcast hint if its size is within the threshold."""
    materialized = materialize(df)
    row_width = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    threshold = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_VALUES)))
    return (
        F.broadcast(materialized)
        if (materialized.agg(F.sum(row_width)).first()[0] or 0) <= threshold
        else materialized
    )
