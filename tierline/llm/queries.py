"""Queries that run the operators with production settings over the full tables of a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.decontamination import find_leaks
from tierline.llm.html_text import extract_main_text
from tierline.llm.language import LanguageModel, identify_languages
from tierline.llm.line_dedup import dedup_lines
from tierline.llm.near_dedup import find_near_duplicate_groups
from tierline.llm.packing import pack_documents
from tierline.llm.quality import score_quality
from tierline.llm.search import SearchIndex
from tierline.llm.sharding import assign_shards, shard_for_key
from tierline.llm.tables import read_table
from tierline.llm.toxicity import ToxicityModel, score_toxicity
from tierline.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
# Storage overhead per document in bytes, excluding the text.
RECORD_OVERHEAD = 16


def is_held_out() -> Column:
    """Flag the 25% of document IDs that are held out of training to evaluate model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def tokenizer_file() -> str:
    """Return the path of the production tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document for toxicity and flag those at or above the threshold."""
    docs = read_table(spark, corpus, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, corpus, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    n_suspect = F.size("suspect_windows").alias("n_suspect_windows")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted, "n_windows", n_suspect
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus's own labels."""
    docs = read_table(spark, corpus, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    return find_leaks(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    deduplicated = dedup_lines(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "document.*", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its token IDs replaced by a checksum."""
    chunks = pack_documents(read_table(spark, corpus, "documents"), tokenizer_file())
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, corpus, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying counts and votes."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_table(spark, corpus, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "posterior", "objections"
    )


def best_matching_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    queries = read_table(spark, corpus, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    index = SearchIndex.build(read_table(spark, corpus, "documents"))
    return index.search(queries).withColumnRenamed("query_id", "item_id")


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, plus its shard after one more is added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size")
    entries = read_table(spark, corpus, "documents").select(
        "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
    )
    assigned = assign_shards(materialize(entries), NUM_SHARDS, tie_break=["text_crc32"])
    new_shard = shard_for_key("row.doc_id", NUM_SHARDS + 1).alias("grown_shard")
    return assigned.select(
        "row.*", F.lit("key").alias("law"), "shard", "slot", new_shard
    )
