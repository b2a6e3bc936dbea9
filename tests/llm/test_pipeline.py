"""Test the pipeline on synthetic cases and the built-in queries on a sample corpus."""

import pytest
from pyspark.sql import functions as F
from tests.llm.corpus import random_sentence, table
from tests.support import get_physical_plan, recorded_plans, rows
from tierline.llm import queries
from tierline.llm.tables import SCHEMAS, read_table

ITEM = random_sentence("item", 30)
FOOTER = random_sentence("footer", 10)
LONG = random_sentence("long", 20_000)


def write_corpus(spark, output_dir, texts, benchmark_text=ITEM):
    docs = [
        (doc_id, text, "aa" if doc_id == 1 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    table(spark, SCHEMAS["documents"], docs).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture
def corpus(sample_extracts):
    return str(sample_extracts / "sf0.01")


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions_df = queries.document_languages(spark, corpus).join(
        read_table(spark, corpus, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.99
    )


def test_held_out_toxic_documents_are_flagged(spark, sample_extracts):
    corpus = str(sample_extracts / "sf0.1")
    predictions_df = (
        queries.toxicity_scores(spark, corpus)
        .filter("held_out")
        .join(read_table(spark, corpus, "labels"), "doc_id")
    )
    confusion = rows(predictions_df, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_quality_predictions_match_unseen_labels(spark, corpus):
    predictions_df = queries.quality_verdicts(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("NOT base_failed")
        .agg(F.avg(F.expr("int(int(kept) = quality)")))
        .first()[0]
        > 0.98
    )


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.quality_verdicts])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_extracts, query
):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(query(spark, str(sample_extracts / "sf0.001"))))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in "".join(plans)
    ]
