"""Tests for the corpus queries on the stored tables, using reference SQL and held-out documents."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricwatch.llm import queries
from tests.llm.corpus import sql_rows


def read_arrow_tables(data_dir, *names):
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in names}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["urls", "contamination"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = f"{data_root}/sf0.001"
    expected = sql_rows(
        statement, **read_arrow_tables(data_dir, "pages", "documents", "benchmark")
    )
    assert len({row[-1] for row in expected}) == 2
    assert sorted(query(spark, data_dir).collect()) == expected


def test_unigram_scores_match_sql_and_context_mixing_improves_held_out_scores(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    docs = read_arrow_tables(data_dir, "documents")["documents"]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in docs["doc_id"].to_pylist()
    ]
    expected = sql_rows(
        queries.UNIGRAM_SCORES_SQL, documents=docs.append_column("held_out", [held_out])
    )
    actual = sorted(queries.language_model_scores(spark, data_dir).collect())
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_detects_language_of_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.95
    )


def test_flags_toxic_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
