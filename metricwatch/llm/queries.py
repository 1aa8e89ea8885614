"""Predefined queries that run each corpus operator on the full tables in a data directory.

Where DuckDB SQL can express a query's result, or some of its columns, the equivalent SQL follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.context_mixing import score_texts, train_context_mixing
from metricwatch.llm.decontamination import find_contamination
from metricwatch.llm.language_id import identify_languages, train_language_profiles
from metricwatch.llm.line_dedup import dedup_lines
from metricwatch.llm.mixing import assign_copies, assign_cyclic_weights, word_count
from metricwatch.llm.near_dedup import find_near_duplicate_clusters
from metricwatch.llm.rows import document_key
from metricwatch.llm.substring_dedup import dedup_substrings
from metricwatch.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from metricwatch.llm.unigrams import compute_unigram_scores
from metricwatch.llm.url_filter import ALLOW, BLOCK, filter_urls
from metricwatch.sources.scratch import materialize

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"scale": 1.5, "max_copies": 2}

_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TOKENS_SQL = rf"regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x20\x09-\x0D]+')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold, one of ``num_folds``. Null ids are always held out."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string")) % num_folds) == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under context-mixing and unigram models, both trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out(10).alias("held_out"), "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    # Each model scans the texts separately so that a task runs one Python worker instead of two.
    keyed_docs = docs.withColumn("doc", document_key("doc_id", "text"))
    mixing_scores = score_texts(keyed_docs, train_context_mixing(train_docs)).select(
        "doc", "score", "bits_per_byte"
    )
    return (
        compute_unigram_scores(keyed_docs, train_docs)
        .join(mixing_scores.dropDuplicates(["doc"]), "doc")
        .drop("doc")
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_TOKENS_SQL}, ' end')) AS token FROM documents),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1) / (SELECT sum(n) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's language and language spans using profiles trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out(5).alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), train_language_profiles(docs.filter(~F.col("held_out")))
    ).drop("text")


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on 80% of the labels in ``data_dir``."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~is_held_out(5)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is toxic."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out(5).alias("held_out"), "text"
    )
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(0, 1, 1, 1).select(
        F.inline(rule_array).alias("verdict", "host", "path")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS MATERIALIZED (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicates of earlier long substrings removed."""
    return dedup_substrings(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixture = assign_copies(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
        **MIX_OPTIONS,
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixture.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "rate",
        "copies",
    )
