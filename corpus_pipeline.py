"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages preserve every input column, regardless of name, and return an empty DataFrame for
empty input. Null and empty texts are not treated as duplicates or contaminated, and are excluded from the mix.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.decontamination import drop_contaminated
from metricwatch.llm.line_dedup import dedup_lines
from metricwatch.llm.mixing import assign_cyclic_weights, mix_documents, word_count
from metricwatch.llm.near_dedup import drop_near_duplicates
from metricwatch.llm.queries import (
    MIX_OPTIONS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    fit_toxicity_model,
)
from metricwatch.llm.rows import stored_steps
from metricwatch.llm.toxicity import drop_toxic
from metricwatch.session import build_session
from metricwatch.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ones. Without labels, nothing is dropped."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars`` for shortened documents.

    Documents with no remaining lines and rows with a duplicate id and text are also dropped.
    """
    deduplicated_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    removed_count = F.size("removed_lines")
    n_chars = F.when(removed_count > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    filtered_df = deduplicated_df.filter(
        (removed_count == 0) | (removed_count < F.col("n_lines"))
    )
    updated_df = filtered_df.withColumn(
        "row", F.col("row").withField("n_chars", n_chars)
    )
    return updated_df.select("text", "row.*").to(docs.schema.toNullable())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the per-source targets, numbering copies with ``copy_no``."""
    return mix_documents(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count("text"),
        **MIX_OPTIONS
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with stored_steps(spark) as materialize_step:
        for _, stage in intermediate_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the new table for the mix"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
