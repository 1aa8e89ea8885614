"""End-to-end pipeline tests on a corpus with one seeded case per stage. The insult is a made-up word."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from metricwatch.llm.queries import read_corpus_table
from metricwatch.sources.scratch import materialize
from tests.llm.corpus import collect_by_id, random_text, with_conflicting_columns
from tests.support import arrow_table, collect_rows

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 80) + " grobnitz" * 3 * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: f"{texts[50]}\n{random_text(100, 30)}",
        101: texts[51],
        102: texts[52].replace(" ", "\n", 40),
    }
    texts |= {
        103: f"{random_text(103, 50)} {random_text('item', 12)}",
        104: None,
        105: "",
        106: random_text(106, 50_000),
    }
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[60], (None, random_text("no id", 40), None, None, None)],
        labels=[(doc_id, int(doc_id < 20)) for doc_id in range(5, 100)],
        benchmark=[(1, random_text("item", 12)), (2, None)],
    )

    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir), "score", "n_lines", "keep", "n_hit", "size"
    )
    columns, dropped_by_stage = docs.columns, {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(
            stage(spark, docs, data_dir).toDF(
                *[column.replace(".", "_") for column in columns]
            )
        )
        dropped_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in collect_rows(docs, "doc_id")
            - collect_rows(filtered_df, "doc_id")
        )
        docs = filtered_df.toDF(*columns)
    expected = {
        "toxicity": list(range(20)),
        "line_dedup": [60, 101],
        "near_dedup": [102],
        "decontamination": [103],
    }
    assert dropped_by_stage == expected
    deduped_row = collect_by_id(docs)[100]
    assert deduped_row[:5] == (
        100,
        random_text(100, 30),
        "en",
        "source0",
        len(random_text(100, 30)),
    )
    assert set(deduped_row[5:]) == {"mine"}

    copy_counts = Counter(
        row.doc_id for row in mix_stage(spark, docs, data_dir).collect()
    )
    assert set(copy_counts) == set(collect_by_id(docs)) - {104, 105} and set(
        copy_counts.values()
    ) == {1, 2}


def test_handles_empty_input(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy_no"],
        0,
    )
