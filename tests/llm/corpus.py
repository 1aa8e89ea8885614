"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb

from tests.support import table

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def random_words(seed, count, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(seed, count, **kwargs):
    """Generate a line of space-separated random words."""
    return " ".join(random_words(seed, count, **kwargs))


def replace_words(text, *indices):
    """Replace the words at the given indices with placeholders."""
    return " ".join(
        f"edit{index}" if index in indices else word
        for index, word in enumerate(text.split(" "))
    )


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add columns set to ``mine`` whose names collide with the operators' output and internal columns."""
    internal_cols = ("_work", "_key", "_found", "doc", "row", "node", "count", "key")
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in (*internal_cols, *names, "dotted.name")],
    )


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def sql_rows(statement, **tables):
    """Run a DuckDB statement over Arrow tables and return the rows as sorted tuples."""
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return sorted(connection.execute(statement).fetchall())
