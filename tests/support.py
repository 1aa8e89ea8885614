"""Test helpers for building small inputs and comparing results."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.schemas import SAMPLE_FIELDS, TABLE_SCHEMAS
from metricwatch.sources.tables import stream_table

NOON = datetime(2025, 5, 5, 12)


def minutes(offset):
    """Return the timestamp ``offset`` minutes after ``NOON``."""
    return NOON + timedelta(minutes=offset)


def sample(
    seq,
    value,
    host="h1",
    at=NOON,
    sid="db1",
    metric="cpu_usage",
    measured="202505051200",
):
    """Build a row for the sample table."""
    return (seq, at, sid, host, metric, None if value is None else str(value), measured)


def payload(value, host="h1", sid="db1", metric="cpu_usage", measured="202505051200"):
    """Build a well-formed JSON payload."""
    return json.dumps(
        dict(zip(SAMPLE_FIELDS, (sid, host, metric, str(value), measured)))
    )


def message(seq, value, host="h1", at=NOON, **fields):
    """Build a row for the message table."""
    return (seq, at, host, payload(value, host, **fields))


def arrow_table(schema, rows):
    """Create an Arrow table from rows. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows=()):
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    return spark.createDataFrame(
        arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    selected_df = df.select(*columns) if columns else df
    return Counter(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def collect_sorted_values(df, column):
    """Collect a column's values in ascending order."""
    return sorted(df.select(column).toArrow().column(0).to_pylist())


def read_sorted_lines(directory):
    """Return the sorted lines of all text part files under a directory."""
    return sorted(
        line
        for file in Path(directory).rglob("part-*.txt")
        for line in file.read_text("utf-8").split("\n")[:-1]
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as a list of dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame matches the result of a DuckDB statement, within floating-point tolerance."""

    def non_float_key(row):
        return repr(
            [row[name] for name in df.columns if not isinstance(row[name], float)]
        )

    actual = sorted(df.toArrow().to_pylist(), key=non_float_key)
    expected = sorted(run_sql(data_dir, statement), key=non_float_key)
    assert expected, "an empty result proves nothing"
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                ), (name, actual_row, expected_row)


class StreamInputDirectory:
    """Input directory for a streaming file source that tests write rows to."""

    def __init__(self, spark, folder, schema):
        self.folder = Path(folder)
        self.layout = schema
        self.deliveries = 0
        self.folder.mkdir()
        self.stream = stream_table(
            spark, str(folder), TABLE_SCHEMAS.get(schema, schema)
        )

    def deliver(self, *rows):
        """Atomically add one Parquet file containing the given rows."""
        self.deliveries += 1
        staging_path = self.folder / f"_{self.deliveries}"
        pq.write_table(arrow_table(self.layout, rows), staging_path)
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")


def run_once(writer):
    """Start a streaming query, process all available data and wait for it to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()


def wait_until_processed(query):
    """Block until a running query has processed all files. An in-flight file listing can end the first wait early."""
    query.processAllAvailable()
    query.processAllAvailable()
