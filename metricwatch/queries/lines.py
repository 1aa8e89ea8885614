"""Queries on the text feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricwatch.example_services import (
    WORD_SCHEMA,
    digest_service,
    length_service,
    reverse_service,
    word_service,
)
from metricwatch.functions.formats import RESPONSE_PREFIX
from metricwatch.operators.running import with_row_number
from metricwatch.operators.service_calls import (
    TIMEOUT_RESPONSE,
    UNORDERED_POLICY,
    explode_responses,
    call_in_key_order,
    call_service,
    repartition_for_calls,
    record_array_type,
)
from metricwatch.plans import text
from metricwatch.sources.lines import read_lines, write_lines
from metricwatch.sources.scratch import create_scratch_directory
from metricwatch.sources.tables import load_table


def length_filter(
    spark: SparkSession, data_dir: str, longer_than: int = 3
) -> DataFrame:
    """Return the length of each line with more than ``longer_than`` characters."""
    lines = load_table(spark, data_dir, "text_lines")
    return text.length_filter(lines, longer_than=longer_than).select(
        "line_id", "line_length"
    )


LENGTH_FILTER_SQL = "SELECT line_id, length(line_text)::INT AS line_length FROM text_lines WHERE length(line_text) > 3"


def count_matching(spark: SparkSession, data_dir: str, suffix: str = "e") -> DataFrame:
    """Count the lines that end with ``suffix``."""
    return text.count_matching(load_table(spark, data_dir, "text_lines"), suffix)


COUNT_MATCHING_SQL = (
    "SELECT count(*) AS matching FROM text_lines WHERE ends_with(line_text, 'e')"
)


def line_sink(
    spark: SparkSession, data_dir: str, prefix: str = RESPONSE_PREFIX
) -> DataFrame:
    """Write the lines to text files with ``prefix`` prepended and return the file contents."""
    output_dir = f"{create_scratch_directory(spark).path}/lines"
    write_lines(
        load_table(spark, data_dir, "text_lines"), "line_text", output_dir, prefix
    )
    return read_lines(spark, output_dir).toDF("printed")


LINE_SINK_SQL = r"""
SELECT unnest(regexp_split_to_array('out put: ' || line_text || chr(10), '\r\n|\r|\n')[:-2]) AS printed
FROM text_lines"""


def enrich_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call a service to reverse each line, emitting responses in input order within each feed."""
    numbered = with_row_number(
        load_table(spark, data_dir, "text_lines"), ["feed"], ["line_id"]
    )
    responses = call_in_key_order(
        numbered, reverse_service, ["line_text"], keys=["feed"]
    )
    return responses.select("line_id", "feed", "answer", "emit_no")


ENRICH_ORDERED_SQL = """
SELECT line_id, feed, array_to_string(list_reverse(string_split(line_text, '')), '') AS answer,
       row_number() OVER (PARTITION BY feed ORDER BY line_id) AS emit_no
FROM text_lines"""


def enrich_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call a service to hash each line, emitting responses in completion order."""
    lines = repartition_for_calls(load_table(spark, data_dir, "text_lines"), "line_id")
    return call_service(lines, digest_service, ["line_text"]).select(
        "line_id", "answer"
    )


ENRICH_UNORDERED_SQL = "SELECT line_id, sha256(line_text) AS answer FROM text_lines"


def enrich_timeout(
    spark: SparkSession, data_dir: str, timeout: float = 2.0
) -> DataFrame:
    """Call a service for each line's length. Calls for long lines time out and get a fallback response."""
    lines = repartition_for_calls(load_table(spark, data_dir, "text_lines"), "line_id")
    policy = replace(UNORDERED_POLICY, timeout=timeout, fallback=TIMEOUT_RESPONSE)
    return call_service(lines, length_service, ["line_text"], policy).select(
        "line_id", "timed_out", "answer"
    )


ENRICH_TIMEOUT_SQL = """
SELECT line_id, length(line_text) > 1000 AS timed_out,
       CASE WHEN timed_out THEN 'timeout' ELSE length(line_text)::VARCHAR END AS answer
FROM text_lines"""


def enrich_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call a service to tokenize each line and return one typed record per word."""
    lines = repartition_for_calls(
        load_table(spark, data_dir, "text_lines").drop("feed"), "line_id"
    )
    responses = call_service(
        lines, word_service, ["line_text"], answer_type=record_array_type(WORD_SCHEMA)
    )
    return explode_responses(responses.select("line_id", "answer"))


ENRICH_TYPED_RECORDS_SQL = r"""
WITH lines AS (SELECT line_id, regexp_extract_all(line_text, '[^ \t]+') AS words FROM text_lines)
SELECT *, length(word)::INT AS word_length, try_cast(regexp_extract(word, '^took=([0-9]{1,18})$', 1) AS BIGINT) AS took
FROM (SELECT line_id, generate_subscripts(words, 1)::INT AS answer_no, unnest(words) AS word FROM lines)"""
