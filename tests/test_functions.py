"""Tests for value parsing, timestamp handling and output formats."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metricwatch.functions.clock import (
    agent_time,
    epoch_micros,
    hour_start,
    is_within_hours,
)
from metricwatch.functions.formats import alert_json, format_sample_line
from metricwatch.functions.readings import parse_decimal, parse_integer
from metricwatch.plans.text import count_matching, length_filter
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import collect_rows, sample, settings, table, collect_sorted_values


def evaluate(spark, column_fn, inputs, data_type="STRING"):
    df = table(spark, f"input {data_type}", [(value,) for value in inputs])
    return dict(collect_rows(df, "input", column_fn(F.col("input"))).keys())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_ascii_int32_with_optional_sign_and_padding(
    spark, ansi
):
    valid = {
        "92": 92,
        " 90 ": 90,
        "\t+91\n": 91,
        "\x00-5\x1f": -5,
        "0" * 40 + "7": 7,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        "+",
        "3.2",
        "3.",
        "1e2",
        "2147483648",
        "9 9",
        "\N{NO-BREAK SPACE}9",
        "\N{FULLWIDTH DIGIT NINE}",
        "9\x7f",
        "0x9",
        "9\u0085",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, parse_integer, [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid)


def test_parse_decimal_requires_digits_on_both_sides_of_decimal_point(spark):
    valid = {"2.71": 2.71, " +3.14\n": 3.14, "007": 7.0, "-0.0": 0.0}
    invalid = [None, ".5", "5.", "1e2", "NaN", "Infinity", "1d", "1,5"]
    result = evaluate(spark, parse_decimal, [*valid, *invalid])
    assert result == valid | dict.fromkeys(invalid)
    assert str(result["-0.0"]) == "0.0"


def test_agent_time_requires_valid_twelve_digit_timestamp(spark):
    valid = {
        "202402292359": datetime(2024, 2, 29, 23, 59),
        "202503090230": DST_GAP_TIMESTAMP,
    }
    invalid = [
        None,
        "",
        "202502290000",
        "202505052400",
        "202505051260",
        "000001010000",
        "20250505120",
        "202505051200\n",
    ]
    assert evaluate(spark, agent_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    assert evaluate(spark, hour_start, [DST_GAP_TIMESTAMP], "TIMESTAMP_NTZ") == {
        DST_GAP_TIMESTAMP: datetime(2025, 3, 9, 2)
    }
    expected_micros = (DST_GAP_TIMESTAMP - datetime(1970, 1, 1)).total_seconds() * 10**6
    assert evaluate(spark, epoch_micros, [DST_GAP_TIMESTAMP], "TIMESTAMP_NTZ") == {
        DST_GAP_TIMESTAMP: expected_micros
    }


@pytest.mark.parametrize(
    ("first", "end", "hours"), [(22, 2, [0, 1, 22, 23]), (1, 3, [1, 2]), (5, 5, [])]
)
def test_hour_range_can_cross_midnight(spark, first, end, hours):
    times = [datetime(2025, 5, 5, hour, 59) for hour in range(24)]
    in_range = evaluate(
        spark, lambda ts: is_within_hours(ts, first, end), times, "TIMESTAMP_NTZ"
    )
    assert [ts.hour for ts in times if in_range[ts]] == hours


def test_alert_json_matches_exact_serialization(spark):
    schema = "oracle_sid STRING, hostname STRING, sample_value STRING, sample_tm STRING"
    (encoded,) = collect_sorted_values(
        table(spark, schema, [('a"\\/é', "\b\t\n\f\r\x00\x1f\x7f", "92", None)]),
        alert_json(),
    )
    assert encoded == (
        '{"ORACLE_SID":"a\\"\\\\/é","HOSTNAME":"\\b\\t\\n\\f\\r\\u0000\\u001F\x7f","SAMPLE_TYPE":"Os_Cpu",'
        '"SAMPLE_VALUE":"92","EXT_COL1":"------","EXT_COL2":"------","SAMPLE_TM":null}'
    )


def test_alert_json_round_trips_unicode_text(spark):
    text = "".join(map(chr, range(0x2100))) + "\U0001f600"
    schema = "oracle_sid STRING, hostname STRING, sample_value STRING, sample_tm STRING"
    (encoded,) = collect_sorted_values(
        table(spark, schema, [("", text, "1", "t")]), alert_json()
    )
    assert json.loads(encoded)["HOSTNAME"] == text
    assert "\U0001f600" in encoded


def test_sample_line_has_unquoted_fields_and_null_literals(spark):
    samples = table(
        spark, "metric_samples", [sample(1, None, host=' a,"b')]
    ).withColumn("threshold", F.lit(85))
    assert collect_sorted_values(samples, format_sample_line()) == [
        'CpuStatExt(db1, a,"b,cpu_usage,null,202505051200,85)'
    ]


def test_length_filter_and_suffix_match_use_code_points(spark):
    words = [
        "one",
        "two",
        "three",
        "four",
        "five",
        "\U0001f600\U0001f600",
        "e\N{COMBINING ACUTE ACCENT}" * 2,
        "fine ",
        "FINE",
        "5%",
    ]
    lines = table(spark, "line_text STRING", [(word,) for word in words])
    assert collect_sorted_values(length_filter(lines), "line_length") == [
        4,
        4,
        4,
        4,
        5,
        5,
    ]
    assert [
        count_matching(lines, suffix).first().matching for suffix in ("e", "%", "x")
    ] == [3, 1, 0]
