"""Tests for message decoding and validation. The malformed payloads are synthetic test data."""

from metricwatch import SENTINEL, Sample
from metricwatch.plans.decode import (
    decode_samples,
    replace_malformed,
    well_formed_samples,
)
from metricwatch.plans.feed_quality import quarantine_messages, validate_messages
from metricwatch.schemas import SAMPLE_FIELDS
from metricwatch.sources.tables import load_table
from tests.support import (
    NOON,
    message,
    payload,
    get_physical_plan,
    collect_rows,
    table,
    collect_sorted_values,
)


def with_value(json_text):
    return payload("VALUE").replace('"VALUE"', json_text)


def decode(spark, payloads, column):
    decoded = decode_samples(
        table(spark, "payload STRING", [(text,) for text in payloads])
    )
    return dict(collect_rows(decoded, "payload", column).keys())


def test_decoding_preserves_exact_value_text(spark):
    numbers = [
        "92",
        "-7",
        "85.5",
        "85.0",
        "0.0000001",
        "12345678.5",
        "0.12345678901234567890123",
        "9" * 45,
    ]
    strings = {
        '" 92 "': " 92 ",
        '"a\\u00e9\\n"': "aé\n",
        '"true"': "true",
        '"[1]"': "[1]",
        '"1.50"': "1.50",
    }
    expected = {
        with_value(text): value
        for text, value in [*zip(numbers, numbers), *strings.items(), ("null", None)]
    }
    assert decode(spark, expected, "metric_value") == expected
    assert set(decode(spark, expected, "defect").values()) == {None}


def test_decoding_ignores_formatting_and_extra_fields(spark):
    payloads = [
        f"\n {payload(92)}\r\n",
        with_value(
            '92, "threshold": 50, "agent": {"hostname": "relay"}, "_corrupt": 1'
        ),
        with_value(f'92, "notes": "{"x" * 100_000}"'),
        payload(92).replace("hostname", "h\\u006fstname"),
    ]
    assert set(decode(spark, payloads, "hostname").values()) == {"h1"}


def test_malformed_payloads_report_first_defect_and_have_null_fields(spark):
    nonstandard_values = [
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        "'92'",
        '"a\tb"',
        '"\\x"',
        '1, "tags": [1,]',
        "1 /* c */",
    ]
    payloads_by_defect = {
        "empty": [None, "", " \t\r\n"],
        "not_json": [
            *["agent restarted", "404 not found", "true story", "[1] x", "1, 2", "\f"],
            *[
                payload(1)[:-1],
                payload(1)[:-1] + ",}",
                *map(with_value, nonstandard_values),
            ],
        ],
        "not_object": ["23", '"23"', "null", " true ", f"[{payload(1)}]"],
        "missing_field": [
            "{}",
            payload(1).replace("hostname", "Hostname"),
            '{"hostname": []}',
            f'{{"a": {payload(1)}}}',
        ],
        "bad_field_type": [
            with_value(text)
            for text in ("true", "false", "[]", '["92"]', "{}", '{"v": 92}')
        ],
    }
    expected = {
        text: defect
        for defect, payloads in payloads_by_defect.items()
        for text in payloads
    }
    assert decode(spark, expected, "defect") == expected
    assert set(decode(spark, expected, "oracle_sid").values()) == {None}


def test_sentinel_replaces_malformed_sample_but_not_unparseable_value(spark):
    messages = table(
        spark, "os_messages", [(1, NOON, "h1", with_value("true")), message(2, "N/A")]
    )
    unparseable = ("db1", "h1", "cpu_usage", "N/A", "202505051200")
    assert set(collect_rows(replace_malformed(messages), *SAMPLE_FIELDS)) == {
        SENTINEL,
        unparseable,
    }
    custom_sentinel = Sample("lost", None, "none", "0", "")
    assert set(
        collect_rows(replace_malformed(messages, custom_sentinel), *SAMPLE_FIELDS)
    ) == {custom_sentinel, unparseable}


def test_filtering_on_decoded_fields_parses_json_once(spark, odd_dir):
    samples = well_formed_samples(load_table(spark, odd_dir, "os_messages"))
    plan = get_physical_plan(samples.filter("hostname = 'h1' AND seq > 5"))
    assert plan.count("from_json") == 1
    assert "GreaterThan(seq,5)" in plan


def test_validation_rejects_trailing_text_after_json_object(spark):
    suffixes = [
        " x",
        "}",
        "]",
        ',"a":1',
        payload(2),
        f",{payload(2)}",
        f",{payload(2)}]",
    ]
    reasons = {"": None, " \n": None} | dict.fromkeys(suffixes, "not_json")
    messages = table(
        spark,
        "payload STRING, rest STRING",
        [(payload(1) + suffix, suffix) for suffix in reasons],
    )
    assert set(collect_rows(validate_messages(messages), "rest", "reason")) == set(
        reasons.items()
    )


def test_quarantine_splits_all_messages_into_accepted_and_rejected(
    spark, odd_dir, tmp_path
):
    messages = load_table(spark, odd_dir, "os_messages")
    accepted, rejected = quarantine_messages(
        messages, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert sorted(
        collect_sorted_values(accepted, "seq") + collect_sorted_values(rejected, "seq")
    ) == collect_sorted_values(messages, "seq")
    assert {("reading", "int"), ("sample_ts", "timestamp_ntz")} <= set(
        spark.read.parquet(f"{tmp_path}/accepted").dtypes
    )
    assert (
        accepted.count()
        == accepted.dropna(subset=["hostname", "reading", "sample_ts"]).count()
        > 0
    )
