"""Small test tables covering the data quality issues that the jobs must handle. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from metricwatch.schemas import SAMPLE_FIELDS
from tests.support import arrow_table

HOSTS = [
    "h1",
    "h2",
    "h3",
    "H1",
    " h1",
    "",
    None,
    "null",
    'q"\\',
    "\N{HALFWIDTH WHITE CIRCLE}",
    "\U0001f600",
    "xxxx-mon",
]
INSTANCES = ["db1", "db1", "db2", "", None]
EDGE_CASE_VALUES = [
    *[
        None,
        "",
        "N/A",
        "3.2",
        "-0.0",
        "1e2",
        "9 9",
        "\N{NO-BREAK SPACE}95",
        "\N{FULLWIDTH DIGIT NINE}",
        "95\x7f",
        "1" + "0" * 400,
    ],
    *[
        " 90 ",
        "\t91\n",
        "\x0092\x1f",
        "+93",
        "094",
        "-5",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
]
EDGE_CASE_TIMES = [
    None,
    "",
    "202502300000",
    "202505052400",
    "2025-05-05",
    "197001010000",
    "203801190314",
    "202503090230",
]
THRESHOLDS = [None, -1, 0, 60, 85, 90, 999, 2147483647]

# Synthetic payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "agent restarted",
    "404 not found",
    "[1]",
    '"23"',
    "null",
    "{}",
    '{"oracle_sid":"db',
]

# Falls in the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(data_dir, seed=7):
    """Write all tables to ``data_dir`` as Parquet files, with rows in random order."""
    rng = random.Random(seed)
    first_week = datetime(2025, 5, 5)
    second_week = datetime(2025, 5, 12)
    samples = _random_samples(rng, first_week, 1500)
    tables = {
        "metric_samples": samples,
        "os_messages": [
            _random_message(rng, row, samples)
            for row in _random_samples(rng, second_week, 900)
        ],
        "host_threshold": [
            (
                rng.choice([*HOSTS[1:], "retired"]),
                rng.choice(THRESHOLDS),
                rng.randint(-1, 1),
            )
            for _ in range(24)
        ],
        "threshold_edits": [_random_edit(rng, seq, first_week) for seq in range(90)],
        "broker_records": _random_broker_records(rng, second_week),
        "text_lines": [
            (7 * index - 50, rng.choice(["f1", "f1", "F1", ""]), _random_line(rng))
            for index in range(200)
        ],
        "person": [
            (
                rng.choice(["quorvane", "Quorvane", "quorvane ", "", None]),
                rng.choice(["7", None]),
            )
            for _ in range(40)
        ],
        "guest_samples": samples[::2],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rng.sample(rows, len(rows))), data_dir / f"{name}.parquet"
        )


def _random_samples(rng, start, count):
    """Generate a week of samples with tied and out-of-order timestamps. One series has over a third of the rows."""
    rows, overloaded = [], {}
    for index in range(count):
        arrival_time = start + timedelta(
            minutes=30 * (index * 336 // count), microseconds=rng.choice([0, 0, 1])
        )
        if rng.random() < 0.03:
            arrival_time = rng.choice(
                [
                    arrival_time - timedelta(days=2),
                    DST_GAP_TIMESTAMP,
                    DST_GAP_TIMESTAMP + timedelta(minutes=90),
                ]
            )
        series_key = (
            ("db1", "h1")
            if rng.random() < 0.4
            else (rng.choice(INSTANCES), rng.choice(HOSTS))
        )
        overloaded[series_key] = overloaded.get(series_key, False) != (
            rng.random() < 0.2
        )
        value = str(
            rng.randint(85, 100) if overloaded[series_key] else rng.randint(20, 30)
        )
        event_time = (
            arrival_time
            - timedelta(minutes=rng.choice([0, 0, 10, 11, 120, 121, -10, -11]))
        ).strftime("%Y%m%d%H%M")
        fields = (
            *series_key,
            rng.choice(["cpu_usage"] * 8 + ["mem_usage", None]),
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.12 else value,
            rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.08 else event_time,
        )
        is_duplicate = rows and (rng.random() < 0.06 or index % 150 > 145)
        rows.append(
            (
                (index - 100) * 2**50 + rng.randrange(9),
                arrival_time,
                *(rows[-1][2:] if is_duplicate else fields),
            )
        )
    return rows


def _random_message(rng, row, archived_samples):
    seq, arrival_time, *fields = row
    payload = dict(
        zip(
            SAMPLE_FIELDS,
            rng.choice(archived_samples)[2:] if rng.random() < 0.05 else fields,
        )
    )
    if rng.random() < 0.2:
        payload[rng.choice(["metric_value", "threshold", "Hostname", "a/b"])] = (
            rng.choice([92, 85.5, True, [1], {"x": 1}, "true"])
        )
    if rng.random() < 0.02:
        del payload[rng.choice(SAMPLE_FIELDS)]
    text = json.dumps(
        payload,
        ensure_ascii=rng.random() < 0.2,
        indent=rng.choice([None, None, None, 1]),
    )
    if rng.random() < 0.08:
        text = rng.choice(
            [*MALFORMED_PAYLOADS, text[:-1] + ",}", text.replace('"', "'"), f"[{text}]"]
        )
    return seq, arrival_time, rng.choice([fields[1]] * 9 + [None]), text


def _random_edit(rng, seq, start):
    host = "h1" if rng.random() < 0.4 else rng.choice([*HOSTS, "new"])
    return (
        seq,
        start + timedelta(hours=6 * rng.randrange(56)),
        host,
        rng.choice(THRESHOLDS),
        rng.random() < 0.2,
    )


def _random_broker_records(rng, start):
    values = [
        None,
        b"",
        b"plain",
        "é\U0001f600".encode(),
        b"\xff\xfe",
        b"cut \xe2\x82",
        b"\xed\xa0\x80",
        b" padded\n",
    ]
    topics = ["dbmetric", "dbmetric", "DBMETRIC", "dbmetric_retry"]
    keys = [None, b"", b"h1", b"H1", b"\xff", None, b"h1"]
    timestamps = [
        start + timedelta(seconds=offset - offset * 7 % 30) for offset in range(80)
    ]
    records = [
        (
            rng.choice(topics),
            rng.randrange(3),
            5 * offset,
            timestamp,
            keys[offset % len(keys)],
            rng.choice(values),
        )
        for offset, timestamp in enumerate(timestamps)
    ]
    return records + records[::9]


def _random_line(rng):
    return rng.choice(
        [
            "",
            " ",
            "one",
            "three ",
            f"took=007\ttook=  took={'9' * 19} Took=1",
            "THREE",
            "cafe\N{COMBINING ACUTE ACCENT}",
            "café",
            "\U0001f600ab",
            '"a,b"',
            "e" * 1000,
            "e" * 1001,
        ]
    )
