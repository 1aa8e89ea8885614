"""Record types shared between jobs and schemas of the stored tables."""

from typing import NamedTuple


class Sample(NamedTuple):
    """A raw measurement sent by an agent. All fields are strings, including the value and timestamp."""

    oracle_sid: str | None
    hostname: str | None
    metric_type: str | None
    metric_value: str | None
    metric_tm: str | None


SAMPLE_FIELDS = Sample._fields
SAMPLE_SCHEMA = ", ".join(f"{name} STRING" for name in SAMPLE_FIELDS)

# A series consists of the samples from one database instance on one host.
SERIES_KEY = ("oracle_sid", "hostname")
SERIES_SCHEMA = ", ".join(f"{name} STRING" for name in SERIES_KEY)

CPU_METRIC = "cpu_usage"

# Fallback sample substituted for messages that cannot be decoded.
SENTINEL = Sample("fallback", "xxxx-mon", CPU_METRIC, "10", "201701010000")

TABLE_SCHEMAS = {
    "os_messages": "seq BIGINT, proc_ts TIMESTAMP_NTZ, sender STRING, payload STRING",
    "metric_samples": f"seq BIGINT, proc_ts TIMESTAMP_NTZ, {SAMPLE_SCHEMA}",
    "guest_samples": f"seq BIGINT, proc_ts TIMESTAMP_NTZ, {SAMPLE_SCHEMA}",
    "host_threshold": "hostname STRING, threshold INT, version INT",
    "threshold_edits": (
        "edit_id BIGINT, edited_at TIMESTAMP_NTZ, hostname STRING, threshold INT, is_delete BOOLEAN"
    ),
    "broker_records": (
        "topic STRING, partition_no INT, log_offset BIGINT, record_ts TIMESTAMP_NTZ, "
        "record_key BINARY, record_value BINARY"
    ),
    "text_lines": "line_id BIGINT, feed STRING, line_text STRING",
    "person": "name STRING, age STRING",
}
