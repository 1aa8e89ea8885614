"""Test I/O for brokers, databases, text directories, versioned tables and scratch space."""

import os
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricwatch.queries.streams import kafka_text_source
from metricwatch.sources.broker import KafkaTopic, kafka_records, topic_messages
from metricwatch.sources.files import OwnedDirectory
from metricwatch.sources.lines import (
    append_lines,
    stream_feeds,
    stream_lines,
    write_lines,
)
from metricwatch.sources.replay import replay
from metricwatch.sources.scratch import create_scratch_directory, temporary_tables
from metricwatch.sources.tables import read_batches
from metricwatch.sources.versioned import VersionedTable
from metricwatch.streaming.batches import append_batches, foreach_batch
from tests.support import (
    NOON,
    wait_until_processed,
    read_sorted_lines,
    collect_rows,
    run_once,
    settings,
    table,
    collect_sorted_values,
)


def test_topic_decoding_matches_python_utf8_decoding(spark, odd_dir):
    def decode_utf8(value):
        return None if value is None else value.decode("utf-8", "replace")

    expected = Counter(
        (
            record["partition_no"],
            record["log_offset"],
            record["record_ts"],
            decode_utf8(record["record_value"]),
        )
        for record in pq.read_table(f"{odd_dir}/broker_records.parquet").to_pylist()
        if record["topic"] == "dbmetric"
    )
    assert collect_rows(kafka_text_source(spark, odd_dir)) == expected


def test_kafka_topic_defaults_to_latest_offsets_unless_overridden():
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "startingOffsets": "latest",
    }
    assert KafkaTopic("broker:9092", "t").options() == expected
    expected |= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "5"}
    assert KafkaTopic("broker:9092", "t", "earliest", 5).options() == expected


def test_converts_kafka_source_rows_to_messages(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ"
    kafka_df = table(spark, schema, [(None, b"hello", "t", 2, 7, NOON)]).withColumn(
        "timestamp", F.col("timestamp").cast("timestamp")
    )
    assert set(collect_rows(topic_messages(kafka_records(kafka_df), "t"))) == {
        (2, 7, NOON, "hello")
    }


def test_streams_lines_unchanged_exactly_once_across_new_files_and_restarts(
    spark, tmp_path
):
    def add_file(name, content):
        (tmp_path / name).write_bytes(content.encode())
        (tmp_path / name).rename(tmp_path / "inbox" / name)

    (tmp_path / "inbox").mkdir()
    writer = append_lines(
        stream_lines(spark, f"{tmp_path}/inbox"),
        "line_text",
        f"{tmp_path}/out",
        f"{tmp_path}/state",
        "> ",
    )
    add_file("1", 'a\r\n\n "é" \ra\n')
    query = writer.start()
    wait_until_processed(query)
    add_file("2", "added while running\n")
    wait_until_processed(query)
    query.stop()
    assert "> added while running" in read_sorted_lines(tmp_path / "out")
    add_file("3", "no line end")
    os.utime(tmp_path / "inbox/3", (0, time.time() - 30 * 24 * 3600))
    run_once(writer)
    assert read_sorted_lines(tmp_path / "out") == sorted(
        ["> a", "> ", '>  "é" ', "> a", "> added while running", "> no line end"]
    )


def test_preserves_leading_bom_on_any_line(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        "odd name+%": [f"{bom}a"] * 300,
        "plain": ["b", f"{bom}b"],
        "twice": [bom * 2],
        "bare": [bom],
    }
    (tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        run_once(
            append_batches(
                stream_feeds(spark, f"{tmp_path}/inbox"),
                f"{tmp_path}/out",
                f"{tmp_path}/state",
            )
        )
    assert collect_sorted_values(
        read_batches(spark, f"{tmp_path}/out"), "line_text"
    ) == sorted(sum(files.values(), []))


def test_replay_emits_ascending_ranges_as_separate_micro_batches(spark, tmp_path):
    batches = []

    def build_writer(stream_df):
        return foreach_batch(
            stream_df,
            [],
            f"{tmp_path}/state",
            lambda batch_df, _: batches.append(collect_sorted_values(batch_df, "id")),
        )

    replay(spark.range(100).repartition(3), "id", build_writer, deliveries=4)
    assert len(batches) == 4
    assert sum(batches, []) == list(range(100))


def test_failed_version_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    assert versioned_table.read().count() == 0
    versioned_table.write(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        versioned_table.write(
            spark.range(8).withColumn(
                "id",
                F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost")),
            )
        )
    assert collect_sorted_values(versioned_table.read(), "id") == [0, 1]
    versioned_table.write(spark.range(3))
    assert (
        versioned_table.versions(),
        collect_sorted_values(versioned_table.read(), "id"),
    ) == ([0, 1], [0, 1, 2])


def test_writer_deletes_only_its_own_obsolete_versions(spark, tmp_path):
    schema = "value INT, day STRING"
    VersionedTable(spark, str(tmp_path), schema, "day").write(
        table(spark, schema, [(0, "mon")])
    )
    versioned_table = VersionedTable(spark, str(tmp_path), schema, "day")
    for value, day in enumerate(["mon", "tue", "tue", "tue", "tue"], start=1):
        versioned_table.write(table(spark, schema, [(value, day)]))
    assert versioned_table.versions() == [0, 1, 4, 5]
    assert set(collect_rows(versioned_table.read())) == {(1, "mon"), (5, "tue")}
    assert set(collect_rows(versioned_table.read(before=5, partitions={"tue"}))) == {
        (4, "tue")
    }


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["notes", "batch=0", "version=0"])
def test_write_lines_does_not_overwrite_directory_with_unrelated_contents(
    spark, tmp_path, name
):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match=name):
        write_lines(spark.range(1), "id", str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == [name]


def test_temporary_tables_use_checkpoint_directory_and_are_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with temporary_tables(spark) as materialize:
        file = Path(
            materialize(spark.range(1, numPartitions=1))
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert file.exists() and file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not file.exists()


def test_scratch_directory_requires_checkpoint_directory_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_directory(mock_spark)
