"""CLI subcommands for streaming jobs."""

import pkgutil
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from metricwatch.cli.options import (
    add_command,
    add_person_options,
    add_threshold_options,
    build_person_loader,
    build_alert_rule,
    build_threshold_loader,
)
from metricwatch.functions.formats import RESPONSE_PREFIX
from metricwatch.operators.service_calls import UNORDERED_POLICY
from metricwatch.plans.decode import replace_malformed
from metricwatch.schemas import TABLE_SCHEMAS
from metricwatch.sources.broker import KEYED_ORDER, KafkaTopic, topic_messages
from metricwatch.sources.lines import FEED_ORDER, stream_feeds
from metricwatch.sources.tables import read_table, stream_table
from metricwatch.streaming import alerts, enrichment, monitoring, notifications
from metricwatch.streaming.batches import Stream
from metricwatch.streaming.topic_monitor import topic_monitor_stream
from metricwatch.streaming.topics import TopicFeed

_TEXT_SOURCE_HELP = (
    "the source holds text files with one record per line, in one subfolder per feed"
)


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = _add_stream_command(
        subparsers, "alert-stream", _alert_stream, topic="osmonitor"
    )
    add_threshold_options(parser)
    parser.add_argument("--text", action="store_true", help=_TEXT_SOURCE_HELP)
    parser.add_argument(
        "--keyed",
        action="store_true",
        help="every host keeps to one partition, so offsets order it",
    )
    parser.add_argument(
        "--clock", metavar="COLUMN", help="the arrival time; default: the wall clock"
    )
    parser.add_argument(
        "--edits",
        metavar="PATH",
        help="a log of threshold edits to apply as of each arrival",
    )
    parser.add_argument(
        "--warm-start",
        metavar="PATH",
        help="a sample table to fill the first frames from",
    )
    parser.add_argument(
        "--records",
        metavar="PATH",
        help="a table that keeps the alerts as typed rows too",
    )

    parser = _add_stream_command(
        subparsers, "enrich-stream", _enrich_stream, topic="osmonitor"
    )
    add_threshold_options(parser)
    parser.add_argument("--text", action="store_true", help=_TEXT_SOURCE_HELP)

    add_person_options(
        _add_stream_command(
            subparsers, "directory-stream", _directory_stream, topic="dbmetric"
        )
    )

    parser = _add_stream_command(subparsers, "line-stream", _line_stream)
    parser.add_argument("--text", action="store_true", help=_TEXT_SOURCE_HELP)
    parser.add_argument(
        "--service", required=True, type=pkgutil.resolve_name, metavar="MODULE:NAME"
    )
    parser.add_argument("--prefix", default=RESPONSE_PREFIX)
    parser.add_argument(
        "--timeout", type=float, default=UNORDERED_POLICY.timeout, metavar="SECONDS"
    )

    add_threshold_options(
        _add_stream_command(
            subparsers, "transition-stream", _transition_stream, topic="osmonitor"
        )
    )
    add_threshold_options(
        _add_stream_command(
            subparsers, "status-stream", _status_stream, topic="osmonitor"
        )
    )

    parser = _add_stream_command(
        subparsers, "cooldown-stream", _cooldown_stream, topic="osmonitor"
    )
    add_threshold_options(parser)
    parser.add_argument(
        "--minutes",
        type=float,
        default=120,
        help="the least time between two alerts of a series",
    )

    parser = _add_stream_command(
        subparsers, "silence-stream", _silence_stream, topic="osmonitor"
    )
    parser.add_argument(
        "--minutes",
        type=float,
        default=180,
        help="how long a series may go without a sample",
    )

    _add_stream_command(subparsers, "dedup-stream", _dedup_stream, topic="osmonitor")

    parser = _add_stream_command(
        subparsers, "rollup-stream", _rollup_stream, topic="osmonitor"
    )
    parser.add_argument(
        "--set-aside",
        required=True,
        metavar="PATH",
        help="the table for samples that do not count",
    )

    parser = _add_stream_command(
        subparsers, "topic-monitor", _topic_monitor, topic="dbmetric"
    )
    add_threshold_options(parser)
    parser.add_argument(
        "--wait",
        type=float,
        default=120,
        metavar="MINUTES",
        help="between two notices of a series",
    )
    parser.add_argument(
        "--silence",
        type=float,
        default=180,
        metavar="MINUTES",
        help="that a series may be quiet",
    )


def _alert_stream(spark: SparkSession, args: Namespace) -> None:
    """Emit JSON alerts from a stream of metric messages."""
    if args.warm_start and "seq" not in spark.read.parquet(args.warm_start).columns:
        raise ValueError(
            f"{args.warm_start} does not keep the arrival order, so it cannot fill frames"
        )
    messages, order_cols = (
        (_build_topic_feed(spark, args), ("seq",))
        if args.brokers and not args.keyed
        else _read_message_stream(spark, args)
    )
    writer = alerts.alert_stream(
        messages,
        build_threshold_loader(spark, args),
        args.output,
        args.state,
        records=args.records,
        clock=args.clock,
        order=order_cols,
        edits=(
            partial(read_table, spark, args.edits, "threshold_edits")
            if args.edits
            else None
        ),
        archive=(
            read_table(spark, args.warm_start, "metric_samples")
            if args.warm_start
            else None
        ),
        rule=build_alert_rule(args),
    )
    _run_stream(writer, args)


def _enrich_stream(spark: SparkSession, args: Namespace) -> None:
    """Output each metric message as a sample enriched with its host's threshold."""
    messages, order_cols = _read_message_stream(spark, args)
    threshold_loader = build_threshold_loader(spark, args)
    rule = build_alert_rule(args)
    _run_stream(
        enrichment.enriched_sample_stream(
            messages,
            threshold_loader,
            args.output,
            args.state,
            order=order_cols,
            rule=rule,
        ),
        args,
    )


def _directory_stream(spark: SparkSession, args: Namespace) -> None:
    """Look up a name in the person table for each topic message, falling back to a default."""
    messages = _read_topic(spark, args)
    _run_stream(
        enrichment.directory_lookup_stream(
            messages,
            build_person_loader(spark, args),
            args.name,
            args.output,
            args.state,
        ),
        args,
    )


def _line_stream(spark: SparkSession, args: Namespace) -> None:
    """Send each line of the text feeds to a service and output the responses."""
    lines = (
        stream_feeds(spark, args.source, args.max_files)
        if args.text
        else _read_file_stream(spark, args, "text_lines")
    )
    writer = enrichment.line_answer_stream(
        lines,
        args.service,
        args.output,
        args.state,
        order=FEED_ORDER if args.text else ["line_id"],
        prefix=args.prefix,
        policy=replace(UNORDERED_POLICY, timeout=args.timeout),
    )
    _run_stream(writer, args)


def _transition_stream(spark: SparkSession, args: Namespace) -> None:
    """Report when a series in a sample stream starts or stops alerting."""
    samples = _read_sample_stream(spark, args)
    threshold_loader = build_threshold_loader(spark, args)
    _run_stream(
        notifications.transition_stream(
            samples, threshold_loader, args.output, args.state, build_alert_rule(args)
        ),
        args,
    )


def _status_stream(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the current status of each series in a sample stream."""
    samples = _read_sample_stream(spark, args)
    threshold_loader = build_threshold_loader(spark, args)
    _run_stream(
        notifications.status_stream(
            samples, threshold_loader, args.output, args.state, build_alert_rule(args)
        ),
        args,
    )


def _cooldown_stream(spark: SparkSession, args: Namespace) -> None:
    """Emit alerts from a sample stream, throttled by a per-series cooldown."""
    samples = _read_sample_stream(spark, args)
    threshold_loader = build_threshold_loader(spark, args)
    cooldown = timedelta(minutes=args.minutes)
    _run_stream(
        notifications.cooldown_stream(
            samples,
            threshold_loader,
            args.output,
            args.state,
            build_alert_rule(args),
            cooldown,
        ),
        args,
    )


def _silence_stream(spark: SparkSession, args: Namespace) -> None:
    """Report series that stop producing samples."""
    samples = _read_sample_stream(spark, args)
    _run_stream(
        monitoring.silence_stream(
            samples, args.output, args.state, timedelta(minutes=args.minutes)
        ),
        args,
    )


def _dedup_stream(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated samples from a message stream."""
    messages, order_cols = _read_message_stream(spark, args)
    arrival_options = (
        {"order": ("record_ts", *order_cols), "clock": "record_ts"}
        if args.brokers
        else {}
    )
    _run_stream(
        monitoring.dedup_stream(messages, args.output, args.state, **arrival_options),
        args,
    )


def _rollup_stream(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a sample stream into hourly CPU statistics per host."""
    samples = _read_sample_stream(spark, args)
    _run_stream(
        monitoring.cpu_rollup_stream(samples, args.output, args.set_aside, args.state),
        args,
    )


def _topic_monitor(spark: SparkSession, args: Namespace) -> None:
    """Write alerts, state transitions, throttled notifications and closed reporting gaps for a metric topic."""
    durations = {
        "wait": timedelta(minutes=args.wait),
        "silence": timedelta(minutes=args.silence),
    }
    feed = _build_topic_feed(spark, args)
    threshold_loader = build_threshold_loader(spark, args)
    _run_stream(
        topic_monitor_stream(
            feed,
            threshold_loader,
            args.output,
            args.state,
            build_alert_rule(args),
            **durations,
        ),
        args,
    )


def _add_stream_command(
    subparsers, name: str, run, topic: str | None = None
) -> ArgumentParser:
    """Add a subcommand that streams from a file source, or optionally from Kafka if a default ``topic`` is given."""
    parser = add_command(
        subparsers,
        name,
        run,
        output="where the results go",
        state="where the job keeps its state",
    )
    parser.set_defaults(text=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="PATH", help="a folder into which Parquet files arrive"
    )
    if topic:
        source_group.add_argument(
            "--brokers", metavar="HOST:PORT,...", help="the Kafka brokers to read from"
        )
        parser.add_argument("--topic", default=topic, help="default: %(default)s")
        parser.add_argument(
            "--start",
            default="latest",
            help="where a new job begins: latest, earliest or offsets",
        )
        parser.add_argument(
            "--max-records",
            type=int,
            metavar="N",
            help="the most records of a topic in one batch",
        )
        parser.add_argument(
            "--consumer-config",
            type=Path,
            metavar="FILE",
            help="consumer settings, as NAME=VALUE",
        )
        parser.add_argument(
            "--partitions",
            type=int,
            default=0,
            metavar="N",
            help="wait for all N to catch up",
        )
    parser.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="the most files in one batch, oldest first",
    )
    parser.add_argument(
        "--every",
        default="1 minute",
        metavar="INTERVAL",
        help="how often a batch starts",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived and stop"
    )
    return parser


def _read_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the topic's messages from Kafka or from a directory of stored broker records."""
    if not args.brokers:
        return topic_messages(
            _read_file_stream(spark, args, "broker_records"), args.topic
        )
    # Read the consumer config from a file to keep credentials out of process listings.
    config_lines = (
        map(str.strip, args.consumer_config.read_text("utf-8").splitlines())
        if args.consumer_config
        else []
    )
    consumer_config = dict(
        map(str.strip, line.split("=", 1))
        for line in config_lines
        if line and not line.startswith("#")
    )
    return KafkaTopic(
        args.brokers, args.topic, args.start, args.max_records, consumer_config
    ).stream(spark)


def _build_topic_feed(spark: SparkSession, args: Namespace) -> TopicFeed:
    return TopicFeed(
        _read_topic(spark, args), wait_for=dict.fromkeys(range(args.partitions))
    )


def _read_sample_stream(spark: SparkSession, args: Namespace) -> Stream:
    return (
        _build_topic_feed(spark, args).transform(replace_malformed)
        if args.brokers
        else _read_file_stream(spark, args, "metric_samples")
    )


def _read_file_stream(
    spark: SparkSession, args: Namespace, schema_name: str
) -> DataFrame:
    return stream_table(spark, args.source, TABLE_SCHEMAS[schema_name], args.max_files)


def _read_message_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the metric message stream and its ordering columns."""
    if args.brokers:
        return (
            _read_topic(spark, args).withColumnRenamed("message", "payload"),
            KEYED_ORDER,
        )
    if args.text:
        return (
            stream_feeds(spark, args.source, args.max_files).withColumnRenamed(
                "line_text", "payload"
            ),
            FEED_ORDER,
        )
    return _read_file_stream(spark, args, "os_messages"), ("seq",)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    configured_writer = (
        writer.trigger(availableNow=True)
        if args.once
        else writer.trigger(processingTime=args.every)
    )
    configured_writer.start().awaitTermination()
