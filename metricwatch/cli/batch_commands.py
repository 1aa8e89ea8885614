"""CLI subcommands for batch jobs and predefined queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from metricwatch.cli.options import (
    add_command,
    add_person_options,
    add_threshold_options,
    build_person_loader,
    build_alert_rule,
    build_threshold_loader,
)
from metricwatch.plans import alert_jobs
from metricwatch.plans.alert_reports import daily_alert_report
from metricwatch.plans.archive import SampleArchive
from metricwatch.plans.early_warning import (
    score_early_warning,
    train_early_warning,
    warning_candidates,
)
from metricwatch.plans.feed_quality import quarantine_messages
from metricwatch.plans.retention import SampleHistory
from metricwatch.plans.thresholds import ThresholdTable
from metricwatch.queries import (
    alerts,
    fleet,
    lines,
    messages,
    samples,
    streams,
    thresholds,
    topics,
)
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.sources.database import find_persons
from metricwatch.sources.scratch import materialize
from metricwatch.sources.tables import read_table, write_table

_MESSAGES_HELP = "the table of stored messages"
_SAMPLES_HELP = "the table of stored samples"


def register(subparsers) -> None:
    """Register the batch subcommands."""
    parser = add_command(
        subparsers,
        "alert-replay",
        _alert_replay,
        messages=_MESSAGES_HELP,
        output="the folder for the lines",
    )
    add_threshold_options(parser)

    output_options = {
        "output": "the growing alert table",
        "state": "where the runs keep the frames",
    }
    add_threshold_options(
        add_command(
            subparsers,
            "alert-increment",
            _alert_increment,
            samples=_SAMPLES_HELP,
            **output_options,
        )
    )

    parser = add_command(
        subparsers,
        "alert-backfill",
        _alert_backfill,
        samples=_SAMPLES_HELP,
        output="the alert table by day",
    )
    add_threshold_options(parser)
    parser.add_argument(
        "--first", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--last", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    parser = add_command(
        subparsers,
        "daily-report",
        _daily_report,
        samples=_SAMPLES_HELP,
        output="the report table by day",
    )
    add_threshold_options(parser)

    path_options = {"samples": _SAMPLES_HELP, "model": "the folder of the saved model"}
    add_threshold_options(
        add_command(subparsers, "warning-train", _warning_train, **path_options)
    )
    add_threshold_options(
        add_command(
            subparsers,
            "warning-score",
            _warning_score,
            **path_options,
            output="the table to write",
        )
    )

    add_threshold_options(
        add_command(
            subparsers,
            "enrich",
            _enrich,
            messages=_MESSAGES_HELP,
            output="the table to write",
        )
    )

    output_options = {
        "accepted": "the table for good samples",
        "rejected": "the table for bad messages",
    }
    add_command(
        subparsers, "quarantine", _quarantine, messages=_MESSAGES_HELP, **output_options
    )

    parser = add_command(
        subparsers,
        "archive-merge",
        _archive_merge,
        messages=_MESSAGES_HELP,
        archive="the sample archive",
    )
    parser.add_argument(
        "--create-from", metavar="PATH", help="the samples to start a new archive with"
    )

    parser = add_command(
        subparsers,
        "archive-expire",
        _archive_expire,
        archive="the archive of samples and summaries",
    )
    parser.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the cutoff",
    )
    parser.add_argument(
        "--create-from", metavar="PATH", help="the samples to start a new archive with"
    )
    parser.add_argument(
        "--window-size",
        type=int,
        default=DEFAULT_RULE.window_size,
        help="of the frames to keep whole",
    )

    parser = add_command(
        subparsers,
        "threshold-merge",
        _threshold_merge,
        edits="the edit log",
        table="the merged table",
    )
    parser.add_argument(
        "--create-from", metavar="PATH", help="the thresholds to start a new table with"
    )
    parser.add_argument(
        "--null-threshold",
        type=int,
        default=DEFAULT_RULE.null_threshold,
        help="stored for a null",
    )

    add_person_options(
        add_command(
            subparsers, "find-person", _find_person, output="the table to write"
        )
    )

    parser = add_command(
        subparsers, "query", _query, data="the folder of stored tables"
    )
    parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="the table to write; without it the first rows are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    return {
        name: function
        for module in (
            alerts,
            fleet,
            lines,
            messages,
            samples,
            streams,
            thresholds,
            topics,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _alert_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay stored metric messages and write the resulting JSON alerts."""
    messages_df = read_table(spark, args.messages, "os_messages")
    alert_jobs.replay_alerts(
        messages_df,
        build_threshold_loader(spark, args)(),
        args.output,
        rule=build_alert_rule(args),
    )


def _alert_increment(spark: SparkSession, args: Namespace) -> None:
    """Append alerts for samples not processed by earlier runs."""
    samples_df = read_table(spark, args.samples, "metric_samples")
    alert_jobs.alert_on_new_samples(
        samples_df,
        build_threshold_loader(spark, args)(),
        args.output,
        args.state,
        build_alert_rule(args),
    )


def _alert_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill or recompute a date range in an alert table."""
    samples_df = read_table(spark, args.samples, "metric_samples")
    alert_jobs.backfill_alerts(
        samples_df,
        build_threshold_loader(spark, args)(),
        args.output,
        args.first,
        args.last,
        build_alert_rule(args),
    )


def _daily_report(spark: SparkSession, args: Namespace) -> None:
    """Write a per-host report of samples, breaches and alerts, partitioned by date."""
    samples_df = read_table(spark, args.samples, "metric_samples")
    report_df = daily_alert_report(
        samples_df, build_threshold_loader(spark, args)(), build_alert_rule(args)
    )
    write_table(report_df, args.output, partition_by="proc_date")


def _warning_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model that predicts which non-alerting samples precede an alert."""
    train_early_warning(materialize(_load_warning_candidates(spark, args)), args.model)


def _warning_score(spark: SparkSession, args: Namespace) -> None:
    """Score each non-alerting sample with a saved model and write its risk of an upcoming alert."""
    write_table(
        score_early_warning(_load_warning_candidates(spark, args), args.model),
        args.output,
    )


def _load_warning_candidates(spark: SparkSession, args: Namespace) -> DataFrame:
    samples_df = read_table(spark, args.samples, "metric_samples")
    return warning_candidates(
        samples_df, build_threshold_loader(spark, args)(), build_alert_rule(args)
    )


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Write metric messages as samples enriched with their host's threshold."""
    messages_df = read_table(spark, args.messages, "os_messages")
    write_table(
        alert_jobs.enrich_messages(
            messages_df, build_threshold_loader(spark, args)(), build_alert_rule(args)
        ),
        args.output,
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write valid samples and quarantine invalid messages with a rejection reason."""
    messages_df = read_table(spark, args.messages, "os_messages")
    accepted_df, rejected_df = quarantine_messages(
        messages_df, args.accepted, args.rejected
    )
    print(f"accepted {accepted_df.count()}, rejected {rejected_df.count()}")


def _archive_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge metric messages into the sample archive."""
    archive = SampleArchive(spark, args.archive)
    if args.create_from:
        archive.create(read_table(spark, args.create_from, "metric_samples"))
    archive.merge(read_table(spark, args.messages, "os_messages"))


def _archive_expire(spark: SparkSession, args: Namespace) -> None:
    """Replace expired samples in an archive with daily summaries."""
    archive = SampleHistory(spark, args.archive)
    if args.create_from:
        archive.create(read_table(spark, args.create_from, "metric_samples"))
    archive.expire(args.before, AlertRule(window_size=args.window_size))


def _threshold_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an edit log into a stored threshold table."""
    table = ThresholdTable(
        spark, args.table, AlertRule(null_threshold=args.null_threshold)
    )
    if args.create_from:
        table.create(read_table(spark, args.create_from, "host_threshold"))
    table.merge(read_table(spark, args.edits, "threshold_edits"))


def _find_person(spark: SparkSession, args: Namespace) -> None:
    """Write the name and age of every person with a given name."""
    write_table(
        find_persons(build_person_loader(spark, args)(), args.name), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    query = get_named_queries()[args.name]
    result_df = query(
        spark,
        args.data,
        **dict(_parse_query_parameter(query, setting) for setting in args.set),
    )
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _parse_query_parameter(
    query: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the query parameter's annotated type."""
    name, _, value = setting.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(f"{query.__name__} takes {list(parameters)}, not {name}")
    param_type = parameters[name].annotation
    return name, date.fromisoformat(value) if param_type is date else param_type(value)
