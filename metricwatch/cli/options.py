"""Shared CLI options and helpers that build alert rules and table loaders from them."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from metricwatch.plans.thresholds import ThresholdTable
from metricwatch.rule import AlertRule
from metricwatch.sources.database import DatabaseTable
from metricwatch.sources.files import list_committed_partitions
from metricwatch.sources.tables import read_table
from metricwatch.streaming.batches import TableLoader

# Database credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "METRICWATCH_DB_USER",
    "password": "METRICWATCH_DB_PASSWORD",
}


def add_command(
    subparsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **path_options: str,
) -> ArgumentParser:
    """Add a subcommand with required ``path_options``, using ``run`` as its handler and its docstring as help."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in path_options.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def add_threshold_options(parser: ArgumentParser) -> None:
    """Add options for the threshold table and for each ``AlertRule`` field."""
    parser.add_argument(
        "--thresholds",
        required=True,
        metavar="PATH_OR_URL",
        help="a Parquet table or a JDBC URL",
    )
    parser.add_argument(
        "--threshold-table",
        default="host_threshold",
        help="the table's name in the database",
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=1,
        metavar="N",
        help="connections that share the database table",
    )
    parser.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="the integer column by which several readers share it",
    )
    parser.add_argument(
        "--hash-by",
        nargs="+",
        metavar="COLUMN",
        help="integer columns to share it by hash instead",
    )
    _add_driver_option(parser)
    group = parser.add_argument_group("alert rule")
    for field in fields(AlertRule):
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option,
            type=int,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def build_alert_rule(args: Namespace) -> AlertRule:
    """Build an ``AlertRule`` from the parsed arguments."""
    return AlertRule(
        **{field.name: getattr(args, field.name) for field in fields(AlertRule)}
    )


def build_threshold_loader(spark: SparkSession, args: Namespace) -> TableLoader:
    """Build a threshold loader for a JDBC table, a versioned ``threshold-merge`` table, or plain Parquet."""
    if _is_jdbc_url(args.thresholds):
        table = _build_database_table(
            args.thresholds, args.threshold_table, args.jdbc_driver
        )
        if args.hash_by:
            return partial(table.scan_by_hash, spark, ["*"], args.hash_by, args.readers)
        return partial(table.scan, spark, ["*"], args.split_by, args.readers)
    if list_committed_partitions(spark, args.thresholds, "version"):
        return ThresholdTable(spark, args.thresholds).read
    return partial(read_table, spark, args.thresholds, "host_threshold")


def add_person_options(parser: ArgumentParser) -> None:
    """Add options for the person table and the name to look up."""
    parser.add_argument(
        "--persons",
        required=True,
        metavar="PATH_OR_URL",
        help="a Parquet table or a JDBC URL",
    )
    parser.add_argument(
        "--person-table", default="person", help="the table's name in the database"
    )
    parser.add_argument("--name", required=True, help="the name to look for")
    _add_driver_option(parser)


def build_person_loader(spark: SparkSession, args: Namespace) -> TableLoader:
    """Build a loader that reads the person table from JDBC or Parquet."""
    if _is_jdbc_url(args.persons):
        return partial(
            _build_database_table(
                args.persons, args.person_table, args.jdbc_driver
            ).read,
            spark,
        )
    return partial(read_table, spark, args.persons, "person")


def _add_driver_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-driver",
        metavar="CLASS",
        help="the JDBC driver, where the URL does not find it",
    )


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _build_database_table(url: str, table: str, driver: str | None) -> DatabaseTable:
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseTable(
        url, table, credentials | ({"driver": driver} if driver else {})
    )
