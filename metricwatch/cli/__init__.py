"""Run a metricwatch job."""

import argparse
from collections.abc import Sequence

from metricwatch.cli import batch_commands, stream_commands
from metricwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="metricwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    stream_commands.register(subparsers)
    batch_commands.register(subparsers)
    args = parser.parse_args(argv)
    args.run(build_session(f"metricwatch {args.command}"), args)
