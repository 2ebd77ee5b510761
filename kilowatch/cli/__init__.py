"""Command-line interface. ``python -m kilowatch --help`` lists the commands."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from kilowatch.cli import batch_commands, stream_commands


def build_parser() -> argparse.ArgumentParser:
    description = "Usage, alerts and analytics for household electricity meters."
    parser = argparse.ArgumentParser(prog="kilowatch", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    stream_commands.add_to(subparsers)
    batch_commands.register_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master and Spark settings come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kilowatch").setLevel(logging.INFO)
    args.run(args)
