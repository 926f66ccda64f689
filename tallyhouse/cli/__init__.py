"""Command-line interface with one subcommand per scheduled or manual job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallyhouse.cli.arguments import build_parser
from tallyhouse.cli.commands import ExitCode


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return int(options.command(options) or ExitCode.OK)
