"""Argument definitions and parser for the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import date

from tallyhouse.cli import commands
from tallyhouse.learning.common import DEFAULT_CUTOFF
from tallyhouse.learning.learners import build_learners
from tallyhouse.models.dimensions import Calendar
from tallyhouse.plans.build import MART_TABLES
from tallyhouse.quality.audits import AUDITS
from tallyhouse.registry import QUERIES
from tallyhouse.streaming.live import LIVE_TABLES

OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--extracts": {"required": True, "help": "the folder with the day's CSV files"},
    "--source-list": {
        "help": "a JSON file with further 'tables' and the shop's own 'names'"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "as YYYY-MM-DD",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "default": (),
        "metavar": ("FIRST", "LAST"),
        "help": f"the date dimension's days (default: {Calendar.first_day} {Calendar.last_day})",
    },
    "--sources": {
        "help": "a folder of Parquet source tables to read instead of the raw layer"
    },
    "--only": {
        "nargs": "+",
        "choices": MART_TABLES,
        "default": MART_TABLES,
        "metavar": "TABLE",
        "help": "replace only these tables",
    },
    "--build-id": {
        "help": "give a stopped build's id again to keep the tables it finished"
    },
    "--strict": {"action": "store_true", "help": "fail on unreadable input"},
    "--audits": {
        "nargs": "+",
        "choices": list(AUDITS),
        "default": ["staging"],
        "help": "the groups of checks to run (default: staging)",
    },
    "--topic": {
        "required": True,
        "help": "the topic's name, or without --brokers its folder",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--kafka-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "an option of Spark's Kafka source or sink, such as kafka.security.protocol SSL",
    },
    "--limit": {"type": int, "help": "publish only so many orders"},
    "--group": {
        "default": "landing",
        "help": "the name under which the read position is kept",
    },
    "--attribute": {
        "action": "store_true",
        "help": "also keep events' sellers and products",
    },
    "--once": {"action": "store_true", "help": "stop at the end of the topic"},
    "--poll-seconds": {"type": float, "default": 1, "help": "the time between batches"},
    "--batch-size": {
        "type": int,
        "help": "the most messages, or files of a folder, per batch",
    },
    "--model-folder": {"required": True, "help": "where the fitted model is stored"},
    "--cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": f"learn from before this day and score from it on (default: {DEFAULT_CUTOFF})",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of Parquet source tables",
    },
    "--output": {"help": "a new folder to write the result to, as Parquet"},
    "--register": {
        "action": "store_true",
        "help": "create catalog views that follow the tables",
    },
    "--prefix": {
        "default": "",
        "help": "text to put before the catalog's database names",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "table": {"choices": list(LIVE_TABLES)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "names": {"nargs": "+", "choices": list(QUERIES), "metavar": "NAME"},
    "report": {"choices": ["lag", "lineage", "reconciliation"]},
    "model": {"choices": list(build_learners())},
    "statement": {"nargs": "?", "help": "such as: SELECT * FROM marts.rpt_cancel_rate"},
}

BUILD_OPTIONS = (
    "--warehouse",
    "--run-date",
    "--calendar",
    "--strict",
    "--register",
    "--prefix",
)
TOPIC_OPTIONS = ("--warehouse", "--topic", "--brokers", "--kafka-option")
STREAM_OPTIONS = (*TOPIC_OPTIONS, "--once", "--poll-seconds", "--batch-size")
MODEL_OPTIONS = ("model", "--warehouse", "--sources", "--model-folder", "--cutoff")

COMMANDS = {
    commands.daily: (*BUILD_OPTIONS, "--extracts", "--source-list"),
    commands.load: ("--warehouse", "--extracts", "--source-list", "--run-date"),
    commands.build: (*BUILD_OPTIONS, "--sources", "--only", "--build-id"),
    commands.check: ("--warehouse", "--sources", "--audits"),
    commands.publish: (*TOPIC_OPTIONS, "--limit"),
    commands.consume: (*STREAM_OPTIONS, "--group", "--strict", "--attribute"),
    commands.live: ("table", *STREAM_OPTIONS, "--sources", "--rows"),
    commands.monitor: ("report", *TOPIC_OPTIONS, "--output", "--rows"),
    commands.train: MODEL_OPTIONS,
    commands.score: MODEL_OPTIONS,
    commands.refresh: ("names", "--warehouse"),
    commands.query: ("name", "--data", "--output", "--rows"),
    commands.queries: (),
    commands.sql: ("statement", "--warehouse", "--sources", "--prefix", "--rows"),
    commands.status: ("--warehouse",),
    commands.unused: ("--warehouse",),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which sets ``command`` to the selected subcommand's handler."""
    parser = ArgumentParser(
        prog="tallyhouse", description="A marketplace data warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, sources=None)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser
