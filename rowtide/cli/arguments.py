"""CLI subcommand and argument definitions. Several options also have a camelCase alias."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from rowtide.cli import commands
from rowtide.jobs import discover_jobs
from rowtide.sources.base import DEFAULT_BATCH_LIMIT, LATEST
from rowtide.streaming.consumer import DEFAULT_TRIGGER
from rowtide.tables.base import PREVIEW_ROWS, SESSION_CATALOG


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rowtide", description="Keep tables current from JSON messages."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        log_levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
        subparser.add_argument("--log-level", choices=log_levels, default="INFO")
        subparser.set_defaults(handler=handler)
        return subparser

    _add_consume_arguments(add_command("consume", commands.consume))
    _add_publish_arguments(add_command("publish", commands.publish))
    _add_create_arguments(add_command("create-table", commands.create_table))
    _add_table_arguments(add_command("drop-table", commands.drop_table))

    show_parser = add_command("show-table", commands.show_table)
    show_parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="default: %(default)s"
    )
    _add_table_arguments(show_parser)

    add_command("jobs", commands.list_jobs)
    run_parser = add_command("run", commands.run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of the feed's Parquet tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the whole result; default: print some rows"
    )
    run_parser.add_argument(
        "--batch-limit", type=int, help="the most messages in a batch of a stream"
    )
    return parser


def _add_consume_arguments(parser: ArgumentParser) -> None:
    _add_broker_arguments(parser)
    _add_table_arguments(parser)
    add = parser.add_argument_group("job").add_argument
    add(
        "--name", help="the name of the application and its query; default: the table's"
    )
    add(
        "--schema-file",
        required=True,
        help="the Avro record schema; a local path or a URI",
    )
    add(
        "--template",
        "--mergeQuery",
        required=True,
        help="the SQL file that applies a batch",
    )
    add("--checkpoint", required=True, help="a shared folder for the job's progress")
    add("--consumer-group", "--consumerGroup", help="the Kafka group id")
    add(
        "--start-at",
        "--startingOffsets",
        default=LATEST,
        help="earliest, latest or JSON offsets, for a new checkpoint; default: %(default)s",
    )
    add(
        "--batch-limit",
        "--maxOffsetsPerTrigger",
        type=int,
        default=DEFAULT_BATCH_LIMIT,
        help="the most messages in a batch; default: %(default)s",
    )
    add(
        "--trigger",
        "--minSyncInterval",
        default=DEFAULT_TRIGGER,
        help="default: %(default)s",
    )
    add(
        "--until-caught-up",
        action="store_true",
        help="apply what is there now, then exit",
    )
    add(
        "--key",
        nargs="+",
        default=(),
        help="what the template matches on; default: the table's",
    )
    add(
        "--per-key",
        choices=commands.DEDUP_STRATEGIES,
        help="which records of one key the template gets; default: last for a merge, else all",
    )
    add(
        "--order-by",
        nargs="+",
        default=(),
        help="fields that order records, before log order",
    )
    add(
        "--avro-times",
        action="store_true",
        help="integers are days and microseconds since 1970",
    )

    add = parser.add_argument_group("side outputs, each a shared folder").add_argument
    add(
        "--quarantine",
        help="divert messages that are unreadable, mistyped or without a key",
    )
    add("--incomplete", help="divert messages that leave a required field null")
    add("--commits", help="report the consumer group's position after each batch")


def _add_publish_arguments(parser: ArgumentParser) -> None:
    _add_broker_arguments(parser)
    parser.add_argument(
        "--input", required=True, help="a Parquet file or folder of records"
    )


def _add_create_arguments(parser: ArgumentParser) -> None:
    _add_table_arguments(parser)
    add = parser.add_argument_group("definition").add_argument
    add(
        "--schema-file",
        required=True,
        help="the Avro record schema that gives the columns",
    )
    add(
        "--format",
        help=f"default: {commands.BUCKETED} in {SESSION_CATALOG}, else iceberg",
    )
    add("--key", nargs="+", default=(), help="the columns that merges will match on")
    add(
        "--partition-by",
        nargs="+",
        default=(),
        help="for other formats: columns or transforms",
    )
    add(
        "--property", type=_parse_key_value, nargs="+", default=(), metavar="NAME=VALUE"
    )
    add(
        "--add-columns",
        action="store_true",
        help="give an existing table the fields it lacks",
    )


def _add_broker_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    broker_group = group.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--bootstrap-servers", help="Kafka's host:port pairs, comma-separated"
    )
    broker_group.add_argument(
        "--folder", help="a shared folder that stands in for Kafka"
    )
    group.add_argument("--topic", required=True)
    group.add_argument(
        "--client",
        type=_parse_key_value,
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="further settings for the Kafka client",
    )


def _add_table_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("table").add_argument
    add(
        "--catalog",
        "--catalogName",
        default=SESSION_CATALOG,
        help="default: %(default)s",
    )
    add("--database", "--dataBaseName", default="default", help="the table's namespace")
    add("--table", "--tableName", required=True)

    add = parser.add_argument_group(
        "catalog, unless the Spark settings define it"
    ).add_argument
    add("--catalog-plugin", help="the Spark catalog class; default: Iceberg's")
    add("--catalog-impl", help="the class that talks to the catalog service")
    add("--warehouse")
    add("--region")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value
