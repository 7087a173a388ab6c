"""Command-line interface."""

import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from feedmart import commands
from feedmart.catalog import PACKAGES, get_all_queries, get_package_queries
from feedmart.errors import FeedmartError
from feedmart.period import ANALYSIS_PERIOD
from feedmart.session import FORCE_SETTING, build_session
from feedmart.sources.scratch import temporary_scratch

_DELIVERIES_HELP = "folder of CSV deliveries"
_RAW_HELP = "folder of raw tables, or a warehouse"
_WAREHOUSE_HELP = "warehouse folder"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmart").setLevel(logging.INFO)
    try:
        with temporary_scratch():
            spark = build_session(args.master, dict(args.conf))
            if args.force:
                spark.conf.set(FORCE_SETTING, "true")
            result = args.action(spark, args)
    except FeedmartError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 1 if result is False else 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="feedmart",
        description="Instagram and TikTok performance analytics on Spark.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print of each result (default: 50)",
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="use marts that are out of date or failed their tests",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_adders: Callable, **folders: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder, help_text in folders.items():
            subparser.add_argument(
                f"--{folder}", required=True, metavar="FOLDER", help=help_text
            )
        for add_options in option_adders:
            add_options(subparser)

    add_command(
        "run",
        commands.run_elt,
        _add_period_args,
        _add_strict_arg,
        _add_require_all_arg,
        _add_run_mode_args,
        input=_DELIVERIES_HELP,
        output=_WAREHOUSE_HELP,
    )
    add_command("validate", commands.validate_deliveries, input=_DELIVERIES_HELP)
    add_command(
        "ingest",
        commands.ingest_deliveries,
        _add_require_all_arg,
        input=_DELIVERIES_HELP,
        output=_WAREHOUSE_HELP,
    )
    add_command(
        "reload",
        commands.reload_warehouse,
        input=_DELIVERIES_HELP,
        output=_WAREHOUSE_HELP,
    )
    add_command(
        "reconcile",
        commands.reconcile_counts,
        input=_DELIVERIES_HELP,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command(
        "audit",
        commands.audit_raw_tables,
        _add_period_args,
        _add_deliveries_arg,
        input=_RAW_HELP,
    )
    add_command(
        "build",
        commands.build_marts,
        _add_strict_arg,
        input=_RAW_HELP,
        output=_WAREHOUSE_HELP,
    )
    add_command("test", commands.run_gate, warehouse=_WAREHOUSE_HELP)
    add_command(
        "publish", commands.publish_marts, input=_RAW_HELP, output=_WAREHOUSE_HELP
    )
    add_command("export", commands.export_marts, warehouse=_WAREHOUSE_HELP)
    add_command(
        "append", commands.append_raw_rows, input=_RAW_HELP, output=_WAREHOUSE_HELP
    )
    add_command(
        "merge", commands.merge_raw_rows, input=_RAW_HELP, output=_WAREHOUSE_HELP
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_month_arg,
        input=_RAW_HELP,
        output=_WAREHOUSE_HELP,
    )
    add_command(
        "rollback",
        commands.roll_back_loads,
        _add_load_range_args,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command(
        "archive",
        commands.archive_raw_rows,
        _add_retention_cutoff_arg,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command(
        "erase",
        commands.erase_accounts,
        _add_accounts_arg,
        warehouse=_WAREHOUSE_HELP,
        output="new warehouse folder",
    )
    add_command(
        "verify",
        commands.verify_marts,
        _add_save_args,
        input=_RAW_HELP,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command(
        "stream",
        commands.run_stream,
        _add_stream_job_args,
        _add_period_args,
        input="inbox folder",
        output=_WAREHOUSE_HELP,
    )
    add_command(
        "expire",
        commands.give_up_deliveries,
        _add_oldest_delivery_arg,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command(
        "query",
        commands.run_query,
        _add_query_args,
        _add_period_args,
        _add_save_args,
        input=_RAW_HELP,
    )
    add_command(
        "sql",
        commands.run_sql,
        _add_statement_arg,
        _add_save_args,
        warehouse=_WAREHOUSE_HELP,
    )
    add_command("status", commands.show_status, warehouse=_WAREHOUSE_HELP)
    add_command("compact", commands.compact_tables, warehouse=_WAREHOUSE_HELP)
    add_command("unreferenced", commands.list_unreferenced, warehouse=_WAREHOUSE_HELP)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_period_args(parser: ArgumentParser) -> None:
    for name, help_text in (
        ("start", "first day of the period"),
        ("end", "first day after the period"),
    ):
        default = getattr(ANALYSIS_PERIOD, name)
        parser.add_argument(
            f"--{name}",
            type=date.fromisoformat,
            default=default,
            help=f"{help_text} ({default})",
        )


def _add_strict_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at an unreadable count, number or time",
    )


def _add_require_all_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--require-all",
        action="store_true",
        help="fail and keep all tables if a delivery is rejected",
    )


def _add_load_range_args(parser: ArgumentParser) -> None:
    for name, help_text in (
        ("start", "first day of the loads"),
        ("end", "first day after them"),
    ):
        parser.add_argument(
            f"--{name}",
            type=date.fromisoformat,
            required=True,
            metavar="DAY",
            help=help_text,
        )


def _add_retention_cutoff_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        metavar="DAY",
        help="later loads stay",
    )


def _add_oldest_delivery_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--before",
        type=int,
        required=True,
        metavar="ID",
        help="the oldest delivery to wait for",
    )


def _add_accounts_arg(parser: ArgumentParser) -> None:
    parser.add_argument("accounts", nargs="+", metavar="ACCOUNT")


def _add_run_mode_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--audit",
        action="store_true",
        help="audit the raw tables first and stop on any error",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that the last run finished",
    )


def _add_deliveries_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deliveries",
        metavar="FOLDER",
        help="CSV deliveries to compare the row counts with",
    )


def _add_month_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--month",
        type=lambda text: date.fromisoformat(f"{text}-01"),
        required=True,
        metavar="YYYY-MM",
    )


def _add_stream_job_args(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' instead of catching up once",
    )
    parser.add_argument(
        "--complete-before",
        type=date.fromisoformat,
        metavar="DAY",
        help="declare that all loads before this UTC day have landed, so that alerts need not wait for later rows",
    )
    parser.add_argument(
        "--content", metavar="FOLDER", help=f"for account_sentiment: {_RAW_HELP}"
    )


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="warehouse for the tables that the query stores",
    )
    parser.add_argument(
        "--zone", help="for posting_time_heatmap: the audience's time zone"
    )
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DAY",
        help="for incremental queries, the first day of the later loads; for fitted models, of the held-out content",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n\n".join(
        "\n".join(
            [
                f"{package}:",
                *(
                    f"  {name}: {query.__doc__}"
                    for name, query in get_package_queries(package).items()
                ),
            ]
        )
        for package in PACKAGES
    )


def _add_statement_arg(parser: ArgumentParser) -> None:
    parser.add_argument("statement")


def _add_save_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to this new folder, printing none",
    )
    parser.add_argument(
        "--format",
        choices=commands.SAVE_FORMATS,
        default="parquet",
        help="of the saved files",
    )
