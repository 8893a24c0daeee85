"""The commands' options."""

import argparse
from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import Decimal, InvalidOperation
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from tallygate.cli import commands
from tallygate.jobs.run import code_version
from tallygate.jobs.warehouse import Published
from tallygate.operators.compare import Tolerance
from tallygate.queries.catalog import all_queries
from tallygate.rules import MISSING_ORDER

_TABLES_HELP = "folder that holds each input table as <name>.parquet"


def _instant(text: str) -> datetime:
    try:
        instant = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO 8601 date or time"
        ) from None
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _fraction(text: str) -> Decimal:
    try:
        return Tolerance(Decimal(text)).fraction
    except (InvalidOperation, ValueError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a fraction such as 0.01"
        ) from None


def _zone(text: str) -> str:
    try:
        return ZoneInfo(text).key
    except (ZoneInfoNotFoundError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a zone such as Asia/Kolkata"
        ) from None


def _warehouse_option(option: Callable) -> None:
    option("-w", "--warehouse", required=True, help="folder of the gate's output")


def _gate_options(option: Callable) -> None:
    option(
        "--tolerance",
        type=_fraction,
        default="0",
        help="of daily amounts; 0.01 is one percent",
    )
    option(
        "--fail-zero-baseline",
        action="store_true",
        help="fail amounts on days without orders",
    )
    option(
        "--quarantine",
        action="store_true",
        help="set broken rows aside instead of stopping",
    )
    option(
        "--time-zone", type=_zone, help="whose calendar days to compare (default: UTC)"
    )
    option(
        "--exceptions",
        metavar="TABLE",
        help="Parquet exceptions to use instead of the stored",
    )
    option(
        "--git-sha", default=code_version(), help="code version (default: %(default)s)"
    )
    option("--decimals", type=int, help="of amounts in a new warehouse (default: 2)")


def _as_of_option(option: Callable) -> None:
    option(
        "--as-of",
        type=_instant,
        help="the time to take as now, as for expiring exceptions",
    )


def _output_options(option: Callable) -> None:
    option("--rows", type=int, default=50, help="rows to print (default: %(default)s)")
    option(
        "--save",
        metavar="FOLDER",
        help="write all rows to a new Parquet folder instead",
    )


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result has the chosen command's function as its `action`."""
    parser = argparse.ArgumentParser("tallygate", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *shared_options: Callable) -> Callable:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for add_options in shared_options:
            add_options(subparser.add_argument)
        return subparser.add_argument

    option = command(commands.run, _warehouse_option, _gate_options, _as_of_option)
    option(
        "datasets",
        nargs="+",
        metavar="DATASET",
        help="folder with orders and payments as CSV",
    )
    option(
        "--parquet",
        action="store_true",
        help="read orders_raw and payments_raw tables instead",
    )
    option("--multiline", action="store_true", help="let quoted CSV fields span lines")
    option(
        "--any-time-spelling",
        action="store_true",
        help="accept times as databases export them",
    )

    option = command(
        commands.backfill, _warehouse_option, _gate_options, _output_options
    )
    option("dataset", help=_TABLES_HELP)
    option("dates", nargs="+", type=date.fromisoformat, metavar="DATE")

    option = command(commands.stream, _warehouse_option, _output_options)
    option("job", choices=commands.STREAM_JOBS)
    option("folder", help=_TABLES_HELP)
    option(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep catching up, with such pauses",
    )

    option = command(commands.suppress, _warehouse_option)
    option(
        "keys", nargs="+", metavar="KEY", help="key of a mismatch, such as a payment id"
    )
    option("--ticket", required=True, help="id of the ticket that tracks the cause")
    option("--reason", required=True, help="why the mismatch can be tolerated")
    option(
        "--expires", type=_instant, help="end of the exception (default: in seven days)"
    )
    option(
        "--type", default=MISSING_ORDER, help="type of mismatch (default: %(default)s)"
    )

    option = command(commands.show, _warehouse_option, _output_options)
    option("view", choices=commands.VIEWS)

    option = command(commands.report, _warehouse_option, _output_options)
    option(
        "run_ids",
        nargs="+",
        metavar="RUN_ID",
        help="as printed by `run` and by `show runs`",
    )

    option = command(commands.sql, _warehouse_option, _output_options)
    option("statement", help=f"a query on {', '.join(Published.TABLES)}")

    option = command(commands.faults, _warehouse_option, _output_options)
    option("run_id", help="as printed by `run` and by `show runs`")

    command(commands.superseded, _warehouse_option)

    option = command(commands.query, _as_of_option, _output_options)
    option("name", choices=all_queries(), metavar="NAME", help="one of %(choices)s")
    option("folder", help=_TABLES_HELP)
    option(
        "--output",
        metavar="FOLDER",
        help="where a job keeps its tables from call to call",
    )
    return parser
