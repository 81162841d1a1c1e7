"""Daily energy trading positions: build, store, export and deliver the buy/sell report."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from gridposition import commands
from gridposition.functions.times import NAMED_FORMATS
from gridposition.jobs.daily_report import REPORT_FILE_NAME, LoginRefusedError
from gridposition.jobs.decode_history import SLICE_SIZE
from gridposition.market import (
    CAPACITY,
    COMMITMENTS,
    PORTFOLIO,
    PRICES,
    REPORT_PERIOD,
    SELL,
    SETTLEMENT_DAYS,
    SPOT_PRICE,
)
from gridposition.operators.normalize import TimestampParseError
from gridposition.operators.time_formats import INFER
from gridposition.plans.catalog import discover_queries
from gridposition.sources.replies import (
    REQUEST_KEYS,
    IncompleteFetchError,
    UnfetchedDaysError,
    describe_request,
)
from gridposition.sources.schemas import SchemaError

_OPERATOR_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    LoginRefusedError,
    SchemaError,
    UnfetchedDaysError,
    TimestampParseError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with an error message on failures an operator can fix."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridposition").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        args.run(args)
    except IncompleteFetchError as error:
        for request in error.requests.orderBy(REQUEST_KEYS).toLocalIterator():
            print(f"no usable reply: {describe_request(request)}", file=sys.stderr)
        sys.exit(f"gridposition: {error}")
    except _OPERATOR_ERRORS as error:
        sys.exit(f"gridposition: {error}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridposition", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of on a cluster"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings, but no progress"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    data = _folder("--data", "the landing folder")
    output = _folder("--output", "the job's own folder")
    fleet = _folder("--fleet", "the folder of the stored fleet report")
    inbox = _folder("--inbox", "where each table's files land")
    period = _date_range_parser(REPORT_PERIOD.start, REPORT_PERIOD.end)
    unbounded_period = _date_range_parser(date.min, date.max)
    rules = _report_rules_parser()
    scope = _report_scope_parser()
    host = _file_host_parser()
    market = _market_parser()

    add_command("list", commands.list_queries)
    query = add_command("query", commands.query, data)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--output", help="a new folder for the result")

    add_command("report", commands.report, data, output, period, scope, rules, host)
    add_command(
        "live",
        commands.live,
        market,
        _workbook_store_parser(),
        output,
        period,
        scope,
        rules,
        host,
    )
    add_command("fetch", commands.fetch, market, output, period)
    check = add_command("check", commands.check, data, period)
    check.add_argument("--output", help="a folder for the table of failed requests")
    add_command("ingest", commands.ingest, data, output)
    add_command("validate", commands.validate, data, output)
    type_times = add_command("type-times", commands.type_times, data, output)
    type_times.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )
    add_command("merge", commands.merge, data, output)

    add_command("build", commands.build, data, fleet, rules)
    add_command("refresh", commands.refresh, data, fleet, rules)
    backfill = add_command("backfill", commands.backfill, data, fleet, rules)
    backfill.add_argument("--window-days", type=int, default=31, help="days per commit")
    backfill.add_argument(
        "--max-windows", type=int, help="stop after this many windows"
    )
    backfill.add_argument(
        "--slice-size", type=int, default=SLICE_SIZE, help="files per commit"
    )
    add_command("export", commands.export, fleet, output, unbounded_period)
    publish = add_command(
        "publish", commands.publish, data, fleet, output, unbounded_period, host
    )
    publish.add_argument("--connections", type=int, help="most uploads at once")

    outlook = add_command("outlook", commands.outlook, data, output)
    outlook.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the day to predict"
    )
    outlook.add_argument(
        "--train", action="store_true", help="first learn from the days before"
    )

    stream = add_command("stream", commands.stream, inbox, output)
    stream.add_argument("name", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 minutes", say'
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="the most input for one batch"
    )
    stream.add_argument(
        "--data", help="for overcommit-alerts: reload capacity from this landing"
    )

    add_command(
        "superseded",
        commands.superseded,
        _folder("--table", "the folder of a stored table"),
    )
    return parser


def _folder(flag: str, help_text: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, required=True, help=help_text)
    return parser


def _date_range_parser(default_start: date, default_end: date) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--start", type=date.fromisoformat, default=default_start, help="first day"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, default=default_end, help="last day"
    )
    return parser


def _report_rules_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--price-variable", default=SPOT_PRICE.variable)
    parser.add_argument("--price-version", default=SPOT_PRICE.version)
    parser.add_argument(
        "--drop-nulls", action="store_true", help="leave out incomplete rows"
    )
    parser.add_argument(
        "--unknown-label", default=SELL, help='for unknown amounts; "" for none'
    )
    format_help = f"{', '.join(NAMED_FORMATS)}, {INFER} or a Spark datetime pattern"
    for feed in (CAPACITY, COMMITMENTS, PRICES):
        parser.add_argument(f"--{feed}-times", metavar="FORMAT", help=format_help)
    parser.add_argument(
        "--strict-times", action="store_true", help="fail on an unreadable time"
    )
    return parser


def _report_scope_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--plants", nargs="+", default=PORTFOLIO, metavar="CODE")
    parser.add_argument(
        "--file-name", default=REPORT_FILE_NAME, help="the name to upload under"
    )
    parser.add_argument(
        "--hold-back",
        action="store_true",
        help="leave out partly fetched days instead of failing",
    )
    return parser


def _file_host_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    destination_group = parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--drop-folder", help="deliver by copying to this shared folder"
    )
    destination_group.add_argument(
        "--host", nargs=2, metavar=("LOGIN_URL", "UPLOAD_URL")
    )
    parser.add_argument(
        "--host-folder", default="", help="the id of a folder at the host"
    )
    return parser


def _market_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--market-url", required=True)
    parser.add_argument("--window-days", type=int, default=1, help="days per request")
    parser.add_argument(
        "--connections", type=int, default=8, help="most requests at once"
    )
    parser.add_argument("--max-age-hours", type=float, help="fetch older replies again")
    parser.add_argument(
        "--settling-days",
        type=int,
        default=SETTLEMENT_DAYS,
        help="how long a day may be revised",
    )
    return parser


def _workbook_store_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--workbooks", help="a shared folder of XLSX files")
    source_group.add_argument(
        "--workbook-links", help="a CSV file with the columns file_name and url"
    )
    return parser
