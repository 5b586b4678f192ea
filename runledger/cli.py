"""The command line: list the queries, run one, run the service, or export its tables."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from pkgutil import resolve_name
from typing import Any, get_args

from runledger import catalog
from runledger.clocks import Clock
from runledger.operators.dispatch import Sender
from runledger.plans.warehouse import Warehouse
from runledger.session import get_session
from runledger.sources import files
from runledger.sources.tables import Tables
from runledger.streaming.service import INBOX_FORMATS, Service, Settings


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _made_by(factory: str) -> Any:
    """Import ``package.module:name`` and call it with no arguments."""
    try:
        return resolve_name(factory)()
    except (ImportError, AttributeError) as error:
        raise ValueError(f"cannot load {factory}: {error}") from error


_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    datetime: _moment,
    date: date.fromisoformat,
    Sender: _made_by,
    Clock: _made_by,
}


def parse_query_options(query: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into the query's keyword arguments, using its type hints."""
    parameters = inspect.signature(query).parameters.values()
    option_types = {
        p.name: p.annotation for p in parameters if p.kind is p.KEYWORD_ONLY
    }
    options = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if name not in option_types or not separator:
            valid_names = ", ".join(option_types) or "none"
            raise ValueError(
                f"bad option {assignment!r}; options of {query.__name__}: {valid_names}"
            )
        option_type = (get_args(option_types[name]) or [option_types[name]])[0]
        options[name] = _OPTION_PARSERS.get(option_type, option_type)(raw_value)
    return options


def _list(args: argparse.Namespace) -> None:
    for name, query in catalog.queries().items():
        print(f"{name:30} {catalog.query_description(query)}")


def _run(args: argparse.Namespace) -> None:
    query = catalog.queries().get(args.query)
    if query is None:
        raise ValueError(f"there is no query {args.query!r}; see 'runledger list'")
    options = parse_query_options(query, args.set)
    result = query(get_session(args.master), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _serve(args: argparse.Namespace) -> None:
    cli_values = {field.name: getattr(args, field.name) for field in fields(Settings)}
    settings = Settings(
        **{name: value for name, value in cli_values.items() if value is not None}
    )
    sender = _made_by(args.sender)
    service = Service(get_session(args.master), settings, sender)
    if args.until_idle:
        print(service.run_until_idle())
        return
    stop_event = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_event.set())
    print(service.run(stop_event))


def _export(args: argparse.Namespace) -> None:
    spark = get_session(args.master)
    if not files.exists(spark, args.output):
        raise ValueError(f"{args.output} does not exist")
    Warehouse(Tables(spark, args.data_dir), args.output).export(args.to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runledger", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(command=_list)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    run = commands.add_parser("run", parents=[common], help="run one query")
    run.set_defaults(command=_run)
    run.add_argument("query")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    run.add_argument("--save", help="write the whole result to this new Parquet folder")
    run.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )

    serve = commands.add_parser(
        "serve", parents=[common], help="run both streams and the worker"
    )
    serve.set_defaults(command=_serve)
    serve.add_argument(
        "--event-inbox", required=True, help="folder watched for event files"
    )
    serve.add_argument(
        "--chunk-inbox", required=True, help="folder watched for chunk pointers"
    )
    serve.add_argument(
        "--inbox-format", choices=INBOX_FORMATS, help="Parquet or JSON lines"
    )
    serve.add_argument(
        "--output", required=True, help="folder for all tables and checkpoints"
    )
    serve.add_argument(
        "--sender", required=True, metavar="MODULE:NAME", help="returns a Sender"
    )
    serve.add_argument(
        "--until-idle", action="store_true", help="stop when nothing is left to do"
    )
    serve.add_argument(
        "--max-attempts", type=int, help="attempts allowed for a new delivery"
    )
    serve.add_argument(
        "--lease-seconds", type=int, help="time allowed for one pass of sends"
    )
    serve.add_argument("--poll-seconds", type=float, help="pause of an idle worker")
    serve.add_argument("--max-batch-bytes", type=int, help="input read per micro-batch")
    serve.add_argument(
        "--deliveries-per-pass", type=int, help="deliveries claimed at a time"
    )

    export = commands.add_parser(
        "export", parents=[common], help="write plain Parquet tables"
    )
    export.set_defaults(command=_export)
    export.add_argument(
        "--output", required=True, help="folder that jobs or the service wrote to"
    )
    export.add_argument(
        "--to", required=True, help="new data folder for the present state"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("runledger").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ValueError as error:
        parser.error(str(error))
