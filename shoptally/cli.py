"""Run a report, a job or a stream. Its options are the parameters of the function behind it."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from functools import partial
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoptally.evidence import anomalies, audits, controls, reconciliation
from shoptally.insights import baskets, estimates
from shoptally.loading import checks
from shoptally.model import TABLES, Table
from shoptally.plans import (
    exchange,
    inserts,
    layouts,
    learning,
    loads,
    purges,
    report_runs,
    scripts,
    updates,
    upkeep,
)
from shoptally.plans.job import ControlError
from shoptally.reports import categories, cohorts, customers, orders, products
from shoptally.session import build_session
from shoptally.sources.footers import SchemaError
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store
from shoptally.streaming import alerts, ingest, sales
from shoptally.streaming.job import StreamJob

_REPORT_MODULES = (
    products,
    categories,
    customers,
    orders,
    cohorts,
    controls,
    reconciliation,
    audits,
    anomalies,
    checks,
    estimates,
    baskets,
)
_JOB_MODULES = (
    loads,
    inserts,
    purges,
    updates,
    upkeep,
    layouts,
    exchange,
    report_runs,
    scripts,
    learning,
)
_STREAMS = {
    "stream_ingest_orders": ingest.IngestOrders,
    "stream_daily_sales": sales.DailySales,
    "stream_sales_by_status": sales.SalesByStatus,
    "stream_top_products": sales.TopProducts,
    "stream_order_mismatches": alerts.OrderMismatches,
    "stream_unpaid_orders": alerts.UnpaidOrders,
}
# Faults of the input, for which a message says more than a traceback.
_USER_ERRORS = (
    AnalysisException,
    ControlError,
    FileNotFoundError,
    inserts.RejectedBatch,
    SchemaError,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result; returns the exit code."""
    options = vars(build_parser().parse_args(arguments))
    run = options.pop("run")
    shown = options.pop("show")
    try:
        run(SparkSession.getActiveSession() or build_session(), **options).show(
            shown, truncate=60
        )
    except _USER_ERRORS as error:
        print(f"shoptally: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, target: Callable, runner: Callable) -> argparse.ArgumentParser:
        about = inspect.getdoc(target)
        summary = about.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=about)
        command.set_defaults(run=partial(runner, target))
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter, hint in _get_typed_parameters(target):
            _add_option(command, parameter, hint)
        return command

    for report in _discover_commands(_REPORT_MODULES, first_parameter="shop"):
        command = add(report.__name__, report, _run_report)
        command.add_argument("--data-dir", required=True)
        command.add_argument("--output-dir", help="also publish the whole result there")
    for job in _discover_commands(_JOB_MODULES, first_parameter="spark"):
        add(job.__name__, job, _run_job)
    for name, stream in _STREAMS.items():
        command = add(name, stream, _run_stream)
        command.add_argument(
            "--follow", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
        )
    return parser


def _run_report(
    report: Callable,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    **options: Any,
) -> DataFrame:
    rows = report(Shop.read(spark, data_dir), **options)
    if output_dir:
        store = Store(spark, output_dir)
        rows = store.replace(report.__name__, rows)
        store.publish()
    return rows


def _run_job(job: Callable, spark: SparkSession, **options: Any) -> DataFrame:
    return job(spark, **options)


def _run_stream(
    stream: type[StreamJob], spark: SparkSession, follow: str | None, **options: Any
) -> DataFrame:
    job = stream(spark, **options)
    if follow is None:
        return job.catch_up()
    job.follow(follow).awaitTermination()
    return job.current()


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _table(name: str) -> Table:
    tables = {table.name: table for table in TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]


_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Decimal: _amount,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Table: _table,
}


def _discover_commands(
    modules: Sequence[ModuleType], first_parameter: str
) -> Iterator[Callable]:
    """The modules' public functions that give a DataFrame for values that can be typed."""
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and next(iter(inspect.signature(function).parameters))
                == first_parameter
                and get_type_hints(function)["return"] is DataFrame
                and all(
                    _item_type(hint) in _PARSERS
                    for _, hint in _get_typed_parameters(function)
                )
            ):
                yield function


def _get_typed_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    """The parameters after the first, each with its type less any `| None`."""
    hints = get_type_hints(target)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        hint = hints[parameter.name]
        yield parameter, get_args(hint)[0] if isinstance(hint, UnionType) else hint


def _item_type(hint: Any) -> Any:
    return get_args(hint)[0] if get_origin(hint) is Sequence else hint


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS[_item_type(hint)],
        nargs="+" if get_origin(hint) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )
