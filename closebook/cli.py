"""Run one of the batch jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.analysis import (
    aging,
    asset_history,
    currency,
    expectations,
    sizing,
    trial_balance,
)
from closebook.controls import (
    completeness,
    continuity,
    journal_checks,
    receiver_totals,
    reconciliations,
)
from closebook.plans import (
    catch_up,
    close,
    deliveries,
    exports,
    extract_jobs,
    loads,
    publication,
)
from closebook.previews import accounts, journals, rates, requests
from closebook.session import build_session
from closebook.sinks.payloads import PayloadSettings
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import scratch_scope

_JOB_MODULES = (
    (close, publication, extract_jobs, exports, deliveries, catch_up, loads)
    + (requests, rates, accounts, journals)
    + (reconciliations, journal_checks, completeness, continuity, receiver_totals)
    + (trial_balance, currency, aging, asset_history, sizing, expectations)
)
# Parameters the CLI can supply. A function that requires any other parameter is a helper, not a job.
_INJECTED_PARAMS = {"spark", "source", "output", "settings", "sender"}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions by name: those in the job modules that take ``spark`` and ``source`` first."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters
        required = {
            name
            for name, parameter in parameters.items()
            if parameter.default is parameter.empty
        }
        return (
            list(parameters)[:2] == ["spark", "source"] and required <= _INJECTED_PARAMS
        )

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and save or show its result."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    source: Source = args.source
    if args.format:
        source = Books.from_raw_files(spark, args.source, args.format)
    if args.config_id:
        books = open_books(spark, source)
        selected_configs = books.extract_configs.where(
            col("config_id").isin(args.config_id)
        )
        source = books.with_tables(extract_configs=selected_configs)
    job_kwargs = {name: getattr(args, name) for name in args.passed_on}
    if "key_file" in args:
        key = args.key_file.read_bytes() if args.key_file else None
        job_kwargs["settings"] = PayloadSettings(args.aid, args.sid, key)
    with scratch_scope(spark):
        result = args.job(spark, source, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("source", help="the folder of source tables")
    common.add_argument(
        "--format",
        help="check and cast raw source files of this format, such as orc or json",
    )
    common.add_argument(
        "--config-id", type=int, nargs="+", help="use only these configs"
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    common.add_argument(
        "--master", help="the Spark master, where spark-submit does not set it"
    )
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_batch_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job, passed_on=_add_job_options(subparser, job))
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> list[str]:
    """Add CLI options for the job's parameters and return the names of those forwarded to the job unchanged."""
    forwarded_params = []
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        required = default is parameter.empty
        if name == "settings":
            parser.add_argument(
                "--aid", default="", help="the receiver's application id"
            )
            parser.add_argument(
                "--sid", default="", help="the receiver's id for this system"
            )
            parser.add_argument(
                "--key-file",
                type=Path,
                help="a file that holds the 32 bytes of the payload key",
            )
            continue
        if name == "output":
            parser.add_argument(
                option, required=required, help="the folder for outputs, marks and logs"
            )
        elif name == "sender":
            parser.add_argument(
                option, required=required, type=resolve_name, metavar="MODULE:FUNCTION"
            )
        elif name == "only":
            parser.add_argument(
                option,
                type=_ledger_period,
                metavar="LEDGER:PERIOD",
                help="redo just this one",
            )
        elif isinstance(default, int | float | str):
            parser.add_argument(
                option, type=type(default), default=default, help=f"default: {default}"
            )
        else:
            continue
        forwarded_params.append(name)
    return forwarded_params


def _ledger_period(text: str) -> loads.LedgerPeriod:
    ledger_id, period_name = text.split(":", 1)
    return int(ledger_id), period_name
