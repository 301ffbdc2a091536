"""Command-line interface to list jobs, run a job, or classify new rows with a saved model."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby
from typing import Any

from buyerscope.catalog import JOBS
from buyerscope.errors import BuyerscopeError, ConfigurationError
from buyerscope.plans.scoring import predict
from buyerscope.session import build_session
from buyerscope.settings import DEFAULTS, Settings
from buyerscope.sources.sinks import write_table
from buyerscope.sources.tables import read_parquet


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buyerscope").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except BuyerscopeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buyerscope", description="Customer segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run a job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument("job", help="a name from 'buyerscope list'")
    run.add_argument("data_dir", help="folder with the input tables")
    run.add_argument(
        "--output",
        help="folder for the job's tables; a job without any writes <job>_result there",
    )
    run.add_argument(
        "--save-result",
        action="store_true",
        help="write <job>_result besides the job's own tables",
    )
    run.add_argument(
        "--settings", metavar="FILE", help="TOML file that overrides default settings"
    )
    run.add_argument(
        "--model",
        metavar="LOCATION",
        help="saved models to use instead of stored_models",
    )
    run.add_argument(
        "--accepted",
        metavar="LOCATION",
        help="accepted_purchases to read instead of purchases",
    )
    run.add_argument(
        "--strict", action="store_true", help="stop at the first broken quality rule"
    )
    run.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as top=10 or month=2024-03-01",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print (default 20)",
    )

    score = subparsers.add_parser(
        "predict", help="classify feature rows with a saved model"
    )
    score.set_defaults(command=_predict)
    score.add_argument("model", help="location of the saved model")
    score.add_argument("rows", help="Parquet table with the model's features")
    score.add_argument(
        "output", help="folder in which the table 'classified' is written"
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``. The value is parsed as TOML (numbers, dates, mappings), falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _settings(arguments: argparse.Namespace) -> Settings:
    """Resolve settings. CLI flags override the settings file, which overrides the defaults."""
    settings = (
        Settings.from_toml(arguments.settings) if arguments.settings else DEFAULTS
    )
    flags = {
        "strict": arguments.strict,
        "model_location": arguments.model,
        "accepted_location": arguments.accepted,
    }
    return replace(settings, **{name: value for name, value in flags.items() if value})


def _list(_: argparse.Namespace) -> None:
    for module, jobs in groupby(JOBS.values(), key=lambda job: job.__module__):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    if arguments.job not in JOBS:
        raise ConfigurationError(
            f"there is no job '{arguments.job}'; see 'buyerscope list'"
        )
    if arguments.save_result and not arguments.output:
        raise ConfigurationError("--save-result needs --output")
    job = JOBS[arguments.job]
    parameters = list(inspect.signature(job).parameters)[2:]

    options = dict(arguments.option)
    if unknown := [
        name
        for name in options
        if name not in parameters or name in ("output", "settings")
    ]:
        raise ConfigurationError(f"{arguments.job} has no option {', '.join(unknown)}")
    options["settings"] = _settings(arguments)
    if "output" in parameters:
        options["output"] = arguments.output

    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.save_result or (arguments.output and "output" not in parameters):
        result_df = write_table(result_df, arguments.output, f"{arguments.job}_result")
    if arguments.show > 0:
        result_df.show(arguments.show, truncate=60)


def _predict(arguments: argparse.Namespace) -> None:
    features_df = read_parquet(build_session(), arguments.rows)
    write_table(predict(arguments.model, features_df), arguments.output, "classified")
