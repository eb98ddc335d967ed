"""Command-line interface: ``lapsewise JOB SOURCE [options]``, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from lapsewise.session import create_session
from lapsewise.sources.scratch import scratch_space

PACKAGES = (
    "sources",
    "plans",
    "reports",
    "quality",
    "incremental",
    "streaming",
    "analyses",
    "sketches",
    "models",
    "operators",
)
_OPTION_HELP = {
    "analysis_date": "judge churn at this day instead of at the latest subscription end",
    "base_month": "a day in the last month that is observed",
    "customers": "the warehouse or exports in which to look customers up, if not the target",
    "cutoffs": "the days at which to take snapshots",
    "date_formats": "the further layouts to accept, made of YYYY, MM, DD and separators",
    "earlier": "the first of the two snapshot days to compare",
    "export": "which export the files hold",
    "files_per_batch": "take in at most this many files at a time",
    "first_month": "a day in the first month to forecast",
    "grace_days": "how many days a lapse may last before it counts as churn",
    "interval": "keep running, and look for new files this often, such as '1 hour'",
    "keep_versions": "remove what this run has written and replaced more than so many steps ago",
    "later": "the second of the two snapshot days to compare",
    "length": "how many customers to list",
    "months": "how many months to look back",
    "other": "the warehouse or exports to compare the source with",
    "score_at": "the day whose subscribers are scored",
    "statement": "the query to run",
    "stay_days": "how long a first spell must last to count as staying",
    "strict": "stop with an error instead of tolerating a bad value or key",
    "target": "the warehouse to write to; without it, this is a trial run",
    "today": "signups after this day are implausible",
    "train_at": "the day whose subscribers are learnt from",
}


def discover_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"lapsewise.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    packages: Sequence[str] = PACKAGES,
    option_help: Mapping[str, str] = _OPTION_HELP,
    description: str = "Churn analytics on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from its signature."""
    parser = argparse.ArgumentParser(prog="lapsewise", description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for package in packages:
        for name, job in discover_jobs(package).items():
            docstring = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "source", help="the warehouse or folder of files to read from"
            )
            _, _, *parameters = inspect.signature(
                job, eval_str=True
            ).parameters.values()
            for parameter in parameters:
                option_kwargs = _build_option_kwargs(
                    parameter, option_help[parameter.name]
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **option_kwargs
                )
            subparser.add_argument(
                "--output", help="write the result to this new folder"
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, print or write its result, and clean up its scratch space."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, output, file_format, num_rows = map(
        options.pop, ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark = create_session()
    with scratch_space():
        result = job(spark, **options)
        if output:
            result.write.options(header=True, escape='"').save(output, file_format)
        else:
            result.show(num_rows, truncate=False)


def _build_option_kwargs(parameter: inspect.Parameter, help_text: str) -> dict:
    value_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    kwargs = {"help": help_text}
    if value_type is bool:
        return {**kwargs, "action": "store_true"}
    kwargs["type"] = date.fromisoformat if value_type is date else value_type
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    kwargs["default"] = date.today() if parameter.name == "today" else parameter.default
    if parameter.default is not None:
        kwargs["help"] += " (default: %(default)s)"
    return kwargs
