"""Command-line interface. Run ``python -m bouncebook --help`` to list the available jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bouncebook.jobs import BATCH_JOBS, MAINTENANCE_JOBS, STREAMING_JOBS
from bouncebook.runtime.session import create_session
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources
from bouncebook.streaming.feeds import read_feed

_FEED_SUFFIX = "_feed"

# argparse options for job-specific parameters, keyed by parameter name.
_OPTIONS = {
    "output_dir": {"help": "folder of the stored tables"},
    "database": {"help": "existing catalog database to publish lasting views in"},
    "condition": {"help": "SQL condition that selects the rows"},
    "months": {"type": int, "nargs": "*", "help": "calendar months to admit"},
    "horizon": {"type": int, "help": "days to follow each bounce"},
    "without": {"nargs": "*", "help": "columns to leave out"},
    "name": {"help": "name of the raw table"},
    "known_before": {
        "type": date.fromisoformat,
        "help": "first day of the new arrivals",
    },
    "scored_from": {
        "type": date.fromisoformat,
        "help": "first day to score, not learn from",
    },
    "funded_through": {
        "type": date.fromisoformat,
        "help": "last funding day to include",
    },
    "within_days": {
        "type": int,
        "help": "days after funding in which a bounce is early",
    },
    "first_monday": {"type": date.fromisoformat, "help": "first week to forecast"},
    "weeks": {"type": int, "help": "number of weeks to forecast"},
    "window_days": {
        "type": int,
        "help": "days over which bounced transfers are counted",
    },
    "min_transfers": {"type": int, "help": "bounced transfers that raise an alert"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from each job's signature."""
    parser = argparse.ArgumentParser(
        prog="bouncebook", description="Failed-payment analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**BATCH_JOBS, **STREAMING_JOBS, **MAINTENANCE_JOBS}.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="new folder for the result; else some rows are shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all at once"
            )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    if name in ("source_dir", "sources"):
        help_text = "folder of the raw tables, or catalog:<database>"
        parser.add_argument("--source-dir", required=True, help=help_text)
    elif name.endswith(_FEED_SUFFIX):
        parser.add_argument(
            _to_cli_flag(name), required=True, help="folder in which the files arrive"
        )
    elif name == "settings":
        for setting in fields(Settings):
            arg_type = date.fromisoformat if setting.type is date else setting.type
            default = date.today() if setting.name == "today" else setting.default
            parser.add_argument(
                _to_cli_flag(setting.name), type=arg_type, default=default
            )
    elif name in _OPTIONS:
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            _to_cli_flag(name),
            required=required,
            default=parameter.default,
            **_OPTIONS[name]
        )


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict
) -> DataFrame:
    job_kwargs = {}
    for name in inspect.signature(job).parameters:
        if name == "spark":
            job_kwargs[name] = spark
        elif name == "sources":
            job_kwargs[name] = Sources.in_folder(spark, options["source_dir"])
        elif name == "settings":
            job_kwargs[name] = Settings(
                **{f.name: options[f.name] for f in fields(Settings)}
            )
        elif name.endswith(_FEED_SUFFIX):
            table = name.removesuffix(_FEED_SUFFIX)
            job_kwargs[name] = read_feed(
                spark, table, options[name], options["files_per_batch"]
            )
        elif name in options:
            job_kwargs[name] = options[name]
    return job(**job_kwargs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``, and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    result = _run_job(spark or create_session(), options["job"], options)
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show(truncate=40)
