"""Command-line interface. See ``python -m earshot --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import SparkSession

from earshot.functions.randomness import DEFAULT_SEED
from earshot.plans import jobs
from earshot.plans.end_to_end import run_recommender, store_splits
from earshot.session import build_session

CSV_COMMANDS = {"run": run_recommender, "split": store_splits}

# These options are passed as plain strings; all others are parsed as JSON.
TEXT_OPTIONS = ("output", "model", "auc_mode", "exclusion")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name:<30}{_get_docstring_summary(job)}")
        return

    if args.command == "job":
        job = jobs()[args.name]
        try:
            job_kwargs = {
                "data_dir": args.data,
                **_build_job_kwargs(job, dict(args.set)),
            }
        except (TypeError, ValueError) as error:
            parser.error(str(error))
    else:
        job = CSV_COMMANDS[args.command]
        arg_names = ("scrobbles_csv", "artists_csv", "output", "seed", "by_header")
        job_kwargs = {name: getattr(args, name) for name in arg_names}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    result = job(spark or build_session(args.master, dict(args.conf)), **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument("--conf", **assignment_kwargs, help="a Spark setting")
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead of showing it",
    )

    parser = argparse.ArgumentParser(
        prog="earshot", description="Recommendations from implicit feedback."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")
    for name, func in CSV_COMMANDS.items():
        command = subparsers.add_parser(
            name, parents=[common_parser], help=_get_docstring_summary(func)
        )
        command.add_argument(
            "--scrobbles",
            dest="scrobbles_csv",
            required=True,
            help="play-count CSV file or folder",
        )
        command.add_argument(
            "--artists",
            dest="artists_csv",
            required=True,
            help="catalog CSV file or folder",
        )
        command.add_argument(
            "--output", required=True, help="folder for everything that is stored"
        )
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        command.add_argument(
            "--by-header",
            action="store_true",
            help="find columns by name and not by position",
        )
    command = subparsers.add_parser(
        "job", parents=[common_parser], help="Run one job on a folder of tables."
    )
    command.add_argument("name", choices=sorted(jobs()), metavar="NAME")
    command.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the Parquet tables",
    )
    command.add_argument(
        "--set",
        **assignment_kwargs,
        help="an option of the job or a model setting, such as k=20 or alpha=5",
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_job_kwargs(job: Callable, raw_options: dict[str, str]) -> dict[str, Any]:
    """Build a job's keyword arguments, merging individual model settings into its ``settings`` argument."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    settings = defaults.pop("settings", None)
    setting_names = list(asdict(settings)) if settings else []
    valid_names = [*defaults, *setting_names]
    if unknown := sorted(set(raw_options) - set(valid_names)):
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]}; it takes: {', '.join(valid_names) or 'none'}"
        )
    options = {
        name: text if name in TEXT_OPTIONS else _parse_option_value(name, text)
        for name, text in raw_options.items()
    }
    if overrides := {
        name: options.pop(name) for name in setting_names if name in options
    }:
        options["settings"] = replace(settings, **overrides)
    return options


def _parse_option_value(name: str, text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        raise ValueError(f"{name} needs a number or JSON, not {text!r}") from None


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
