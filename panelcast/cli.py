"""Command-line interface: ``python -m panelcast JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from panelcast import plans, streaming
from panelcast.errors import FeatureMismatchError, InputError
from panelcast.models.search import described_grids
from panelcast.session import build_session
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.schemas import OPTIONAL_COLUMNS, ColumnMapping
from panelcast.streaming.runner import Pace

JobRegistry = dict[str, Callable[..., DataFrame]]

USER_ERRORS = (InputError, FeatureMismatchError, FileExistsError, FileNotFoundError)
CLI_OPTION_TYPES = (int, float, date, tuple)
GRIDS_HELP = (
    'named models and their MLlib parameters, e.g. {"deep": {"maxDepth": [4, 6]}, '
    '"line": {"kind": "linear", "regParam": [0, 1]}}'
)


def get_sales_jobs() -> JobRegistry:
    """Return all sales jobs, keyed by name."""
    return discover_jobs(
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> JobRegistry:
    """Find the public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> int:
    """Run the selected job, print the first rows of its result and return the exit code."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    try:
        job_kwargs = _build_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    try:
        spark = build_session(args.master)
        if getattr(args, "grids", None) is not None:
            job_kwargs["models"] = described_grids(args.grids, job_kwargs["settings"])
        result_df = args.job(spark, args.data_dir, **job_kwargs)
        if args.save:
            result_df = files.write_table(result_df, args.save)
        result_df.show(args.rows, truncate=40)
    except USER_ERRORS as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "panelcast", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((offered or get_sales_jobs()).items()):
        docstring = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        if "out_dir" in job_params:
            command.add_argument(
                "--out-dir", required=True, help="the folder that the job fills"
            )
        if "pace" in job_params:
            command.add_argument(
                "--every", help="keep running at an interval, e.g. '5 minutes'"
            )
            command.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
        if "model" in job_params:
            command.add_argument(
                "--model", help="the name or path of the saved model to use"
            )
        if "models" in job_params:
            command.add_argument(
                "--grids", type=json.loads, metavar="JSON", help=GRIDS_HELP
            )
        if "columns" in job_params:
            group = command.add_argument_group("columns of your files")
            group.add_argument(
                "--rename", nargs="+", type=_pair, default=[], metavar="OURS=YOURS"
            )
            group.add_argument(
                "--waive", nargs="+", choices=OPTIONAL_COLUMNS, default=[]
            )
        if "settings" in job_params:
            _add_options(command, "settings", asdict(DEFAULTS))
        _add_options(command, "options of this job", _get_job_defaults(job))
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form date=sold_on")
    return key, value


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the job's parameter defaults that can be exposed as CLI options."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, CLI_OPTION_TYPES)
    }


def _add_options(
    command: argparse.ArgumentParser, title: str, defaults: dict[str, Any]
) -> None:
    group = command.add_argument_group(title)
    for name, default in defaults.items():
        if isinstance(default, bool):
            kwargs = {"action": "store_true"}
        elif isinstance(default, tuple):
            kwargs = {"type": type(default[0]), "nargs": "+"}
        else:
            kwargs = {
                "type": (
                    date.fromisoformat if isinstance(default, date) else type(default)
                )
            }
        flag = "--" + name.replace("_", "-")
        group.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    arg_values = {
        k: tuple(v) if isinstance(v, list) else v for k, v in vars(args).items()
    }
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {name: arg_values[name] for name in _get_job_defaults(args.job)}
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = args.out_dir
    if "pace" in job_params:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    if "model" in job_params:
        job_kwargs["model"] = args.model
    if "columns" in job_params:
        job_kwargs["columns"] = ColumnMapping(dict(args.rename), arg_values["waive"])
    if "settings" in job_params:
        job_kwargs["settings"] = Settings(
            **{name: arg_values[name] for name in asdict(DEFAULTS)}
        )
    return job_kwargs
