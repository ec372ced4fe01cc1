"""Command-line interface. Each job's options are generated from its keyword parameters."""

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from gatehold.catalog import JOBS
from gatehold.runtime import build_session


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


# Mappings, such as JDBC credentials, are read from a file to keep them out of process listings.
_ARG_CONVERTERS = {
    int: int,
    float: float,
    str: str,
    dt.date: dt.date.fromisoformat,
    Mapping[str, str]: _read_json_file,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then print its first rows or write the full result as Parquet."""
    parsed = vars(_build_parser(jobs).parse_args(argv)).items()
    args = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parsed
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatehold").setLevel(logging.INFO)
    job = jobs[args["job"]]
    options = {}
    for parameter in _get_job_options(job):
        if dataclasses.is_dataclass(parameter.default):
            overrides = {field.name: args[field.name] for field in _fields(parameter)}
            options[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
        elif parameter.name in args:
            options[parameter.name] = args[parameter.name]
    result_df = job(build_session(), args["tables"], **options)
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(args["show"], truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatehold", description="Run a job on some tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("tables", help="the folder of input tables")
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in _get_job_options(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in _fields(parameter):
                    _add_option(
                        command,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _fields(parameter: inspect.Parameter) -> tuple[dataclasses.Field, ...]:
    return dataclasses.fields(parameter.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a CLI option, skipping types that can only be passed from Python."""
    origin, kwargs = typing.get_origin(arg_type), {}
    if origin in (types.UnionType, tuple):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif arg_type in _ARG_CONVERTERS:
        kwargs = {
            "type": _ARG_CONVERTERS[arg_type],
            "nargs": "+" if origin is tuple else None,
        }
    if kwargs:
        flag = "--" + name.replace("_", "-")
        command.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
