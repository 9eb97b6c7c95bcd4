"""Command-line interface: build features from CSV exports or tables, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from duecourse import commands
from duecourse.catalog import JOBS
from duecourse.operators.month_windows import WindowPlan
from duecourse.schema import SchemaError
from duecourse.session import get_session
from duecourse.storage.folder import Folder
from duecourse.storage.runs import RunMismatchError
from duecourse.storage.scratch import temporary_steps

Commands = Mapping[str, Callable[..., DataFrame]]

COMMANDS: Commands = {
    "build_csv": commands.build_csv,
    "build_tables": commands.build_tables,
    "roll_windows": commands.roll_windows,
    "restate_dues": commands.restate_dues,
    "refresh_features": commands.refresh_features,
    "dues_known_at": commands.dues_known_at,
    "load_arrivals": commands.load_arrivals,
    **JOBS,
}


def main(argv: Sequence[str] | None = None, choices: Commands = COMMANDS) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser(choices)
    options = vars(parser.parse_args(argv))
    command = choices[options["command"]]
    _, *param_names = inspect.signature(command).parameters
    if "plan" in param_names:
        try:
            options["plan"] = WindowPlan(
                options["start"], options["windows"], options["months"]
            )
        except ValueError as error:
            parser.error(str(error))

    spark = get_session(options["master"])
    target = Folder(spark, options["save"]) if options["save"] else None
    if target and target.exists():
        parser.error(f"--save needs a new path, and {target.path} exists")
    try:
        with temporary_steps():
            result = command(spark, **{name: options[name] for name in param_names})
            (target.publish(result) if target else result).show(
                options["show"], truncate=40
            )
    except (SchemaError, RunMismatchError, AnalysisException) as error:
        parser.exit(1, f"duecourse: {error}\n")


def _build_parser(choices: Commands) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, if not that of spark-submit"
    )
    common.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    common.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="duecourse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in choices.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        defaults = {flag: default}
        if isinstance(default, WindowPlan):
            defaults = {
                "--start": default.start,
                "--windows": default.count,
                "--months": default.months,
            }
        for option, value in defaults.items():
            arg_type = date.fromisoformat if isinstance(value, date) else type(value)
            parser.add_argument(
                option, type=arg_type, default=value, help="default: %(default)s"
            )
