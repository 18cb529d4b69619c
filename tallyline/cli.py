"""Command-line interface. Each public function in ``tallyline.commands`` is a subcommand.

A command's parameters become its options. A DataFrame parameter takes the path of the input table
of the same name, which is read and validated before the command runs. A dataclass parameter
expands to one option per field. An omitted run date defaults to today.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline import commands
from tallyline.analytics.user_days import Received
from tallyline.catalog import get_named_queries, get_public_functions
from tallyline.session import get_spark_session
from tallyline.sources.inputs import INPUT_SCHEMAS, read_input

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    **{
        name: {"metavar": "PATH", "help": f"Parquet file or folder of {name}"}
        for name in INPUT_SCHEMAS
    },
    "target": {"metavar": "PATH", "help": "where the result is stored"},
    "data": {
        "metavar": "PATH",
        "help": "folder that holds each input as <name>.parquet",
    },
    "landing": {"metavar": "PATH", "help": "folder in which files arrive"},
    "message_landing": {
        "metavar": "PATH",
        "help": "folder in which message files arrive",
    },
    "store": {"metavar": "PATH", "help": "the writable page store"},
    "folders": {
        "metavar": "PATH",
        "help": "absolute path or URI with one folder per collection",
    },
    "slices": {"metavar": "PATH", "help": "the slice table"},
    "run_date": {
        **_DATE_OPTION,
        "help": "the day after the last full one; by default today",
    },
    "cohort_date": {
        **_DATE_OPTION,
        "help": "first day of the cohort whose retention is shown",
    },
    "first": {**_DATE_OPTION, "help": "first day of the range"},
    "last": {**_DATE_OPTION, "help": "last day of the range"},
    "week": {**_DATE_OPTION, "help": "Monday of the week whose users are scored"},
    "cutoff": {**_DATE_OPTION, "help": "first day that the model does not learn from"},
    "loaded_since": {
        "type": datetime.fromisoformat,
        "help": "start of the rows not merged yet",
    },
    "resume_as": {"help": "work in monthly steps that a rerun under this name skips"},
    "template": {
        "help": "wording with the fields {date}, {dau}, {views}, {likes} and {ctr}"
    },
    "delivery": {"help": "name of the delivery; a name counts once"},
    "kind": {
        "choices": ["feed_actions", "message_actions"],
        "help": "which events these are",
    },
    "share": {"type": float, "help": "share of the users to keep"},
    "seed": {"type": int, "help": "the same seed draws the same users"},
    "buckets": {
        "type": int,
        "help": "number of hash folders; fixed when the table is created",
    },
    "every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running, looking this often",
    },
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in batches of so many files",
    },
    "received": {
        "type": Received,
        "metavar": "legacy|inbound",
        "help": "what received means",
    },
    "event_store": {"metavar": "PATH", "help": "the target of land-events"},
    "training_days": {
        "type": int,
        "help": "the weights are fitted on so many last days of views",
    },
    "connection": {
        "metavar": "FILE",
        "help": "JSON with the JDBC url, user, password and so on",
    },
    "sql": {"help": "the text of the query"},
    "split": {
        "nargs": 4,
        "metavar": ("COLUMN", "LOWER", "UPPER", "PARTS"),
        "help": "read in parallel",
    },
    "table": {"help": "name of the database table"},
    "collection": {"help": "name of the collection"},
    "site_prefix": {"metavar": "URL", "help": "scheme and host of the site"},
    "seasons": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "seasons to index",
    },
    "years": {"type": int, "nargs": "+", "help": "years whose box scores are wanted"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
}


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    parameters = []
    for parameter in inspect.signature(command).parameters.values():
        if is_dataclass(parameter.annotation):
            parameters += _get_parameters(parameter.annotation)
        elif parameter.name == "run_date" and parameter.default is parameter.empty:
            parameters.append(parameter.replace(default=date.today()))
        elif parameter.annotation is not SparkSession:
            parameters.append(parameter)
    return parameters


def _invoke_command(
    command: Callable, spark: SparkSession, parsed_args: dict
) -> object:
    def resolve_argument(name: str, annotation: type) -> object:
        if annotation is SparkSession:
            return spark
        if is_dataclass(annotation):
            return _invoke_command(annotation, spark, parsed_args)
        return (
            read_input(spark, parsed_args[name], name)
            if annotation is DataFrame
            else parsed_args[name]
        )

    parameters = inspect.signature(command).parameters
    return command(
        **{name: resolve_argument(name, p.annotation) for name, p in parameters.items()}
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tallyline", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in _get_parameters(command):
            flag = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(flag, **option_kwargs, **OPTIONS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parsed_args = vars(build_parser().parse_args(argv))
    command = parsed_args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    _invoke_command(
        command, get_spark_session(f"tallyline {command.__name__}"), parsed_args
    )
