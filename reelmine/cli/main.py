"""Argument parsing and subcommand dispatch.

Each parameter of a command function becomes a CLI option, required unless it has a default. Unknown or missing
options fail before Spark starts. Job metrics are printed as a single line of JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from reelmine.cli import models, streams, tables, text
from reelmine.plans.data import DataFolder
from reelmine.plans.index import get_plans_by_name, get_public_functions
from reelmine.session import build_session
from reelmine.sources.files import Location
from reelmine.sources.lines import read_lines
from reelmine.sources.streams import watch_lines

COMMANDS = {
    name.replace("_", "-"): command
    for name, command in get_public_functions(text, tables, models, streams).items()
}


def positive(value: str) -> int:
    """Parse a positive integer."""
    if int(value) < 1:
        raise argparse.ArgumentTypeError(f"{value} is less than 1")
    return int(value)


def share(value: str) -> float:
    """Parse a fraction between 0 and 1, inclusive."""
    if not 0 <= float(value) <= 1:
        raise argparse.ArgumentTypeError(f"{value} does not lie between 0 and 1")
    return float(value)


class Option(NamedTuple):
    """Defines how a CLI option is parsed and validated and, for paths, how it is opened."""

    help: str
    parse: Callable[[str], Any] = str
    open: Callable[[SparkSession, str], Any] | None = None
    choices: Sequence[Any] | None = None


OPTIONS = {
    "ratings": Option("text with user,movie,rating,seconds lines", open=read_lines),
    "genres": Option("text with movie,label,label,... lines", open=read_lines),
    "titles": Option("text with movie,title lines", open=read_lines),
    "scores": Option("text with user,score,score,... lines", open=read_lines),
    "baskets": Option("text with basket,movie,movie,... lines", open=read_lines),
    "edges": Option("text with 'src dst' lines", open=read_lines),
    "points": Option("text with x1,...,xd lines", open=read_lines),
    "centroids": Option("text with one start centroid per line", open=read_lines),
    "arrivals": Option(
        "folder in which the stream's text files arrive", open=watch_lines
    ),
    "data": Option("data folder with one NAME.parquet per table", open=DataFolder),
    "output": Option("folder to write to", open=Location),
    "table": Option("folder that the matching store command wrote", open=Location),
    "model": Option("folder that fit-centroids wrote", open=Location),
    "cost_log": Option(
        "folder of the log that every iteration's cost is appended to", open=Location
    ),
    "min_support": Option("least absolute support of a frequent set", positive),
    "one_in": Option("also require a support of one in this many baskets", positive),
    "max_size": Option("most movies in a set", positive),
    "damping": Option("share of a node's rank that follows its links", share),
    "iterations": Option("number of iterations", positive),
    "norm": Option(
        "1 for Manhattan, 2 for squared Euclidean distance", int, choices=(1, 2)
    ),
    "center": Option("what a centroid moves to", choices=("mean", "median")),
    "k": Option("number of clusters", positive),
    "kept_variance": Option(
        "share of the variance that the reduced points keep", share
    ),
    "dimensions": Option("coordinates per point", positive),
    "time_zone": Option("time zone in which a rating's year is taken"),
    "delivery": Option("name of the delivery; one that was applied before is skipped"),
    "interval": Option(
        "keep running with this pause, such as '1 minute', instead of ending when caught up"
    ),
    "resume": Option("go on from what an earlier run left in the output folder"),
    "name": Option("name of the query", choices=sorted(get_plans_by_name())),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="reelmine", allow_abbrev=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        for parameter in inspect.signature(function).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = OPTIONS[parameter.name]
    flag = (
        f"--{parameter.name.replace('_', '-')}"
        if len(parameter.name) > 1
        else f"-{parameter.name}"
    )
    if parameter.default is False:
        parser.add_argument(flag, action="store_true", help=option.help)
        return
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    parser.add_argument(
        flag, type=option.parse, choices=option.choices, help=option.help, **kwargs
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmine").setLevel(logging.INFO)

    spark = build_session(f"reelmine {command}")
    for name, value in args.items():
        if OPTIONS[name].open and value is not None:
            args[name] = OPTIONS[name].open(spark, value)
    print(json.dumps(COMMANDS[command](**args) or {}))
