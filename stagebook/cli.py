"""Run any query or job from the command line: ``stagebook <query> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import tempfile
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stagebook.plans.appending import append_validated
from stagebook.registry import QUERIES, Query
from stagebook.session import build_session
from stagebook.sources.books import Books, open_tables
from stagebook.sources.folders import LOCAL_SCRATCH_VARIABLE
from stagebook.sources.schemas import STORED_TABLES
from stagebook.sources.tables import read_table
from stagebook.sources.warehouse import save_to_catalog

MAX_DISPLAY_ROWS = 50

OPTION_HELP = {
    "target": "the folder to write to",
    "start": "first day of the period, as YYYY-MM-DD",
    "end": "last day of the period",
    "day": "day of the performances, as YYYY-MM-DD",
    "show": "only shows with this title",
    "company": "only producers with this label",
    "theater": "only hosts with this label",
    "price": "price of a seat",
    "k": "how many to list or form",
    "cutoff": "first day to predict; the model learns from the days before it",
    "months_per_step": "months to work out together; each is committed on its own",
    "paid_on": "the day on which appended tickets were paid; today if left out",
    "files_per_batch": "the most files of a table that one batch takes",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
}


def sql(spark: SparkSession, data_dir: str, *, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables."""
    open_tables(spark, data_dir).create_views()
    return spark.sql(statement)


def append(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    target: str,
    paid_on: date | None = None,
) -> DataFrame:
    """Validate one stored table from the data directory, append it to existing books and return the accepted rows."""
    books = Books(spark, target)
    table_spec = {spec.name: spec for spec in STORED_TABLES}[table]
    accepted = append_validated(
        books, table_spec, read_table(spark, data_dir, table_spec), paid_on
    )
    books.commit()
    return accepted


def bucket(
    spark: SparkSession, data_dir: str, *, database: str, buckets: int
) -> DataFrame:
    """Save the tables to the catalog, bucketed by ticket, so queries can read them as catalog:<database>."""
    save_to_catalog(spark, open_tables(spark, data_dir), database, buckets)
    return spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small directories in a set of books and list the directories no longer in use."""
    books = Books(spark, data_dir)
    if books.compact():
        books.commit()
    return spark.createDataFrame(
        [(folder,) for folder in books.unused_folders()], "unused_folder string"
    )


COMMANDS: dict[str, Query] = {
    **QUERIES,
    "sql": sql,
    "append": append,
    "bucket": bucket,
    "compact": compact,
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Query] = COMMANDS
) -> None:
    """Run a command, then show the first rows or write the full result to ``--output``."""
    options = vars(build_parser(commands).parse_args(argv))
    command, data_dir, output = (
        options.pop(name) for name in ("command", "data_dir", "output")
    )
    logging.basicConfig()
    logging.getLogger("stagebook").setLevel(logging.INFO)
    os.environ.setdefault(LOCAL_SCRATCH_VARIABLE, tempfile.gettempdir())
    result = commands[command](build_session(), data_dir, **options)
    if output is None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        result.write.parquet(output)


def build_parser(commands: Mapping[str, Query] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="stagebook", description="Reports and jobs for a network of theatres."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="a folder of <table>.parquet, or books that a job has written",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder as Parquet"
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Query) -> None:
    hints = get_type_hints(command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, name, hints[name], parameter.default)
        elif parameter.kind is parameter.VAR_KEYWORD:
            (kwargs_type,) = get_args(hints[name])
            for option, hint in get_type_hints(kwargs_type).items():
                _add_option(parser, option, hint, None)


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    if isinstance(hint, UnionType):
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        settings = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Sequence:
        settings = {"nargs": "+", "type": _ARG_PARSERS[get_args(hint)[0]]}
        default = " ".join(map(str, default))
    else:
        settings = {"type": _ARG_PARSERS[hint]}
    required = default is inspect.Parameter.empty
    help_text = OPTION_HELP.get(name, "") + (
        "" if required or default is None else f" (default: {default})"
    )
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **settings
    )


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Decimal: _parse_amount,
}
