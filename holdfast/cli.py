"""Command-line interface to list jobs, run a single job, or run the full study on CSV files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from holdfast.plans import (
    exploration,
    features,
    ingest,
    modelling,
    quality,
    resampling,
    scores,
    similarity,
    streams,
    study,
    subscribers,
)
from holdfast.session import build_session
from holdfast.sources.tables import write_table

JOB_MODULES = (
    study,
    ingest,
    exploration,
    quality,
    features,
    resampling,
    similarity,
    modelling,
    scores,
    subscribers,
    streams,
)
PREVIEW_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if args.command == "study":
        result = study.run_study(build_session(args.master), args.csv, args.output)
    elif args.command == "study-by-header":
        column_lists = args.drop, args.numeric, args.prefer
        roles = study.ColumnRoles(args.id, args.label, *column_lists)
        spark = build_session(args.master)
        result = study.run_study_by_header(spark, args.csv, args.output, roles)
    else:
        job = discover_jobs().get(args.job)
        if job is None:
            parser.error(f"no job is called {args.job!r}; try 'list'")
        output_kwargs = {"output": args.output} if args.output else {}
        if output_kwargs and "output" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} stores nothing of its own; use --result to keep its rows"
            )
        result = job(build_session(args.master), args.data, **output_kwargs)
        if args.result:
            result = write_table(result, args.result)
    result.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that Spark is set to"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and what each does")

    run_parser = commands.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and models that the job stores"
    )
    run_parser.add_argument(
        "--result", help="new folder to write the job's rows to, as Parquet"
    )

    study_parser = commands.add_parser(
        "study", help="run the whole study on CSV exports"
    )
    header_parser = commands.add_parser(
        "study-by-header", help="run it on CSV files of any layout"
    )
    for subparser in (study_parser, header_parser):
        subparser.add_argument(
            "--csv", required=True, help="CSV file, folder or pattern"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for all tables and models"
        )
    header_parser.add_argument(
        "--id", required=True, help="header of the column that names a customer"
    )
    header_parser.add_argument(
        "--label", required=True, help="header of the column with 1 for churners"
    )
    for option, help_text in {
        "--drop": "columns that must not be features",
        "--numeric": "amounts in which some fields are not numbers",
        "--prefer": "features to keep first among correlated ones",
    }.items():
        header_parser.add_argument(
            option, nargs="*", default=[], metavar="HEADER", help=help_text
        )
    return parser
