"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lakesteward.registry import JOBS
from lakesteward.session import build_session
from lakesteward.sources.scratch import cleanup_scratch
from lakesteward.sources.warehouse import JdbcWarehouse
from lakesteward.sources.workspace import Workspace
from lakesteward.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 20

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job, then show the first rows or write the full result."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(args.master)
    job = jobs[args.job]
    try:
        result_df = job(spark, args.data_dir, **_build_job_arguments(spark, job, args))
        if args.output:
            result_df.write.save(args.output, args.output_format)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    finally:
        cleanup_scratch(spark)


def build_parser(jobs: Jobs = JOBS) -> ArgumentParser:
    """Build the argument parser from job signatures so that options stay in sync with them."""
    parser = ArgumentParser(
        prog="lakesteward", description="Governed analytics as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "data_dir",
            help="folder with one <table>.parquet per input table, or schema:<name>",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--output", help="a new folder for the whole result")
        subparser.add_argument(
            "--output-format", default="parquet", help="default: parquet"
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    match parameter.name:
        case "workspace":
            parser.add_argument(
                "--workspace", help="schema that keeps what the job stores"
            )
            parser.add_argument("--location", help="folder of that schema's tables")
        case "lake":
            parser.add_argument("--lake", help="schema of the published lake tables")
            parser.add_argument(
                "--lake-location", help="folder of that schema's tables"
            )
        case "warehouse":
            parser.add_argument(
                "--warehouse", help="JDBC URL of the database with the facts"
            )
            parser.add_argument(
                "--warehouse-schema", default="public", help="default: public"
            )
            parser.add_argument(
                "--warehouse-options",
                type=_read_json_file,
                help="JSON file with further JDBC options",
            )
            parser.add_argument(
                "--exact-text",
                action="store_true",
                help="the database heeds case and trailing spaces, so it may compare text",
            )
        case "pace":
            parser.add_argument(
                "--interval", help="keep running, e.g. every '5 minutes'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
        case name:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a type annotation. Mappings are parsed as JSON."""
    origin = get_origin(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(get_args(annotation)[0])
    if origin is Sequence:
        return {**_get_argparse_kwargs(get_args(annotation)[0]), "nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _build_job_arguments(
    spark: SparkSession, job: Callable[..., DataFrame], args: Namespace
) -> dict[str, Any]:
    def resolve_argument(name: str) -> Any:
        match name:
            case "workspace" if args.workspace:
                return Workspace(spark, args.workspace, args.location)
            case "lake" if args.lake:
                return Workspace(spark, args.lake, args.lake_location)
            case "warehouse" if args.warehouse:
                return JdbcWarehouse(
                    spark,
                    args.warehouse,
                    args.warehouse_schema,
                    args.warehouse_options,
                    exact_text=args.exact_text,
                )
            case "pace":
                return TriggerConfig(args.interval, args.files_per_batch)
        return getattr(args, name)

    return {
        parameter.name: resolve_argument(parameter.name)
        for parameter in _get_job_parameters(job)
    }


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())
