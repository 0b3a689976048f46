"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from askmill.jobs import all_jobs, scores
from askmill.session import build_session
from askmill.sources.delimited import csv_options
from askmill.sources.forum import Source
from askmill.sources.scratch import tidy_scratch

_DEFAULT_SHOW_ROWS = 20
# Jobs that print a preview of their input before the result.
_PREVIEW_JOBS = {scores.daily_user_score: scores.union_post_scores}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    args = build_parser().parse_args(argv)
    source = Source(
        folder=args.source,
        locations=dict(args.table),
        format=args.format,
        options=dict(args.option),
        location_option=args.location_option,
        drop_anonymous=args.drop_anonymous,
    )
    run_command(args, source)


def run_command(args: argparse.Namespace, source: str | Source) -> None:
    """Run a job on ``source`` using arguments from a :func:`build_job_parser` parser, and print or save its result."""
    spark = SparkSession.getActiveSession() or build_session(
        f"askmill {args.command}", dict(args.conf)
    )
    with tidy_scratch(spark):
        try:
            result_df = args.job(spark, source, **_build_job_kwargs(args.job, args))
        except ValueError as error:
            raise SystemExit(f"askmill {args.command}: {error}") from error
        if args.save:
            write_options = csv_options("csv") if args.save_format == "csv" else {}
            result_df.write.save(args.save, args.save_format, **write_options)
            return
        num_rows = args.rows or max(_DEFAULT_SHOW_ROWS, getattr(args, "top", 0))
        if args.job in _PREVIEW_JOBS:
            _PREVIEW_JOBS[args.job](spark, source).show(num_rows, args.cell_width)
        result_df.show(num_rows, args.cell_width)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    return build_job_parser(
        "askmill",
        "Load, maintain and analyse forum posts.",
        all_jobs(),
        _build_input_parser(),
    )


def build_job_parser(
    prog: str,
    summary: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    input_parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each accepting input, result and job-specific options."""
    parser = argparse.ArgumentParser(prog=prog, description=summary)
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    parents = [input_parser, _build_result_parser()]
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=parents,
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        job_group = subparser.add_argument_group("parameters of this job")
        for parameter in _get_job_parameters(job):
            _add_option(
                job_group, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("input")
    group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder with questions.parquet, answers.parquet, ...",
    )
    _add_key_value_option(group, "--table", "location of a table that lies elsewhere")
    group.add_argument(
        "--format",
        default="parquet",
        help="of posts: parquet, json, csv, tsv, store, a connector",
    )
    _add_key_value_option(group, "--option", "option for the reader of posts")
    group.add_argument(
        "--location-option",
        default="path",
        help="a connector's option for a collection's name",
    )
    group.add_argument(
        "--drop-anonymous",
        action="store_true",
        help="leave ownerless posts out of the analysis",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("result")
    group.add_argument(
        "--rows",
        type=int,
        help=f"rows to print (default: {_DEFAULT_SHOW_ROWS}, or --top if that is more)",
    )
    group.add_argument(
        "--cell-width",
        type=int,
        default=60,
        help="characters to print of a cell, 0 for all",
    )
    group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    group.add_argument(
        "--save-format", default="parquet", help="format for --save (default: parquet)"
    )
    _add_key_value_option(parser, "--conf", "Spark setting")
    return parser


def _add_key_value_option(group, flag: str, help_text: str) -> None:
    group.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_option(group, name: str, annotation, default) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(group, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"nargs": "+", "type": typing.get_args(annotation)[0]}
    elif typing.get_origin(annotation) is Callable:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        kwargs = {"type": annotation}
    group.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_kwargs(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, object]:
    def get_value(name: str, annotation) -> object:
        if dataclasses.is_dataclass(annotation):
            return annotation(
                **{
                    field.name: getattr(args, field.name)
                    for field in dataclasses.fields(annotation)
                }
            )
        return getattr(args, name)

    return {
        parameter.name: get_value(parameter.name, parameter.annotation)
        for parameter in _get_job_parameters(job)
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value
