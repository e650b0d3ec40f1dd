"""Run any job from the command line. Each job's options are generated from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillmark.jobs import Job, all_jobs
from tillmark.marts.tables import publish_marts
from tillmark.plans.build import SKIPPED
from tillmark.quality.checks import ERROR, MISSING
from tillmark.quality.quarantine import with_clean_feeds
from tillmark.session import build_session
from tillmark.sources.reader import Sources, open_sources
from tillmark.storage.workspace import checkpoint


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


# The argument parser for each supported type. Parameters of other types can only be set from Python.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_datetime,
    dict: json.loads,
}

# Columns that appear only in build, check and feed freshness reports.
_STATUS_REPORT_COLUMNS = {"failed_checks", "failures", "hours_silent"}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and print or write its result. The exit status is 1 if a check or a build failed."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    if options.get("publish_to") and not options["target"]:
        parser.error("--publish-to needs --target")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    job = jobs[options["job"]]
    if "source" in options:
        options["source"] = options["source"] or Sources.in_catalog(
            spark, options["database"]
        )
    if options.get("clean_feeds"):
        options["source"] = with_clean_feeds(
            open_sources(spark, options["source"]), options["clean_feeds"]
        )
    result = job(spark, **_build_job_arguments(job, options))
    if options.get("publish_to"):
        publish_marts(spark, options["target"], options["publish_to"])
    is_status_report = not _STATUS_REPORT_COLUMNS.isdisjoint(result.columns)
    if is_status_report:
        # Checkpoint so that reading the result again for the exit status does not rerun the checks.
        result = checkpoint(result)
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(options["show"], truncate=60)
    return int(
        is_status_report
        and not result.where(F.col("status").isin(ERROR, SKIPPED, MISSING)).isEmpty()
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Analytics for a business payments platform."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print without --output"
        )
        for parameter in _get_job_parameters(job):
            if parameter.name == "source":
                _add_source_options(subparser, only_folders=parameter.annotation is str)
            else:
                # Default `as_of` to the current time for scheduled runs.
                default = (
                    "now"
                    if parameter.name == "as_of" and parameter.default
                    else parameter.default
                )
                _add_option(subparser, parameter.name, parameter.annotation, default)
        if "target" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--publish-to",
                help="catalog database in which to name the target's marts",
            )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_source_options(parser: argparse.ArgumentParser, only_folders: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder that holds the raw tables")
    if not only_folders:
        source_group.add_argument(
            "--database", help="catalog database that holds the raw tables"
        )
        parser.add_argument(
            "--clean-feeds",
            help="target of a quarantine run, to read its clean feeds instead",
        )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )

    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif origin in (Sequence, tuple) and type_args[0] in _ARGUMENT_PARSERS:
        kwargs = {
            "type": _ARGUMENT_PARSERS[type_args[0]],
            "nargs": len(type_args) if origin is tuple else "+",
        }
    elif (origin or annotation) in _ARGUMENT_PARSERS:
        kwargs = {"type": _ARGUMENT_PARSERS[origin or annotation]}
    else:
        return
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=default,
        help=help_text,
        **kwargs,
    )


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            field_values = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            overrides = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in field_values.items()
            }
            arguments[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments
