"""Command-line interface for listing jobs and running batch or streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from splitline.catalog import Job, get_batch_jobs, get_streaming_jobs
from splitline.session import build_session
from splitline.sources.sinks import resolve_output_folder, write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_batch_jobs().items():
            print(
                f"{name}({', '.join(_get_job_parameters(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
            )
    elif args.command == "watch":
        get_streaming_jobs()[args.job](
            _create_session(args), args.data, args.out
        ).start(args.every).awaitTermination()
    else:
        try:
            options = _parse_job_options(get_batch_jobs()[args.job], args.set, args.out)
        except ValueError as error:
            parser.error(str(error))
        spark = _create_session(args)
        result = get_batch_jobs()[args.job](spark, args.data, **options)
        if args.out:
            write_table(
                result, resolve_output_folder(spark, args.data, args.out), args.job
            )
        else:
            result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="splitline", description="Race-timing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs with their parameters")

    run_parser = subparsers.add_parser("run", help="run a job to its end")
    run_parser.add_argument("job", choices=get_batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--out",
        help="folder for JOB.parquet and all else that the job writes; without it, rows are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    watch_parser = subparsers.add_parser("watch", help="keep a streaming job going")
    watch_parser.add_argument("job", choices=get_streaming_jobs())
    watch_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    watch_parser.add_argument(
        "--every", default="10 seconds", help="time between micro-batches"
    )

    for subparser in (run_parser, watch_parser):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_options(
    job: Job, assignments: Sequence[str], out_dir: str | None
) -> dict[str, object]:
    """Build keyword arguments for `job`. String parameters are passed as is; all others are parsed as JSON."""
    parameters = _get_job_parameters(job)
    options: dict[str, object] = {"out_dir": out_dir} if "out_dir" in parameters else {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        options[name] = (
            value
            if parameters[name].annotation in ("str", "str | None")
            else json.loads(value)
        )
    return options
