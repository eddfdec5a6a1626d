"""Command-line interface. Each job in the catalog is a subcommand whose arguments are the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from inspect import Parameter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import tallymill
from tallymill import folders, report
from tallymill.catalog import BATCH_JOBS, STREAM_JOBS, discover_queries
from tallymill.session import build_session
from tallymill.sinks.files import write_parquet
from tallymill.sources.inbox import Inbox
from tallymill.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    run_jobs(
        {"queries": list_queries, **BATCH_JOBS, **STREAM_JOBS},
        "tallymill",
        tallymill.__doc__,
        argv,
    )


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:36}{_get_job_summary(query)}")


def run_jobs(
    jobs: Mapping[str, Callable],
    program: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Expose ``jobs`` as subcommands and run the one selected by ``argv``."""
    parser = build_parser(jobs, program, description)
    options = parser.parse_args(argv)
    if (job := jobs[options.command]) is list_queries:
        return list_queries()
    try:
        with report.sent_to(None) if options.quiet else nullcontext():
            _run_job(
                build_session(options.master, {"spark.log.level": options.log_level}),
                job,
                options,
            )
    except (AnalysisException, FileExistsError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser(
    jobs: Mapping[str, Callable], program: str, description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_job_summary(job).replace("%", "%%"),
            description=_get_job_description(job),
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        if job is not list_queries:
            _add_run_options(subparser)
        if job in STREAM_JOBS.values():
            _add_stream_options(subparser)
    return parser


def _add_parameter(parser: argparse.ArgumentParser, parameter: Parameter) -> None:
    """Add a job parameter as a positional argument if required, otherwise as an option typed by its default."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.kind is Parameter.VAR_POSITIONAL:
        parser.add_argument(parameter.name, nargs="+")
    elif default is Parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        default_text = " ".join(map(str, default))
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help=f"default: {default_text}",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local[*]"
    )
    group.add_argument(
        "--log-level", default="ERROR", help="of Spark's own log; default: %(default)s"
    )
    group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    group.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows of the result to print; default: %(default)s",
    )
    group.add_argument(
        "--quiet", action="store_true", help="skip previews and schema reports"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--once",
        action="store_true",
        help="process the files that are there, then stop",
    )
    group.add_argument(
        "--interval",
        default="5 seconds",
        help="how often to look for files; default: %(default)s",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog N files at a time",
    )
    group.add_argument(
        "--parquet", action="store_true", help="the arriving files are Parquet"
    )
    group.add_argument(
        "--multiline",
        action="store_true",
        help="quoted text in well-formed CSV may span lines",
    )


def _run_job(spark: SparkSession, job: Callable, options: argparse.Namespace) -> None:
    if options.save:
        folders.require_path_absent(spark, options.save)
    if job in STREAM_JOBS.values():
        inbox = Inbox(
            options.inbox, options.parquet, options.files_per_batch, options.multiline
        )
        stream_job = _call_job(job, spark, {**vars(options), "inbox": inbox})
        result_df = (
            stream_job.catch_up()
            if options.once
            else _run_stream(stream_job, options.interval)
        )
    else:
        result_df = _call_job(job, spark, vars(options))
    if options.save:
        result_df = write_parquet(result_df, options.save)
    result_df.show(options.rows, truncate=False)


def _call_job(job: Callable, spark: SparkSession, options: dict):
    bound_args = inspect.signature(job).bind_partial(spark)
    bound_args.arguments.update(
        {
            parameter.name: options[parameter.name]
            for parameter in _get_job_parameters(job)
        }
    )
    return job(*bound_args.args, **bound_args.kwargs)


def _run_stream(job: StreamJob, interval: str) -> DataFrame:
    """Run a streaming job until SIGINT or SIGTERM, processing any pending input before stopping."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with job.running(interval) as query:
        while query.isActive and not stop_event.is_set():
            query.awaitTermination(timeout=1)
    return job.result()


def _get_job_parameters(job: Callable) -> list[Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).replace(":func:", "").replace("`", "")


def _get_job_summary(job: Callable) -> str:
    return _get_job_description(job).splitlines()[0]
