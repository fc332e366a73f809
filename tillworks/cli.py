"""Command-line interface to list jobs, run a batch job, or process a streaming job's backlog."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Any, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.registry import discover_batch_jobs
from tillworks.session import build_session
from tillworks.sources.feeds import Feed
from tillworks.sources.tables import read_table
from tillworks.streaming import carts, declines, payments, traffic, upserts
from tillworks.streaming.live import process_backlog

# The only text-file feed. Every other feed uses the schema of the table with the same name.
CARRIER_LINES = "carrier_lines"


class StreamJob(NamedTuple):
    """A streaming job with its input feeds and static tables, in argument order."""

    run: Callable[..., DataFrame]
    feeds: Sequence[str]
    tables: Sequence[str] = ()


STREAM_JOBS = {
    job.run.__name__: job
    for job in [
        StreamJob(traffic.hourly_counts, ["shop_events"]),
        StreamJob(traffic.sliding_category_views, ["shop_events"], ["products"]),
        StreamJob(traffic.device_sessions, ["shop_events"]),
        StreamJob(carts.abandoned_carts, ["shop_events"]),
        StreamJob(payments.unique_payments, ["payments"]),
        StreamJob(payments.purchase_payments, ["purchases", "payments"]),
        StreamJob(declines.decline_bursts, ["payments"]),
        StreamJob(upserts.current_accounts, ["account_updates"], ["accounts"]),
        StreamJob(upserts.parcel_status, [CARRIER_LINES]),
    ]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    run_job = _run_batch if options.command == "run" else _run_stream
    result_df = run_job(SparkSession.getActiveSession() or build_session(), options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    batch_parser = subparsers.add_parser("run", help="run a batch job")
    batch_parser.add_argument("job", choices=discover_batch_jobs(), metavar="JOB")
    batch_parser.add_argument(
        "--data", required=True, help="folder of the source tables"
    )
    batch_parser.add_argument(
        "--out", help="folder of the job's stored tables; reuse it to resume"
    )
    batch_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; dates are written 2024-01-31, and several values with commas",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="work through what has arrived since the last run"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream_parser.add_argument(
        "--feeds", required=True, help="folder with one landing folder per feed"
    )
    stream_parser.add_argument(
        "--data", help="folder of the source tables, if the job needs one"
    )
    stream_parser.add_argument(
        "--out", required=True, help="folder of the job's tables and checkpoints"
    )

    for subparser in (batch_parser, stream_parser):
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
    return parser


def _list_jobs() -> None:
    stream_jobs = {name: job.run for name, job in STREAM_JOBS.items()}
    for command, jobs in {"run": discover_batch_jobs(), "stream": stream_jobs}.items():
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        if (
            name not in parameters
            or parameters[name].default is inspect.Parameter.empty
        ):
            raise SystemExit(f"{options.job} has no parameter {name} to set")
        job_kwargs[name] = _parse_value(raw_value, parameters[name].annotation)
    if options.out:
        if "out_dir" not in parameters:
            raise SystemExit(
                f"{options.job} keeps no stored table; use --save to write its result"
            )
        job_kwargs["out_dir"] = options.out
    return job(spark, options.data, **job_kwargs)


def _parse_value(text: str, annotation: Any) -> Any:
    """Parse a command-line string according to a type annotation."""
    if isinstance(annotation, UnionType):
        return _parse_value(text, get_args(annotation)[0])
    if get_args(annotation):
        return tuple(
            _parse_value(part, get_args(annotation)[0]) for part in text.split(",")
        )
    return date.fromisoformat(text) if annotation is date else annotation(text)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAM_JOBS[options.job]
    if job.tables and not options.data:
        raise SystemExit(
            f"{options.job} reads {', '.join(job.tables)}, so it needs --data"
        )
    feeds = [_create_feed(spark, f"{options.feeds}/{name}", name) for name in job.feeds]
    static_dfs = (read_table(spark, options.data, name) for name in job.tables)
    return process_backlog(spark, job.run, feeds, options.out, *static_dfs)


def _create_feed(spark: SparkSession, path: str, name: str) -> Feed:
    return (
        Feed.of_lines(spark, path)
        if name == CARRIER_LINES
        else Feed.of_rows(spark, path, name)
    )
