"""Command-line interface. Run `python -m tillflow COMMAND --help` for details on each job."""

import argparse
import inspect
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillflow import storage
from tillflow.plans.catalog import discover_queries
from tillflow.plans.ingest import csv_files, topics
from tillflow.plans.orders.deployment import Shop, load_and_serve
from tillflow.plans.orders.service import PAIRING_STRATEGIES, open_averages_table
from tillflow.plans.text import counts, files, windows
from tillflow.records import LAYOUTS, PURCHASE, USER
from tillflow.session import get_session
from tillflow.sinks.audit import AuditLog, Deployment
from tillflow.sinks.base import new_write_id
from tillflow.sinks.console import ConsoleSink
from tillflow.sinks.jdbc import JdbcTable
from tillflow.sinks.keyed import list_superseded_folders
from tillflow.sinks.rejects import RejectedRowError
from tillflow.sources.tables import SCHEMAS
from tillflow.sources.topics import open_topic, stream_topics
from tillflow.streaming.job import Job, JobChangedError

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _seconds(text: str) -> timedelta:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError("must be above 0")
    return timedelta(seconds=float(text))


def _count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


INPUT_ARGS = {"--input": dict(required=True, help="file or folder to read")}
OUTPUT_ARGS = {
    "--output": dict(help="folder to write to; without it, results are printed")
}
BROKER_ARGS = {
    "--broker": dict(required=True, help="kafka://HOST:PORT, or a folder of topics")
}
STRICT_ARGS = {
    "--strict": dict(action="store_true", help="fail on a bad row, don't set it aside")
}
REJECTS_ARGS = {
    "--rejects": dict(help="folder for bad rows (default: a new work folder)"),
    **STRICT_ARGS,
}
STREAM_ARGS = {
    "--job-folder": dict(
        help="where progress is saved; give the same one again to resume"
    ),
    "--follow": dict(action="store_true", help="keep waiting for new input"),
    "--interval": dict(type=_seconds, help="seconds between batches while following"),
    "--batch-bytes": dict(
        type=_count, help="bytes of files per batch, where order doesn't matter"
    ),
    "--batch-rows": dict(
        type=_count, help="rows of each feed per batch, where it does"
    ),
}
# For jobs whose output includes tables in the job folder, which a work folder would not persist.
PERSISTENT_STREAM_ARGS = STREAM_ARGS | {
    "--job-folder": dict(
        required=True, help="holds progress and tables; reuse it to resume"
    )
}
KEEP_OPEN_ARGS = {
    "--keep-open": dict(
        action="store_true", help="more input will come, so don't close windows"
    )
}
TWO_FEED_ARGS = {
    **KEEP_OPEN_ARGS,
    "--max-feed-lag": dict(
        type=_seconds, help="seconds that a feed may be behind, at most"
    ),
}
SERVICE_ARGS = {
    **BROKER_ARGS,
    "--pairing": dict(
        choices=PAIRING_STRATEGIES, default="every", help="default: %(default)s"
    ),
    **TWO_FEED_ARGS,
    "--audit-log": dict(help="folder for audit records (default: in the job folder)"),
    "--jdbc-url": dict(
        help="database of the averages table (default: a table in the job folder)"
    ),
    "--jdbc-table": dict(default="averages", help="its name (default: %(default)s)"),
    "--jdbc-options": dict(
        type=Path, help="JSON file of JDBC options, such as user and password"
    ),
    **{
        f"--audit-{field.name.replace('_', '-')}": dict(
            type=field.type, default=field.default, help="constant of the audit records"
        )
        for field in fields(Deployment)
    },
    **PERSISTENT_STREAM_ARGS,
    **STRICT_ARGS,
}


def _job(spark: SparkSession, args: Arguments) -> Job:
    options = vars(args)
    folder = args.job_folder or storage.new_work_folder(spark, args.command)
    logger.info("Progress, state and tables are in %s", folder)
    job = Job(
        spark,
        folder,
        follow=args.follow,
        interval=args.interval,
        input_complete=not options.get("keep_open", False),
        max_feed_lag=options.get("max_feed_lag"),
        batch_rows=args.batch_rows,
        batch_bytes=args.batch_bytes,
        strict=options.get("strict", False),
    )
    job.pin(
        **{
            name: options[name]
            for name in ("command", "query", "topic")
            if name in options
        }
    )
    return job


def _create_text_job(spark: SparkSession, args: Arguments) -> Job:
    """Create a job that checkpoints in the output folder by default, so a rerun resumes it."""
    if args.output and not args.job_folder:
        args.job_folder = posixpath.join(args.output, f"_{args.command}")
    return _job(spark, args)


def _create_shop(spark: SparkSession, args: Arguments) -> Shop:
    job = _job(spark, args)
    constants = {
        field.name: getattr(args, f"audit_{field.name}") for field in fields(Deployment)
    }
    audit_log = AuditLog(
        spark, args.audit_log or job.output_path("audit"), Deployment(**constants)
    )
    if not args.jdbc_url:
        return Shop(job, args.broker, audit_log)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    table = JdbcTable(
        spark, args.jdbc_url, args.jdbc_table, SCHEMAS["averages"], ["uid"], options
    )
    return Shop(job, args.broker, audit_log, table)


def _save_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        print(", ".join(df.columns), flush=True)
        ConsoleSink(*df.columns).write(df, new_write_id())


def copy(spark: SparkSession, args: Arguments) -> None:
    """Copy text files line by line."""
    files.copy_files(spark, args.input, args.output)


def copy_feed(spark: SparkSession, args: Arguments) -> None:
    """Append the lines that land in a folder to the output."""
    files.copy_feed(_create_text_job(spark, args), args.input, args.output)


def filter_tokens(spark: SparkSession, args: Arguments) -> None:
    """Keep the comma-separated tokens that are words."""
    files.filter_tokens(spark, args.input, args.output)


def split_parity(spark: SparkSession, args: Arguments) -> None:
    """Route integers to an even and an odd folder."""
    files.split_by_parity(spark, args.input, args.output, args.rejects, args.strict)


def word_count(spark: SparkSession, args: Arguments) -> None:
    """Write a line's new count after every line."""
    counts.count_text_feed(_create_text_job(spark, args), args.input, args.output)


def every_fifth(spark: SparkSession, args: Arguments) -> None:
    """Write a line's total at every fifth occurrence."""
    job = _create_text_job(spark, args)
    counts.count_text_feed(job, args.input, args.output, args.every, args.keep_history)


def windowed_count(spark: SparkSession, args: Arguments) -> None:
    """Count each line per window of the wall clock."""
    windows.count_text_feed_per_window(
        _create_text_job(spark, args), args.input, args.output, args.window
    )


def rewrite_topic(spark: SparkSession, args: Arguments) -> None:
    """Mark a topic's messages as processed and publish them to another."""
    job = _job(spark, args)
    messages = stream_topics(spark, args.broker, args.source, max_bytes=job.max_bytes)
    target = open_topic(spark, args.broker, args.target)
    topics.rewrite_messages(job, messages, target)


def archive_topic(spark: SparkSession, args: Arguments) -> None:
    """Append a topic to a typed table in the job folder."""
    job = _job(spark, args)
    messages = stream_topics(spark, args.broker, args.topic, max_bytes=job.max_bytes)
    topics.archive_messages(job, messages, LAYOUTS[args.topic])


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Append the messages that can't be decoded to a table in the job folder."""
    job = _job(spark, args)
    messages = stream_topics(spark, args.broker, *LAYOUTS, max_bytes=job.max_bytes)
    topics.quarantine_messages(job, messages)


def load_users(spark: SparkSession, args: Arguments) -> None:
    """Publish user CSV files."""
    topic = open_topic(spark, args.broker, USER.topic)
    csv_files.load_user_files(spark, args.input, topic, args.rejects, args.strict)


def load_purchases(spark: SparkSession, args: Arguments) -> None:
    """Publish purchase CSV files."""
    topic = open_topic(spark, args.broker, PURCHASE.topic)
    csv_files.load_purchase_files(spark, args.input, topic, args.rejects, args.strict)


def serve_orders(spark: SparkSession, args: Arguments) -> None:
    """Turn the user and purchase topics into orders, audit records and averages."""
    _create_shop(spark, args).serve(args.pairing)


def deploy(spark: SparkSession, args: Arguments) -> None:
    """Run both loaders and the order service, then write or print a summary per buyer."""
    summary = load_and_serve(
        _create_shop(spark, args), args.users, args.purchases, args.pairing
    )
    if args.output:
        summary.write.parquet(args.output)
    else:
        ConsoleSink(*summary.columns).write(summary, new_write_id())


def export_averages(spark: SparkSession, args: Arguments) -> None:
    """Write the order service's current averages as plain Parquet, or print them."""
    table = open_averages_table(Job(spark, args.job_folder))
    if table.is_new():
        raise SystemExit(f"There are no averages in {args.job_folder}")
    _save_or_print(table.read(), args.output)


def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the folders of a stopped job's tables that are safe to remove. None is removed."""
    for base_path in (f"{args.job_folder}/state", f"{args.job_folder}/output"):
        for table in storage.list_visible_names(spark, base_path):
            for folder in list_superseded_folders(spark, f"{base_path}/{table}"):
                print(folder)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query over the stored tables, and write its result as Parquet or print it."""
    query_func = discover_queries()[args.query]
    parameters = inspect.signature(query_func).parameters
    options = {"job": _job(spark, args)} if "job" in parameters else {}
    if "strict" in parameters:
        options["strict"] = args.strict
    _save_or_print(query_func(spark, args.data, **options), args.output)


def _get_commands() -> dict[Callable[[SparkSession, Arguments], None], dict[str, dict]]:
    text_stream_args = INPUT_ARGS | OUTPUT_ARGS | STREAM_ARGS
    return {
        copy: INPUT_ARGS | OUTPUT_ARGS,
        copy_feed: text_stream_args,
        filter_tokens: INPUT_ARGS | OUTPUT_ARGS,
        split_parity: INPUT_ARGS
        | {"--output": dict(required=True, help="new folder")}
        | REJECTS_ARGS,
        word_count: text_stream_args,
        every_fifth: {
            **text_stream_args,
            "--every": dict(
                type=_count, default=counts.REPORT_EVERY, help="instead of 5"
            ),
            "--keep-history": dict(
                action="store_true", help="sum a retained list of values"
            ),
        },
        windowed_count: {
            **text_stream_args,
            **KEEP_OPEN_ARGS,
            "--window": dict(
                type=_seconds, default=windows.WINDOW, help="seconds (default: 20)"
            ),
        },
        rewrite_topic: {
            **BROKER_ARGS,
            "--source": dict(default=topics.REWRITE_FROM, help="default: %(default)s"),
            "--target": dict(default=topics.REWRITE_TO, help="default: %(default)s"),
            **STREAM_ARGS,
        },
        archive_topic: {
            **BROKER_ARGS,
            "--topic": dict(required=True, choices=LAYOUTS),
            **PERSISTENT_STREAM_ARGS,
            **STRICT_ARGS,
        },
        quarantine: BROKER_ARGS | PERSISTENT_STREAM_ARGS,
        load_users: INPUT_ARGS | BROKER_ARGS | REJECTS_ARGS,
        load_purchases: INPUT_ARGS | BROKER_ARGS | REJECTS_ARGS,
        serve_orders: SERVICE_ARGS,
        deploy: {
            "--users": dict(required=True, help="user CSV files"),
            "--purchases": dict(required=True, help="purchase CSV files"),
            **OUTPUT_ARGS,
            **SERVICE_ARGS,
        },
        export_averages: {"--job-folder": dict(required=True, help="the service's")}
        | OUTPUT_ARGS,
        list_superseded: {"--job-folder": dict(required=True)},
        query: {
            "query": dict(
                choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
            ),
            "--data": dict(required=True, help="folder of the stored tables"),
            **OUTPUT_ARGS,
            **STREAM_ARGS,
            **TWO_FEED_ARGS,
            **STRICT_ARGS,
        },
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _get_commands().items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        args.run(get_session(f"tillflow {args.command}"), args)
    except (AnalysisException, JobChangedError, RejectedRowError) as error:
        raise SystemExit(f"tillflow {args.command}: {error}") from error
