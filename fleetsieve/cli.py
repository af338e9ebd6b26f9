"""The command line. Cluster settings come from `spark-submit` or `spark-defaults.conf`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame

from fleetsieve import plans
from fleetsieve.jobs.backfill import reprocess_log
from fleetsieve.jobs.compaction import compact
from fleetsieve.jobs.drills import run_validation
from fleetsieve.policy import Policy
from fleetsieve.session import get_session
from fleetsieve.sinks.database import Database
from fleetsieve.sinks.job_outputs import JobOutputs
from fleetsieve.sources.streams import Topic, stream_deliveries
from fleetsieve.sources.tables import read_parquet_with_schema
from fleetsieve.streaming.raw_jobs import start_archive
from fleetsieve.streaming.telemetry_job import TelemetryJob
from fleetsieve.streaming.triggers import CHECKPOINT_INTERVAL_S


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `fleetsieve.plans`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, query in members:
                if query.__module__ == module.name and not name.startswith("_"):
                    queries[name] = query
    return queries


def _stream(arguments: argparse.Namespace) -> None:
    """Run the telemetry job on a topic or folder."""
    job = TelemetryJob(
        get_session(),
        arguments.source,
        arguments.output,
        arguments.checkpoint,
        policy=_policy(arguments),
        by_partition=arguments.by_partition,
        wall_clock=arguments.wall_clock,
        database=arguments.database,
        database_only=arguments.database_only,
        dead_letter_topic=arguments.dead_letter_topic,
        source_options=dict(arguments.source_option),
    )
    if arguments.existing:
        job.import_rows(
            read_parquet_with_schema(job.spark, arguments.existing, "stored_events")
        )
    if arguments.once:
        job.catch_up()
    else:
        job.start_live(arguments.interval).awaitTermination()


def _archive(arguments: argparse.Namespace) -> None:
    """Archive raw messages from a topic or folder, partitioned by arrival hour, for backfills."""
    deliveries = stream_deliveries(
        get_session(), arguments.source, **dict(arguments.source_option)
    )
    interval_s = None if arguments.once else arguments.interval
    start_archive(
        deliveries, arguments.output, arguments.checkpoint, interval_s
    ).awaitTermination()


def _backfill(arguments: argparse.Namespace) -> None:
    """Run the telemetry job over a retained log in one batch."""
    locations = (arguments.source, arguments.output, arguments.existing)
    outputs = reprocess_log(
        get_session(), *locations, _policy(arguments), arguments.database
    )
    print(outputs.exposition(), end="")


def _compact(arguments: argparse.Namespace) -> None:
    """Write a compacted, verified copy of the target, partitioned by event date."""
    stored_events = read_parquet_with_schema(
        get_session(), arguments.source, "stored_events"
    )
    print(f"{compact(stored_events, arguments.output).count()} events compacted")


def _validate(arguments: argparse.Namespace) -> int:
    """Validate the job end to end on a log. Exits with 1 if a check fails."""
    deliveries = read_parquet_with_schema(get_session(), arguments.source, "deliveries")
    report = run_validation(deliveries, arguments.output)
    report.show(truncate=False)
    return 0 if report.filter("NOT passed").isEmpty() else 1


def _metrics(arguments: argparse.Namespace) -> None:
    """Print a job's counters, latencies and watermark lag in the Prometheus text format."""
    print(JobOutputs(get_session(), arguments.output).exposition(), end="")


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = get_named_queries()[arguments.name]
    writes_tables = arguments.output and "output" in inspect.signature(query).parameters
    query_kwargs = {"output": f"{arguments.output}/tables"} if writes_tables else {}
    result = query(get_session(), arguments.data, **query_kwargs)
    if arguments.output:
        result.write.parquet(f"{arguments.output}/result")
    else:
        result.show(truncate=60)


def _list(arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    """Explain what a named query returns and what it is for."""
    print(inspect.getdoc(get_named_queries()[arguments.name]))


def _policy(arguments: argparse.Namespace) -> Policy:
    return Policy(
        **{field.name: getattr(arguments, field.name) for field in fields(Policy)}
    )


def _topic(location: str) -> Topic:
    if topic := Topic.parse(location):
        return topic
    raise argparse.ArgumentTypeError("expected kafka://host:port/topic")


def _database(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text()))


def _option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(run: Callable, **required_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name, help_text in required_options.items():
            subparser.add_argument(f"--{name}", required=True, help=help_text)
        return subparser

    log_help = "Parquet deliveries"
    output_help = "the folder of the job's output tables"
    streaming_options = {
        "source": f"kafka://host:port/topic, or a folder of {log_help}",
        "checkpoint": "the folder for source position and state",
    }
    stream = add_command(_stream, output=output_help, **streaming_options)
    archive = add_command(
        _archive, output="the folder of the archive", **streaming_options
    )
    for job in (stream, archive):
        job.add_argument(
            "--once", action="store_true", help="stop when the source is caught up"
        )
        job.add_argument(
            "--interval", type=float, default=CHECKPOINT_INTERVAL_S, metavar="SECONDS"
        )
        job.add_argument(
            "--source-option",
            type=_option,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    stream.add_argument(
        "--by-partition", action="store_true", help="wait for lagging partitions"
    )
    stream.add_argument(
        "--database-only", action="store_true", help="keep no Parquet target"
    )
    stream.add_argument(
        "--wall-clock", action="store_true", help="follow the machine's clock"
    )
    stream.add_argument(
        "--dead-letter-topic", type=_topic, metavar="kafka://host:port/topic"
    )

    backfill = add_command(_backfill, source=log_help, output=output_help)
    for job in (stream, backfill):
        job.add_argument(
            "--existing", help="stored events to copy into the target first"
        )
        job.add_argument(
            "--database",
            type=_database,
            metavar="FILE",
            help="JSON settings of a database target",
        )
        for field in fields(Policy):
            job.add_argument(
                f"--{field.name.replace('_', '-')}", type=int, default=field.default
            )

    add_command(
        _compact,
        source="stored events, such as <output>/events",
        output="another folder",
    )
    add_command(_validate, source=log_help, output="an unused folder")
    add_command(_metrics, output=output_help)
    add_command(_list)
    query = add_command(_query, data="the folder that holds <table>.parquet")
    for command in (query, add_command(_describe)):
        command.add_argument(
            "name", choices=sorted(get_named_queries()), metavar="NAME"
        )
    query.add_argument(
        "--output", help="an unused folder for the result and any written tables"
    )
    return parser
