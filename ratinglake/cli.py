"""Command-line interface: one command per pipeline stage, plus ``run`` to run a job on a data folder."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratinglake.entities import ENTITIES, ENTITY_BY_NAME, Entity
from ratinglake.functions.text import STATE_NAMES
from ratinglake.functions.times import utc
from ratinglake.jobs import JOBS
from ratinglake.operators.shaping import ShapingRules
from ratinglake.plans.end_to_end import run_pipeline
from ratinglake.plans.erasure import Erasure
from ratinglake.plans.ingest import create_lake_consumer, start_consumers
from ratinglake.plans.loads import load_snapshot
from ratinglake.plans.maintenance import restore_table
from ratinglake.plans.publish import publish_lines
from ratinglake.plans.refresh import refresh_lake
from ratinglake.plans.repairs import replay_repairs
from ratinglake.plans.replication import replicate
from ratinglake.plans.reports import (
    REPORTED_ENTITIES,
    publish_reports,
    topics_to_reports,
)
from ratinglake.scratch import scratch_scope
from ratinglake.session import build_session
from ratinglake.sources.dataset import REPAIR_SCHEMA
from ratinglake.sources.entity_tables import EntityTable, open_entity_table
from ratinglake.sources.files import scan_lines
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import (
    FORMATS,
    MissingSnapshotError,
    SnapshotFiles,
    SnapshotFolder,
)
from ratinglake.sources.tables import Table
from ratinglake.sources.topics import FolderTopic, Topic, open_topic
from ratinglake.sources.warehouse import open_warehouse_table
from ratinglake.streaming.consumers import (
    BatchRejectingConsumer,
    Consumer,
    quarantine_table,
)
from ratinglake.streaming.replication import CapturingConsumer, Replica
from ratinglake.streaming.runner import await_all

log = logging.getLogger(__name__)

ARRAY_FORMAT = "json-array"


def _entity(name: str) -> Entity:
    if name not in ENTITY_BY_NAME:
        raise ArgumentTypeError(f"choose from {', '.join(ENTITY_BY_NAME)}")
    return ENTITY_BY_NAME[name]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


ARGUMENTS = {
    "entity": dict(type=_entity, help="business, review or user"),
    "job": dict(choices=JOBS, metavar="job", help="a name from the list command"),
    "statement": dict(help="Spark SQL over dim_business, fact_review and dim_user"),
    "--source": dict(required=True, help="a file, folder or pattern of source files"),
    "--sources": dict(
        required=True, help="a folder with the subfolders business, review and user"
    ),
    "--data": dict(required=True, help="a data folder"),
    "--topic": dict(required=True, help="a folder, or kafka://HOST:PORT/NAME"),
    "--brokers": dict(
        help="Kafka's HOST:PORT list; without it, the lake's topic folders are read"
    ),
    "--option": dict(
        type=_setting,
        action="append",
        default=[],
        help="NAME=VALUE for the topic's connector",
    ),
    "--table": dict(required=True, help="the table's folder"),
    "--feed": dict(required=True, help="the folder of the table's change feed"),
    "--replica": dict(required=True, help="the folder of the table's replica"),
    "--repairs": dict(
        required=True, help="Parquet files of corrected payloads, as in message_repairs"
    ),
    "--outcomes": dict(
        required=True, help="the folder for the record of what was repaired or erased"
    ),
    "--checkpoint": dict(
        required=True, help="the folder of this consumer's saved progress"
    ),
    "--quarantine": dict(required=True, help="the folder for what is set aside"),
    "--snapshots": dict(required=True, help="the folder of the table's snapshots"),
    "--format": dict(
        choices=[*FORMATS, ARRAY_FORMAT],
        default="json",
        help=f"{ARRAY_FORMAT} can only be read",
    ),
    "--time": dict(
        type=utc, required=True, help="an ISO time; UTC unless it has an offset"
    ),
    "--at": dict(
        type=utc,
        action="append",
        help="the job's run time or cutoff; repeat it for a job with several",
    ),
    "--target": dict(required=True, help="a folder, catalog:NAME or jdbc:URL#NAME"),
    "--append": dict(
        action="store_true", help="add to the target instead of replacing it"
    ),
    "--roll-back": dict(
        action="store_true", help="load the day even if the warehouse holds a later one"
    ),
    "--lake": dict(required=True, help="the lake's root folder"),
    "--root": dict(
        help="the lake to store the job's tables in; without it, a new one in the shared folder"
    ),
    "--interval": dict(
        help='keep running, with a batch every so often, such as "1 minute"'
    ),
    "--output": dict(
        help="a new folder for the whole result as Parquet; without it, the first rows are shown"
    ),
    "--reject-batches": dict(
        action="store_true",
        help="quarantine every delivery batch in which an id repeats",
    ),
    "--keep-state-codes": dict(
        action="store_true", help="store PA rather than Pennsylvania"
    ),
    "--keep-uncategorised": dict(
        action="store_true", help="store businesses that have no category list"
    ),
    "--real-friends": dict(
        action="store_true", help="don't count blanks and placeholders as friends"
    ),
}
_RULE_FLAGS = "--keep-state-codes --keep-uncategorised --real-friends"


def _build_rules(args: Namespace) -> ShapingRules:
    state_names = {} if args.keep_state_codes else STATE_NAMES
    return ShapingRules(
        state_names,
        require_category=not args.keep_uncategorised,
        raw_friend_tokens=not args.real_friends,
    )


def _open_snapshots(
    spark: SparkSession, args: Namespace
) -> SnapshotFolder | SnapshotFiles:
    if args.format == ARRAY_FORMAT:
        return SnapshotFiles(spark, args.snapshots, args.entity.full_schema)
    return SnapshotFolder(spark, args.snapshots, args.entity.full_schema, args.format)


def _open_lake_topic(lake: Lake, entity: Entity, args: Namespace) -> Topic:
    location = (
        f"kafka://{args.brokers}/{entity.topic}" if args.brokers else lake.topic(entity)
    )
    return open_topic(lake.spark, location, dict(args.option))


def _build_time_kwargs(job: Callable, times: list[datetime]) -> dict:
    """Build kwargs that bind ``times`` to the job's datetime, date or datetime sequence parameter."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation.startswith("Sequence[datetime]"):
            return {name: times}
        if parameter.annotation in ("datetime", "date") and len(times) == 1:
            return {
                name: times[0].date() if parameter.annotation == "date" else times[0]
            }
    raise SystemExit(f"{job.__name__} takes no {'further ' * (len(times) > 1)}--at.")


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record of the source files to a topic."""
    lines = scan_lines(spark, args.source, args.entity)
    publish_lines(
        lines,
        args.entity,
        open_topic(spark, args.topic, dict(args.option)),
        args.quarantine,
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic into a keyed table."""
    consumer_cls = BatchRejectingConsumer if args.reject_batches else Consumer
    consumer = consumer_cls(
        spark, args.entity, args.table, args.quarantine, _build_rules(args)
    )
    messages = open_topic(spark, args.topic, dict(args.option)).subscribe()
    await_all(consumer.start(messages, args.checkpoint, args.interval))


def consume_all(spark: SparkSession, args: Namespace) -> None:
    """Run a lake's three consumers concurrently."""
    lake = Lake(spark, args.lake)
    topics = {
        create_lake_consumer(lake, entity, _build_rules(args)): _open_lake_topic(
            lake, entity, args
        )
        for entity in ENTITIES
    }
    await_all(*start_consumers(lake, topics, args.interval))


def capture(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic, append the table's changes to a CDC feed, and sync a replica from that feed."""
    consumer = CapturingConsumer(
        spark, args.entity, args.table, args.quarantine, args.feed, _build_rules(args)
    )
    messages = open_topic(spark, args.topic, dict(args.option)).subscribe()
    replicate(
        consumer, messages, args.checkpoint, Replica(spark, args.replica, args.entity)
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish repaired messages from a consumer's quarantine to their topic, which must be folder-based."""
    topic = open_topic(spark, args.topic)
    if not isinstance(topic, FolderTopic):
        raise SystemExit("Repairs can be replayed only to a topic in a folder.")
    repairs = spark.read.schema(REPAIR_SCHEMA).parquet(args.repairs)
    _write_or_show(
        replay_repairs(
            repairs,
            args.entity,
            quarantine_table(spark, args.quarantine),
            topic,
            args.outcomes,
        ),
        args,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a keyed table as a snapshot labelled with the given time."""
    snapshots = SnapshotFolder(
        spark, args.snapshots, args.entity.full_schema, args.format
    )
    label = snapshots.export(
        open_entity_table(spark, args.table, args.entity).full_rows(), args.time
    )
    log.info("Exported snapshot %s.", label)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the latest snapshot at or before the given time into a warehouse table."""
    target = open_warehouse_table(spark, args.target)
    label = load_snapshot(
        _open_snapshots(spark, args), target, args.time, args.quarantine, args.append
    )
    log.info("Loaded snapshot %s.", label)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily batch: export a lake's keyed tables, clean them and overwrite its warehouse tables."""
    _write_or_show(
        refresh_lake(Lake(spark, args.lake), args.time, args.roll_back), args
    )


def flow(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline on source files and summarise the warehouse by state."""
    lines = {
        entity.name: scan_lines(spark, f"{args.sources}/{entity.name}", entity)
        for entity in ENTITIES
    }
    _write_or_show(
        run_pipeline(lines, Lake(spark, args.lake), args.time, _build_rules(args)), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish the sentiment, performance and trend reports from a lake's current warehouse tables."""
    _write_or_show(publish_reports(Lake(spark, args.lake)), args)


def report_live(spark: SparkSession, args: Namespace) -> None:
    """Ingest the business and review topics into a lake's warehouse, and publish its reports."""
    lake = Lake(spark, args.lake)
    streams = {
        entity.name: _open_lake_topic(lake, entity, args).subscribe()
        for entity in REPORTED_ENTITIES
    }
    _write_or_show(
        topics_to_reports(streams, lake, args.time, _build_rules(args)), args
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a keyed table from its latest snapshot and the messages sent since."""
    topic = open_topic(spark, args.topic, dict(args.option))
    restore_table(
        _open_snapshots(spark, args),
        topic,
        EntityTable(spark, args.table, args.entity),
        _build_rules(args),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table into a single folder to speed up reads."""
    open_entity_table(spark, args.table, args.entity).compact()


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted users from stored snapshots and their feed, and print the old folders that must be expired."""
    erasure = Erasure(spark, args.snapshots, args.feed, args.outcomes)
    if not any(table.is_written() for table in erasure.snapshots.tables()):
        raise FileNotFoundError(f"{args.snapshots} is no store of archived snapshots.")
    erasure.run()
    for folder in erasure.superseded_folders():
        print(folder)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table's superseded folders, which readers no longer use."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query a lake's warehouse."""
    Lake(spark, args.lake).register_warehouse()
    _write_or_show(spark.sql(args.statement), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a data folder."""
    job = JOBS[args.job]
    job_kwargs = {
        name: getattr(args, name)
        for name in ("root", "interval")
        if getattr(args, name)
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{unsupported.pop()}.")
    if args.at:
        job_kwargs |= _build_time_kwargs(job, args.at)
    _write_or_show(job(spark, args.data, **job_kwargs), args)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    publish: "entity --source --topic --quarantine --option",
    consume: f"entity --topic --table --checkpoint --quarantine --interval --option --reject-batches {_RULE_FLAGS}",
    consume_all: f"--lake --brokers --interval --option {_RULE_FLAGS}",
    capture: f"entity --topic --table --feed --replica --checkpoint --quarantine --option {_RULE_FLAGS}",
    replay: "entity --quarantine --repairs --topic --outcomes --output",
    export: "entity --table --snapshots --time --format",
    load: "entity --snapshots --target --time --quarantine --format --append",
    refresh: "--lake --time --roll-back --output",
    flow: f"--sources --lake --time --output {_RULE_FLAGS}",
    report: "--lake --output",
    report_live: f"--lake --time --brokers --option --output {_RULE_FLAGS}",
    restore: f"entity --snapshots --topic --table --format --option {_RULE_FLAGS}",
    compact: "entity --table",
    erase: "--snapshots --feed --outcomes",
    superseded: "--table",
    sql: "statement --lake --output",
    run: "job --data --root --at --interval --output",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ratinglake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="NAME=VALUE for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs.").set_defaults(command=None)
    for command, argument_names in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:<34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratinglake").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(build_session(settings=dict(args.conf)), args)
    except (MissingSnapshotError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
