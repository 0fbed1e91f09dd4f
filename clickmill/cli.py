"""Run queries, streams and warehouse maintenance from the command line."""

from __future__ import annotations

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from clickmill.catalog import discover_queries
from clickmill.model import CLICKS
from clickmill.plans import (
    dashboards,
    erasure,
    maintenance,
    rollups,
    schemas,
    scores,
    users,
)
from clickmill.plans.sessions import backfill_session_windows
from clickmill.plans.windows import backfill_events_per_minute
from clickmill.session import build_session
from clickmill.sources.database import Database
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.folders import Folder
from clickmill.sources.replay import ArchiveReplay
from clickmill.sources.tables import (
    CORE_TABLES,
    EVENT_TABLES,
    LOAD_AUDIT_TABLES,
    SESSION_WINDOWS,
    SITES,
)
from clickmill.sources.topics import FolderTopics, KafkaTopics, TopicSink
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming import (
    alerts,
    analytics,
    deduplication,
    export,
    ingest,
    sessions,
    signups,
    upserts,
    windows,
)
from clickmill.streaming.job import StreamJob


@dataclass(frozen=True)
class _StreamContext:
    """Resources shared by the streaming jobs of one command."""

    job: StreamJob
    warehouse: Warehouse
    topics: TopicSink

    @property
    def database(self) -> Database:
        return Database.configured(self.job.spark)


STREAMS: dict[str, Callable[[_StreamContext], None]] = {
    "ingest": lambda ctx: ingest.start_ingest(ctx.job, ctx.warehouse),
    "analytics": lambda ctx: analytics.start_analytics(ctx.job, ctx.topics),
    "export": lambda ctx: export.start_export(ctx.job, ctx.database, ctx.warehouse),
    "database-ingest": lambda ctx: export.start_database_loader(
        ctx.job, ctx.database, ctx.warehouse
    ),
    "database-metrics": lambda ctx: export.start_database_metrics(
        ctx.job, ctx.database, ctx.warehouse
    ),
    "events-per-minute": lambda ctx: windows.start_events_per_minute(
        ctx.job, ctx.warehouse
    ),
    "active-sessions": lambda ctx: windows.start_active_sessions(
        ctx.job, ctx.warehouse
    ),
    "session-windows": lambda ctx: sessions.start_session_windows(
        ctx.job, ctx.warehouse
    ),
    "metrics-upsert": lambda ctx: upserts.start_metrics_upsert(ctx.job, ctx.warehouse),
    "deduplicated-counts": lambda ctx: deduplication.start_deduplicated_counts(
        ctx.job, ctx.warehouse
    ),
    "signup-conversions": lambda ctx: signups.start_signup_conversions(
        ctx.job, ctx.warehouse
    ),
    "baseline-alerts": lambda ctx: alerts.start_baseline_alerts(ctx.job, ctx.warehouse),
}


def _refresh_profiles(
    tables: EventTables, warehouse: Warehouse, as_of: datetime
) -> None:
    users.upsert_profiles(
        warehouse, users.user_profiles(tables, scores.user_risk_score(tables)), as_of
    )


REFRESHES: dict[str, Callable[[EventTables, Warehouse, datetime], object]] = {
    "views": dashboards.refresh_views,
    "dashboards": dashboards.refresh_dashboards,
    "metrics": lambda tables, warehouse, _: rollups.refresh_metrics(tables, warehouse),
    "summaries": lambda tables, warehouse, _: maintenance.write_summaries(
        tables, warehouse
    ),
    "profiles": _refresh_profiles,
    "baselines": lambda tables, warehouse, as_of: alerts.store_baselines(
        warehouse, tables.clicks, as_of
    ),
    "past-minutes": lambda tables, warehouse, _: backfill_events_per_minute(
        tables.clicks, warehouse
    ),
    "past-sessions": lambda tables, warehouse, _: backfill_session_windows(
        tables.clicks, warehouse
    ),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _create_session(
    arguments: argparse.Namespace, defaults: dict[str, str] | None = None
) -> SparkSession:
    return build_session(arguments.master, {**(defaults or {}), **dict(arguments.conf)})


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    spark = _create_session(arguments, {"spark.sql.catalogImplementation": "hive"})
    return Warehouse(spark, arguments.warehouse, arguments.prefix)


def _list_command(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query_command(arguments: argparse.Namespace) -> None:
    """Run a built-in query on an exported dataset."""
    query = discover_queries()[arguments.name]
    use_as_of = arguments.as_of and "as_of" in inspect.signature(query).parameters
    result = query(
        _create_session(arguments),
        arguments.data,
        **({"as_of": arguments.as_of} if use_as_of else {}),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _init_command(arguments: argparse.Namespace) -> None:
    """Create the warehouse tables and optionally load sites and events from an exported dataset."""
    warehouse = _open_warehouse(arguments)
    maintenance.create_tables(warehouse)
    if arguments.data:
        dataset = Dataset(warehouse.spark, arguments.data)
        warehouse.insert_new(SITES, dataset.sites)
        maintenance.load_sites(warehouse, dataset.site_feed)
        maintenance.import_history(dataset, warehouse)
    if arguments.database:
        export.copy_to_database(warehouse, Database.configured(warehouse.spark))


def _open_topics(
    spark: SparkSession, arguments: argparse.Namespace
) -> KafkaTopics | FolderTopics:
    options = dict(arguments.topic_option)
    if arguments.kafka:
        return KafkaTopics(
            spark,
            arguments.kafka,
            options,
            arguments.start_offsets or "latest",
            arguments.batch_limit,
        )
    if arguments.start_offsets or arguments.batch_limit and not arguments.replay:
        raise SystemExit(
            "folder topics are read from their start; bound them with --topic-option maxFilesPerTrigger=N"
        )
    return FolderTopics(spark, arguments.topics, options)


def _stream_command(arguments: argparse.Namespace) -> None:
    """Run streaming jobs, continuously or until they have caught up."""
    warehouse = _open_warehouse(arguments)
    spark = warehouse.spark
    source = topics = _open_topics(spark, arguments)
    if arguments.replay:
        source = ArchiveReplay(
            Dataset(spark, arguments.replay),
            f"{arguments.checkpoints}/replay",
            arguments.batch_limit,
        )
    with StreamJob(
        spark,
        source,
        arguments.checkpoints,
        arguments.every,
        arguments.delay,
        arguments.close,
    ) as job:
        if arguments.every:
            signal.signal(signal.SIGTERM, lambda *_: job.request_stop())
        for name in arguments.jobs:
            STREAMS[name](_StreamContext(job, warehouse, topics))


def _refresh_command(arguments: argparse.Namespace) -> None:
    """Recompute derived tables from the events in the warehouse or the database."""
    warehouse = _open_warehouse(arguments)
    as_of = arguments.as_of or datetime.now(timezone.utc)
    tables = Database.configured(warehouse.spark) if arguments.database else warehouse
    for name in arguments.targets:
        REFRESHES[name](tables, warehouse, as_of)


def _print_retired_folders(warehouse: Warehouse) -> None:
    for folder in warehouse.retired_folders():
        print(folder)


def _expire_command(arguments: argparse.Namespace) -> None:
    """Remove clicks past the retention period from the warehouse and print unreferenced folders."""
    warehouse = _open_warehouse(arguments)
    as_of = arguments.as_of or datetime.now(timezone.utc)
    maintenance.apply_retention(warehouse, EVENT_TABLES[CLICKS], as_of, arguments.days)
    _print_retired_folders(warehouse)


def _erase_command(arguments: argparse.Namespace) -> None:
    """Erase users who refused data processing from the event tables and print unreferenced folders."""
    warehouse = _open_warehouse(arguments)
    erasure.erase_unconsented_users(warehouse)
    _print_retired_folders(warehouse)


def _compact_command(arguments: argparse.Namespace) -> None:
    """Compact the small files left by short streaming runs and print unreferenced folders."""
    warehouse = _open_warehouse(arguments)
    for table in (*CORE_TABLES, *LOAD_AUDIT_TABLES.values(), SESSION_WINDOWS):
        warehouse.compact(table)
    _print_retired_folders(warehouse)


def _schemas_command(arguments: argparse.Namespace) -> None:
    """Publish the Avro schema documents of the three topics."""
    schemas.publish_schemas(Folder(_create_session(arguments), arguments.registry))


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    spark_parser.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, metavar="DIR", help="where the tables are kept"
    )
    warehouse_parser.add_argument(
        "--prefix", default="", help="a prefix for the warehouse's namespaces"
    )
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        metavar="TIME",
        help="what counts as now, in ISO 8601",
    )

    parser = argparse.ArgumentParser(prog="clickmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_command)

    query = add_command("query", _query_command, spark_parser, as_of_parser)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, metavar="DIR", help="the export to read"
    )
    query.add_argument(
        "--output",
        metavar="DIR",
        help="write the result to this new folder instead of showing it",
    )

    init = add_command("init", _init_command, warehouse_parser)
    init.add_argument("--data", metavar="DIR", help="the export to start from")
    init.add_argument(
        "--database",
        action="store_true",
        help="also copy the sites and events to the database",
    )

    stream = add_command("stream", _stream_command, warehouse_parser)
    stream.add_argument("jobs", nargs="+", choices=STREAMS)
    stream.add_argument(
        "--checkpoints",
        required=True,
        metavar="DIR",
        help="where the jobs keep their progress",
    )
    stream.add_argument(
        "--replay", metavar="DIR", help="read the archived topics of an export instead"
    )
    stream.add_argument(
        "--start-offsets",
        metavar="WHERE",
        help="earliest, latest or JSON: where a new job begins",
    )
    stream.add_argument(
        "--batch-limit",
        type=int,
        metavar="MESSAGES",
        help="the most that a micro-batch takes",
    )
    stream.add_argument(
        "--delay",
        type=_seconds,
        default="60",
        metavar="SECONDS",
        help="how long a window waits",
    )
    stream.add_argument(
        "--topic-option",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help="an option of the source",
    )
    topics_group = stream.add_mutually_exclusive_group(required=True)
    topics_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that hold the topics"
    )
    topics_group.add_argument(
        "--topics", metavar="DIR", help="a folder that holds the topics"
    )
    trigger_group = stream.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, with a micro-batch this often",
    )
    trigger_group.add_argument(
        "--close",
        action="store_true",
        help="the topics have ended for good: close all windows",
    )

    refresh = add_command("refresh", _refresh_command, warehouse_parser, as_of_parser)
    refresh.add_argument("targets", nargs="+", choices=REFRESHES)
    refresh.add_argument(
        "--database", action="store_true", help="read the events from the database"
    )

    add_command("compact", _compact_command, warehouse_parser)
    add_command("erase", _erase_command, warehouse_parser)
    add_command("schemas", _schemas_command, spark_parser).add_argument(
        "--registry", required=True, metavar="DIR", help="where they go"
    )

    expire = add_command("expire", _expire_command, warehouse_parser, as_of_parser)
    expire.add_argument(
        "--days",
        type=int,
        default=maintenance.RETENTION_DAYS,
        help="how long clicks are kept",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
