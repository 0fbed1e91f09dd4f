"""Warehouse maintenance: initialization, partitioning, retention and summary tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.json_text import to_json_record
from clickmill.functions.labels import is_purchase
from clickmill.functions.numbers import to_money, null_to_zero
from clickmill.functions.times import DAY, utc_date
from clickmill.model import (
    CLICKS,
    CONVERSIONS,
    EVENT_KINDS,
    REGISTRATIONS,
    SITE_FIELDS,
    EventKind,
)
from clickmill.operators.filters import before, filter_since
from clickmill.operators.joins import first_per_key
from clickmill.plans.traffic import hourly_metrics
from clickmill.session import run_in_parallel
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables
from clickmill.sources.tables import (
    CLICKS_BY_MONTH,
    CORE_TABLES,
    EVENT_TABLES,
    LINEAGE,
    QUARANTINED_SITES,
    SITES,
    Table,
)
from clickmill.sources.warehouse import Warehouse, get_affected_partitions

RETENTION_DAYS = 90


def create_tables(warehouse: Warehouse) -> None:
    """Create the three namespaces and their tables if they do not exist."""
    for table in CORE_TABLES:
        warehouse.create(table)


def import_history(
    tables: EventTables, warehouse: Warehouse, kinds: Iterable[EventKind] = EVENT_KINDS
) -> None:
    """Backfill historical events into the warehouse, skipping those whose unique key already exists."""

    def import_events(kind: EventKind) -> None:
        events = tables.events(kind)
        warehouse.take_over(EVENT_TABLES[kind], "import")
        if warehouse.partitions(EVENT_TABLES[kind]):
            events = events.join(warehouse.events(kind), kind.unique_key, "left_anti")
        warehouse.append(EVENT_TABLES[kind], events)

    run_in_parallel(warehouse.spark, [partial(import_events, kind) for kind in kinds])


def _site_validation_errors() -> Column:
    """Return a site record's validation errors as comma-separated ``column:reason`` pairs, empty if valid."""
    errors = []
    for field in SITE_FIELDS:
        if field.required:
            errors.append(F.when(F.col(field.name).isNull(), f"{field.name}:missing"))
        if field.max_length:
            errors.append(
                F.when(F.length(field.name) > field.max_length, f"{field.name}:length")
            )
    return F.concat_ws(",", *errors)


def load_sites(warehouse: Warehouse, feed: DataFrame) -> None:
    """Insert the first valid record in ``feed`` for each new site, and quarantine invalid records."""
    validated = feed.withColumns(
        {"reason": _site_validation_errors(), "line": to_json_record(*feed.columns)}
    )
    deduplicated = first_per_key(
        validated.filter("reason = ''"), ["site_id"], ["line_no"]
    )
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                warehouse.insert_new,
                QUARANTINED_SITES,
                validated.filter("reason != ''"),
            ),
            partial(warehouse.insert_new, SITES, deduplicated),
        ],
    )


def run_initialize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse, load the site feed, and return all sites, flagging new ones and duplicate domains."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    create_tables(warehouse)
    warehouse.append(SITES, dataset.sites)
    load_sites(warehouse, dataset.site_feed)
    sites = warehouse.sites
    existing_sites = dataset.sites.select("site_id", F.lit(True).alias("listed"))
    domain_counts = sites.groupBy("domain").agg(F.count("*").alias("holders"))
    return (
        sites.join(existing_sites, "site_id", "left")
        .join(domain_counts, "domain")
        .selectExpr(
            *sites.columns, "listed IS NULL AS is_new", "holders > 1 AS domain_clash"
        )
    )


def partition_by_month(clicks: DataFrame, warehouse: Warehouse) -> None:
    """Add ``event_date`` to the clicks and write them partitioned by month. Empty months have no partition."""
    warehouse.replace(CLICKS_BY_MONTH, clicks.withColumn("event_date", utc_date("ts")))


def run_partition_clickstream_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click history to monthly partitions and return daily statistics."""
    warehouse = Warehouse.temporary(spark)
    partition_by_month(Dataset(spark, data_dir).clicks, warehouse)
    return (
        warehouse.read(CLICKS_BY_MONTH)
        .groupBy("event_date", "event_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def apply_retention(
    warehouse: Warehouse, table: Table, as_of: datetime, days: int = RETENTION_DAYS
) -> None:
    """Delete rows older than ``days`` from a partitioned table.

    Fully expired partitions are emptied, and only the partition containing the cutoff is rewritten. The
    superseded files are then listed under :meth:`~Warehouse.retired_folders`.
    """
    cutoff = as_of - days * DAY
    df = warehouse.read(table)
    affected_partitions = get_affected_partitions(table, before(df, cutoff, table.time))
    if affected_partitions:
        retained_rows = filter_since(df, cutoff, table.time).filter(
            F.col(table.partition).isin(affected_partitions)
        )
        warehouse.replace(table, retained_rows, affected_partitions)


def run_apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to a copy of the click history and return deleted and retained row counts per day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_history(dataset, warehouse, [CLICKS])
    apply_retention(warehouse, EVENT_TABLES[CLICKS], as_of, days)
    original = dataset.clicks.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("rows_before")
    )
    retained = warehouse.clicks.groupBy("event_date").agg(
        F.count("*").alias("kept"), F.min("ts").alias("oldest_kept")
    )
    return original.join(retained, "event_date", "left").select(
        "event_date",
        "rows_before",
        null_to_zero("kept").alias("rows_after"),
        (F.col("rows_before") - null_to_zero("kept")).alias("rows_deleted"),
        "oldest_kept",
    )


@dataclass(frozen=True)
class SummaryStep:
    """A step that derives one analytics table from one event table."""

    source: EventKind
    target: str
    description: str
    build: Callable[[DataFrame], DataFrame]


def _registrations_per_day(registrations: DataFrame) -> DataFrame:
    return registrations.groupBy(utc_date("ts").alias("day"), "site_id").agg(
        F.count("*").alias("registrations")
    )


def _revenue_per_day(conversions: DataFrame) -> DataFrame:
    return (
        conversions.filter(is_purchase())
        .groupBy(utc_date("ts").alias("day"), "site_id")
        .agg(
            F.count("*").alias("purchases"),
            to_money(F.sum("amount_usd")).alias("revenue"),
        )
    )


SUMMARIES = (
    SummaryStep(
        CLICKS,
        "hourly_metrics",
        "Count sessions and visitors per hour and site",
        hourly_metrics,
    ),
    SummaryStep(
        REGISTRATIONS,
        "daily_registrations",
        "Count sign-ups per day and site",
        _registrations_per_day,
    ),
    SummaryStep(
        CONVERSIONS,
        "revenue_metrics",
        "Sum purchases and revenue per day and site",
        _revenue_per_day,
    ),
)


def write_summaries(
    tables: EventTables, warehouse: Warehouse, steps: Iterable[SummaryStep] = SUMMARIES
) -> None:
    """Overwrite each summary table and record its lineage after the write completes."""
    for step in steps:
        events = tables.events(step.source)
        summary = warehouse.snapshot(step.target, step.build(events))
        lineage_record = {
            "source_table": step.source.table,
            "target_table": step.target,
            "transformation": step.description,
            "source_rows": events.count(),
            "target_rows": summary.count(),
            "recorded_at": datetime.now(timezone.utc),
        }
        warehouse.insert_row(LINEAGE, lineage_record)


def run_summary_tables_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic, registration and revenue summary tables, and return their lineage."""
    warehouse = Warehouse.temporary(spark)
    write_summaries(Dataset(spark, data_dir), warehouse)
    return warehouse.read(LINEAGE).drop("recorded_at")
