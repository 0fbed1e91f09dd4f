"""Event table monitoring: row counts, freshness, null rates, and ingestion rate and latency."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from clickmill.model import EVENT_KINDS
from clickmill.operators.joins import union_all
from clickmill.operators.percentiles import exact_percentiles
from clickmill.sources.dataset import EXPORT_TIME, Dataset, EventTables

# The p95 latency from event time to ingestion time should stay below this threshold.
LATENCY_TARGET = 5 * SECOND


def _collect_table_metrics(
    tables: EventTables, metrics_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        metrics_fn(tables.events(kind).selectExpr(*kind.columns)).select(
            F.lit(kind.table).alias("table_name"), "*"
        )
        for kind in EVENT_KINDS
    )


def null_rate_profile(rows: DataFrame) -> DataFrame:
    """Compute the null count, empty string count and null rate for each column in a single pass."""

    def build_counts_sql(name: str, data_type: str) -> str:
        empty_count_sql = f"count_if({name} = '')" if data_type == "string" else "0L"
        return f"""struct('{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, {empty_count_sql} AS empty_count)"""

    profile = rows.selectExpr(
        f"array({', '.join(build_counts_sql(*column) for column in rows.dtypes)}) AS columns"
    )
    return profile.select(F.inline("columns")).withColumn(
        "null_rate", F.try_divide("null_count", "row_count")
    )


def run_null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty values in every column of the event tables."""
    return _collect_table_metrics(Dataset(spark, data_dir), null_rate_profile)


def table_health(
    tables: EventTables, as_of: datetime, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return each event table's row count, count of rows ingested within ``lookback``, and latest ingestion time."""
    agg_exprs = (
        F.count("*").alias("row_count"),
        F.count_if(F.col("created_at") >= F.lit(as_of - lookback)).alias("recent_rows"),
        F.max("created_at").alias("latest_record"),
    )
    return _collect_table_metrics(tables, lambda events: events.agg(*agg_exprs))


def run_table_health(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return row counts and freshness for the three event tables."""
    return table_health(Dataset(spark, data_dir), as_of)


def ingest_rate(
    events: DataFrame, as_of: datetime, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count rows ingested per minute within ``lookback``, newest first, regardless of event time."""
    return (
        events.filter(F.col("created_at") >= F.lit(as_of - lookback))
        .groupBy(period_start("created_at", MINUTE).alias("minute_start"))
        .agg(F.count("*").alias("events_processed"))
        .orderBy(F.desc("minute_start"))
    )


def run_ingest_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count clicks ingested per minute over the last ten minutes."""
    return ingest_rate(Dataset(spark, data_dir).clicks, as_of)


def ingest_latency(
    tables: EventTables, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Compute the exact p50, p95 and maximum ingestion latency per table and ingestion date."""
    day = utc_date("created_at").alias("day")
    latency = micros_between("ts", "created_at").alias("latency")
    latencies = _collect_table_metrics(
        tables, lambda events: events.select(day, latency)
    )
    percentiles = {"p50": 50, "p95": 95, "max": 100}
    return exact_percentiles(
        latencies, ["table_name", "day"], "latency", percentiles
    ).select(
        "table_name",
        "day",
        "row_count",
        *((F.col(name) / 1e6).alias(f"{name}_seconds") for name in percentiles),
        (F.col("p95") < to_micros(target)).alias("meets_target"),
    )


def run_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion latency against a p95 target of five seconds."""
    return ingest_latency(Dataset(spark, data_dir))
