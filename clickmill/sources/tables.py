"""Warehouse table definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickmill.model import CLICKS, EVENT_KINDS, MESSAGE_SCHEMA, SITE_SCHEMA

RAW = "raw_data"
PROCESSED = "processed_data"
ANALYTICS = "analytics"
NAMESPACES = (RAW, PROCESSED, ANALYTICS)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and key.

    ``partition`` is ``event_date`` or ``event_month``, an extra column derived from the ``time`` column.
    """

    namespace: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    time: str = "ts"

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, excluding the partition column."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, dropping extra columns and filling missing ones with null.

        The key columns are required, as is the time column if the table is partitioned.
        """
        input_cols = set(df.columns)
        if (
            missing_cols := {*self.key, *([self.time] if self.partition else [])}
            - input_cols
        ):
            raise ValueError(
                f"rows for {self.name} lack {', '.join(sorted(missing_cols))}"
            )
        return df.selectExpr(
            *(
                f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


class TableStore(Protocol):
    """A sink for streaming table updates: the warehouse or a relational database."""

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Insert the rows, one per key, whose key is not already in the table."""

    def upsert(self, table: Table, df: DataFrame, update: Sequence[str]) -> None:
        """Insert rows with new keys and overwrite the ``update`` columns of existing rows."""


EVENT_TABLES = {
    kind: Table(
        RAW,
        kind.table,
        kind.schema,
        (kind.unique_key,),
        "event_date" if kind is CLICKS else "event_month",
    )
    for kind in EVENT_KINDS
}
QUARANTINE_TABLES = {
    kind: Table(
        RAW,
        f"{kind.table}_quarantine",
        f"{MESSAGE_SCHEMA}, reason string",
        ("log_offset",),
    )
    for kind in EVENT_KINDS
}
LOAD_AUDIT_TABLES = {
    kind: Table(
        RAW,
        f"{kind.table}_loads",
        """first_offset bigint, last_offset bigint, messages bigint, quarantined bigint, skipped bigint,
        inserted bigint, loaded_at timestamp""",
        ("first_offset", "last_offset"),
    )
    for kind in EVENT_KINDS
}
CLICKS_BY_MONTH = Table(
    RAW,
    "clickstream_by_month",
    f"{CLICKS.schema}, event_date date",
    ("event_id",),
    "event_month",
)
QUARANTINED_FRAMES = Table(
    RAW,
    "clickstream_avro_quarantine",
    "log_offset bigint, status string, frame binary",
    ("log_offset",),
)

SITES = Table(PROCESSED, "websites", SITE_SCHEMA, ("site_id",))
QUARANTINED_SITES = Table(
    PROCESSED,
    "websites_quarantine",
    "line_no bigint, line string, reason string",
    ("line",),
)
USER_PROFILES = Table(
    PROCESSED,
    "user_profiles",
    """user_id string, email string, wallet_address string, country string, registration_date timestamp,
    first_seen timestamp, last_seen timestamp, total_sessions bigint, total_page_views bigint,
    total_time_spent bigint, conversion_count bigint, total_spent_usd decimal(25,2),
    preferred_sites array<bigint>, device_types array<string>, marketing_consent boolean, kyc_status string,
    risk_score double, created_at timestamp, updated_at timestamp""",
    ("user_id",),
)

REALTIME_METRICS = Table(
    ANALYTICS,
    "realtime_metrics",
    "ts timestamp, site_id bigint, metric_name string, metric_value double",
    ("ts", "site_id", "metric_name"),
    "event_date",
)

SESSION_WINDOWS = Table(
    ANALYTICS,
    "session_windows",
    """session_id string, first_at timestamp, last_at timestamp, events bigint, page_views bigint,
    duration_seconds double""",
    key=("session_id", "last_at"),
    partition="event_date",
    time="last_at",
)

_METRICS_SCHEMA = """window_start timestamp, window_end timestamp, site_id bigint, country string,
    device_type string, total_events bigint, unique_sessions bigint, unique_users bigint, page_views bigint,
    registrations bigint, conversions bigint, total_revenue_usd decimal(25,2), avg_session_duration double,
    avg_page_load_time double, bounce_rate double, conversion_rate double, origin string"""
_METRICS_KEY = ("window_start", "site_id", "country", "device_type")

# Keyed by grain in minutes. A stream updates the finest grain, rewriting only the affected date partitions.
METRICS_TABLES = {
    5: Table(
        ANALYTICS,
        "metrics_5min",
        _METRICS_SCHEMA,
        _METRICS_KEY,
        "event_date",
        "window_start",
    ),
    15: Table(ANALYTICS, "metrics_15min", _METRICS_SCHEMA, _METRICS_KEY),
    60: Table(ANALYTICS, "metrics_hourly", _METRICS_SCHEMA, _METRICS_KEY),
    1440: Table(ANALYTICS, "metrics_daily", _METRICS_SCHEMA, _METRICS_KEY),
}

LINEAGE = Table(
    ANALYTICS,
    "data_lineage",
    """source_table string, target_table string, transformation string, source_rows bigint,
    target_rows bigint, recorded_at timestamp""",
)

# Tables created with a new warehouse. Other tables are created by the first job that writes them.
CORE_TABLES = (
    *EVENT_TABLES.values(),
    *QUARANTINE_TABLES.values(),
    SITES,
    QUARANTINED_SITES,
    USER_PROFILES,
    REALTIME_METRICS,
    *METRICS_TABLES.values(),
    LINEAGE,
)
