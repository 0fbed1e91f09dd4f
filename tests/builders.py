"""Builders for small test inputs. All people, addresses and wallets are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.model import (
    EVENT_KINDS,
    FRAME_SCHEMA,
    FRAUD_CASE_SCHEMA,
    MESSAGE_SCHEMA,
    SITE_SCHEMA,
)
from clickmill.sources.dataset import EXPORT_TIME

NOW = EXPORT_TIME

SCHEMAS = {
    **{kind.table: kind.schema for kind in EVENT_KINDS},
    **{kind.archive: MESSAGE_SCHEMA for kind in EVENT_KINDS},
    "websites": SITE_SCHEMA,
    "website_feed": f"line_no bigint, {SITE_SCHEMA}",
    "clickstream_avro": FRAME_SCHEMA,
    "fraud_cases": FRAUD_CASE_SCHEMA,
}


def at(**offset: float) -> datetime:
    return NOW + timedelta(**offset)


def uuid(seed: object) -> str:
    digest = hashlib.md5(str(seed).encode()).hexdigest()
    return "-".join(
        [digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]]
    )


def click(number: int, **changes: object) -> dict:
    return {
        "event_id": uuid(number),
        "session_id": uuid("session"),
        "ts": NOW,
        "event_type": "page_view",
        "page_type": "homepage",
        "page_url": "https://one.example/",
        "site_id": 1,
        "site_name": "One",
        "created_at": NOW,
        **changes,
    }


def registration(user_id: str, **changes: object) -> dict:
    return {
        "registration_id": uuid(user_id),
        "user_id": user_id,
        "ts": NOW,
        "email": f"{user_id}@mail.example",
        "site_id": 1,
        "created_at": NOW,
        **changes,
    }


def conversion(number: int, user_id: str, **changes: object) -> dict:
    return {
        "conversion_id": uuid(number),
        "user_id": user_id,
        "session_id": uuid("checkout"),
        "ts": NOW,
        "conversion_type": "presale_participate",
        "site_id": 1,
        "created_at": NOW,
        **changes,
    }


def site(site_id: int, **changes: object) -> dict:
    return {
        "site_id": site_id,
        "name": f"Site {site_id}",
        "domain": f"site{site_id}.example",
        **changes,
    }


def payload(event: dict, **raw_fields: str | None) -> str:
    """Serialize an event as a JSON payload. ``raw_fields`` overrides fields with raw JSON text; None omits a field."""
    fields = {
        key: json.dumps(value, default=float)
        for key, value in event.items()
        if key not in ("ts", "created_at")
    }
    fields = {**fields, "timestamp": json.dumps(event["ts"].isoformat()), **raw_fields}
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in fields.items() if text is not None
        )
        + "}"
    )


def message(offset: int, payload_text: str | None, received_at: datetime = NOW) -> dict:
    return {
        "log_offset": offset,
        "received_at": received_at,
        "message_key": None,
        "payload": payload_text,
    }


def _to_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: Iterable[dict | tuple], schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become null."""
    column_names = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(records, schema))


def messages(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of messages from payloads, with offsets starting at 0."""
    return frame(
        spark,
        (message(offset, text) for offset, text in enumerate(payloads)),
        MESSAGE_SCHEMA,
    )


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write an export as Parquet files. Tables that are not provided are written empty."""
    assert set(tables) <= set(SCHEMAS)
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
