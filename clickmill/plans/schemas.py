"""Avro schemas for the binary topics: define them, publish them and validate stored rows against them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.avro import AvroField, encoding_errors
from clickmill.functions.json_text import parse_string_map
from clickmill.functions.times import format_iso
from clickmill.model import (
    CLICKS,
    CONVERSIONS,
    EVENT_KINDS,
    REGISTRATIONS,
    EventKind,
    Field,
)
from clickmill.operators.joins import union_all
from clickmill.sources.dataset import Dataset
from clickmill.sources.folders import Folder, work_folder

SCHEMA_IDS = {CLICKS: 1, REGISTRATIONS: 2, CONVERSIONS: 3}

_RECORD_NAMES = {
    CLICKS: "Click",
    REGISTRATIONS: "Registration",
    CONVERSIONS: "Conversion",
}

# Fields that are nullable in the tables but required in Avro, in addition to those with a default.
_REQUIRED_FIELDS = {
    CLICKS: ("user_agent", "device_type", "page_load_time"),
    REGISTRATIONS: (),
    CONVERSIONS: ("funnel_stage", "time_to_convert"),
}

# Fields that appear in Avro records but are not stored in any table.
_AVRO_ONLY_FIELDS = {
    CLICKS: (),
    REGISTRATIONS: (AvroField("user_agent", "string", nullable=True),),
    CONVERSIONS: (
        AvroField("conversion_value_score", "float", nullable=True),
        AvroField("conversion_metadata", "map", nullable=True),
    ),
}


def _avro_type(field: Field) -> str:
    if field.format == "object":
        return "map"
    return (
        "float"
        if field.is_fractional
        else {"timestamp": "string", "bigint": "long"}.get(field.type, field.type)
    )


def get_avro_fields(kind: EventKind) -> list[AvroField]:
    """Return the Avro fields for an event kind. All fractional values, including amounts, use 32-bit floats."""
    non_nullable_keys = {*kind.message_defaults, *_REQUIRED_FIELDS[kind]}
    message_fields = (
        AvroField(
            field.key,
            _avro_type(field),
            not (field.required or field.key in non_nullable_keys),
            field.symbols,
        )
        for field in kind.message_fields
    )
    return [*message_fields, *_AVRO_ONLY_FIELDS[kind]]


def subject(kind: EventKind) -> str:
    """Return the schema registry subject for the topic's value schema."""
    return f"{kind.topic}-value"


def build_avro_schema_json(kind: EventKind) -> str:
    """Build the Avro record schema for an event kind as a JSON string."""

    def build_field_schema(field: AvroField) -> dict:
        avro_type = (
            {"type": "map", "values": "string"} if field.type == "map" else field.type
        )
        if field.symbols:
            avro_type = {
                "type": "enum",
                "name": field.name.title().replace("_", ""),
                "symbols": field.symbols,
            }
        if field.nullable:
            return {"name": field.name, "type": ["null", avro_type], "default": None}
        default = kind.message_defaults.get(field.name)
        return {"name": field.name, "type": avro_type} | (
            {"default": json.loads(default)} if default else {}
        )

    record = {"type": "record", "name": _RECORD_NAMES[kind], "namespace": "clickmill"}
    return json.dumps(
        record | {"fields": list(map(build_field_schema, get_avro_fields(kind)))},
        indent=2,
    )


def publish_schemas(registry: Folder) -> None:
    """Write ``<subject>/<version>.avsc`` for every topic. A new version is added only if the schema has changed."""
    for kind in EVENT_KINDS:
        subject_dir = registry.child(subject(kind)).create()
        schema_json = build_avro_schema_json(kind)
        if (
            not subject_dir.names()
            or _read_latest_schema(registry, kind) != schema_json
        ):
            subject_dir.write(
                f"{len(subject_dir.names()) + 1:04d}.avsc", schema_json.encode()
            )


def _read_latest_schema(registry: Folder, kind: EventKind) -> str:
    subject_dir = registry.child(subject(kind))
    return (
        registry.spark.read.text(
            subject_dir.child(subject_dir.names()[-1]).path, wholetext=True
        )
        .first()
        .value
    )


def read_published_fields(registry: Folder, kind: EventKind) -> list[AvroField]:
    """Read the fields of the subject's latest schema version."""

    def parse_field(name: str, declared_type: list | dict | str) -> AvroField:
        nullable = isinstance(declared_type, list)
        avro_type = declared_type[-1] if nullable else declared_type
        if isinstance(avro_type, str):
            return AvroField(name, avro_type, nullable)
        symbols = tuple(avro_type.get("symbols", ()))
        return AvroField(
            name, "string" if symbols else avro_type["type"], nullable, symbols
        )

    return [
        parse_field(entry["name"], entry["type"])
        for entry in json.loads(_read_latest_schema(registry, kind))["fields"]
    ]


def to_avro_values(events: DataFrame, fields: list[AvroField]) -> DataFrame:
    """Format event timestamps as ISO strings and parse JSON objects into maps, or null if parsing fails."""
    dtypes = dict(events.dtypes)
    json_cols = (
        field.name
        for field in fields
        if field.type == "map" and dtypes.get(field.name) == "string"
    )
    return events.withColumns(
        {
            "timestamp": format_iso("ts"),
            **{name: parse_string_map(F.col(name)) for name in json_cols},
        }
    )


def count_schema_violations(events: DataFrame, fields: list[AvroField]) -> DataFrame:
    """Return each field's type, nullability and the number of stored rows whose value cannot be encoded."""
    avro_values = to_avro_values(events, fields)
    field_stats = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.lit("enum" if field.symbols else field.type).alias("avro_type"),
            F.lit(field.nullable).alias("nullable"),
            F.count_if(
                encoding_errors([field]) != ""
                if field.name in avro_values.columns
                else F.lit(False)
            ).alias("unfit_rows"),
        )
        for field in fields
    )
    return avro_values.agg(F.array(*field_stats).alias("fields")).select(
        F.inline("fields")
    )


def run_publish_avro_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Avro schemas and count schema violations per field in the stored rows."""
    data = Dataset(spark, data_dir)
    registry = work_folder(spark, "schemas")
    publish_schemas(registry)
    reports = {
        subject(kind): count_schema_violations(
            data.events(kind), read_published_fields(registry, kind)
        )
        for kind in EVENT_KINDS
    }
    return union_all(
        report.select(F.lit(name).alias("subject"), "*")
        for name, report in reports.items()
    )
