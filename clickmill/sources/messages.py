"""Parse raw JSON messages into typed, validated rows. Works on both batch and streaming DataFrames.

A message is *readable* if its payload is a single JSON object, *well-formed* if every known key also has
the expected JSON type, and *storable* if it also meets the constraints of its table.

Per-field expressions are built as SQL strings so that Spark can parse a hundred or so in one call.
Building them as Column objects would add a second per query.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.formats import PATTERNS
from clickmill.functions.json_text import parse_object
from clickmill.functions.times import HOUR, to_micros, micros_between, parse_iso
from clickmill.model import EventKind, Field

# Messages delayed by at least this much are too late for real-time event-time aggregations.
MAX_LATENESS = HOUR


def _select_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Iterable[str], *exprs: str
) -> DataFrame:
    """Select ``passthrough_cols``, plus ``exprs`` wrapped in a generator to block predicate pushdown.

    Without the barrier, every filter would re-parse the payload, and a filter on many fields would take
    exponential time to plan.
    """
    return df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(exprs)})))"
    )


def parse(messages: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add ``sent``, a struct with one variant per key, or null if the message is unreadable.

    Variants preserve what a typed schema loses: the JSON type of each value, and whether a key was missing
    (SQL null) or explicitly null (variant null).
    """
    parsed_payload = parse_object(F.col("payload"), dict.fromkeys(keys, "variant"))
    return _select_with_pushdown_barrier(
        messages.withColumn("sent", parsed_payload), messages.columns, "sent"
    )


def _is_plain_text(field: Field) -> bool:
    """Return whether the field can be parsed as a string, which is much cheaper than a variant."""
    return (
        field.type in ("string", "timestamp")
        and field.format != "object"
        and field.default is None
    )


def _mistyped_key_sql(field: Field) -> str:
    value = f"sent.{field.key}"
    actual_type = f"schema_of_variant({value})"
    if field.format == "object":
        members = f"map_values(try_cast({value} AS map<string,variant>))"
        type_check = (
            f"forall({members}, member -> schema_of_variant(member) = 'STRING') IS TRUE"
        )
    elif field.type == "int":
        type_check = (
            f"{actual_type} = 'BIGINT' AND try_cast({value} AS int) IS NOT NULL"
        )
    elif field.is_fractional:
        type_check = (
            f"substring_index({actual_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        )
    else:
        type_check = f"{actual_type} = '{field.type.upper()}'"
    return f"IF({value} IS NULL OR is_variant_null({value}) OR {type_check}, NULL, '{field.key}')"


def _mistyped_keys(kind: EventKind) -> Column:
    """Return a comma-separated list of the known keys that have the wrong JSON type.

    Spark silently coerces any JSON value to a string, so the text fields are re-parsed as variants whenever
    the payload has a non-string, non-null value under a key where none is expected.
    """
    text_fields = [field for field in kind.message_fields if _is_plain_text(field)]
    variant_fields = [
        field for field in kind.message_fields if not _is_plain_text(field)
    ]
    non_string_regex = rf""":(?=\s*[^\s"n])(?<=["\s]:)(?<!"(?:{'|'.join(field.key for field in variant_fields)})":)"""
    variants = f"from_json(payload, '{', '.join(f'{field.key} variant' for field in text_fields)}')"
    text_checks = ", ".join(
        f"IF(sent.{field.key} IS NULL OR schema_of_variant(it.{field.key}) = 'STRING', NULL, '{field.key}')"
        for field in text_fields
    )
    return F.expr(
        f"""concat_ws(',',
        {', '.join(map(_mistyped_key_sql, variant_fields))},
        IF(payload RLIKE r'{non_string_regex}', transform(array({variants}), it -> array({text_checks}))[0], NULL))"""
    )


def _typed_value_sql(field: Field) -> str:
    value = f"sent.{field.key}"
    if field.format == "object":
        return f"to_json({value})"
    cast = f"try_cast({value} AS {field.type})"
    if not field.type.startswith("decimal"):
        return cast
    # Variants store numbers in scientific notation as doubles, so re-parse the payload to preserve precision.
    is_inexact = f"schema_of_variant({value}) = 'DOUBLE' AND abs(try_cast({value} AS double)) BETWEEN 1e-38 AND 1e38"
    return f"IF({is_inexact}, from_json(payload, '{field.key} {field.type}').{field.key}, {cast})"


def decode(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Add a typed column per known key, ``ts`` (null if the timestamp is invalid) and a ``well_formed`` flag.

    Also adds ``sent`` as in :func:`parse`, but with plain text fields as strings, and ``mistyped``, which lists
    the keys with the wrong JSON type.
    """
    field_types = {
        field.key: "string" if _is_plain_text(field) else "variant"
        for field in kind.message_fields
    }
    parsed_df = messages.withColumn("sent", parse_object(F.col("payload"), field_types))
    checked_df = parsed_df.withColumn("mistyped", _mistyped_keys(kind))
    text_cols = (
        f"sent.{field.key} AS {field.key}"
        for field in kind.message_fields
        if _is_plain_text(field)
    )
    decoded_df = _select_with_pushdown_barrier(
        checked_df, messages.columns, "sent", "mistyped", *text_cols
    ).selectExpr(
        "*",
        "sent IS NOT NULL AND mistyped = '' AS well_formed",
        *(
            f"{_typed_value_sql(field)} AS {field.key}"
            for field in kind.message_fields
            if not _is_plain_text(field)
        ),
    )
    return decoded_df.withColumn("ts", parse_iso("`timestamp`"))


def well_formed(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return the decoded messages whose known keys all have the expected JSON type."""
    return decode(messages, kind).filter("well_formed")


def rejection_reason(kind: EventKind) -> Column:
    """Return the reason a decoded message is excluded from real-time analytics, or null if it is accepted."""
    reason = F.when(F.col("sent").isNull(), "unreadable").when(
        ~F.col("well_formed"), "wrong type"
    )
    for name in kind.identity:
        reason = reason.when(F.coalesce(name, F.lit("")) == "", f"no {name}")
    return reason


def accepted(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return the decoded messages that are valid for real-time analytics. A null ``site_id`` defaults to 0."""
    valid_df = decode(messages, kind).filter(
        " AND ".join(["well_formed", *(f"{name} != ''" for name in kind.identity)])
    )
    return valid_df.withColumn("site_id", F.coalesce("site_id", F.lit(0)))


def is_late(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Check whether a message arrived ``max_lateness`` or more after its event time, regardless of other messages."""
    return micros_between("ts", "received_at") >= to_micros(max_lateness)


def _first_violation_sql(field: Field) -> str:
    """Build SQL that returns ``key:reason`` for the field's first constraint violation, or null if it has none."""
    is_missing = f"sent.{field.key} IS NULL"
    if not _is_plain_text(field):
        is_missing += f" OR is_variant_null(sent.{field.key})"
    checks = {"type": f"mistyped != '' AND find_in_set('{field.key}', mistyped) > 0"}
    if field.max_length:
        checks["length"] = f"length({field.key}) > {field.max_length}"
    if field.format in PATTERNS:
        checks["format"] = f"NOT {field.key} RLIKE r'{PATTERNS[field.format]}'"
    if field.type == "timestamp":
        checks["format"] = f"{field.name} IS NULL"
    if field.type.startswith("decimal"):
        checks["range"] = f"{field.name} IS NULL"
    missing_result = f"'{field.key}:missing'" if field.required else "NULL"
    cases = " ".join(
        f"WHEN {condition} THEN '{field.key}:{reason}'"
        for reason, condition in checks.items()
    )
    return f"CASE WHEN {is_missing} THEN {missing_result} {cases} END"


def _stored_value_sql(field: Field) -> str:
    if field.format == "uuid":
        return f"lower({field.name})"
    if field.default is None:
        return field.name
    default = f"CAST(parse_json('{field.default}') AS {field.type})"
    return f"IF(sent.{field.key} IS NULL, {default}, {field.name})"


def validate(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Add the target table's columns and a ``violations`` map to every message.

    ``violations`` maps each invalid key to its failure reason, and is empty for a storable message.
    Defaults apply only to missing keys: an explicit null, such as withheld consent, stays null.
    """
    field_checks = ", ".join(
        _first_violation_sql(field) for field in kind.message_fields
    )
    violations = f"map_filter(str_to_map(concat_ws(',', {field_checks})), (key, reason) -> reason IS NOT NULL)"
    validated_df = decode(messages, kind).selectExpr(
        *messages.columns,
        *(f"{_stored_value_sql(field)} AS {field.name}" for field in kind.fields),
        "received_at AS created_at",
        f"IF(sent IS NULL, map('payload', 'unreadable'), {violations}) AS violations",
    )
    return _select_with_pushdown_barrier(
        validated_df, messages.columns, *kind.columns, "violations"
    )


def is_storable() -> Column:
    """Check that a validated message has no constraint violations."""
    return F.size("violations") == 0


def storable(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return the messages that pass validation, with ``log_offset`` and the target table's columns."""
    return (
        validate(messages, kind)
        .filter(is_storable())
        .select("log_offset", *kind.columns)
    )
