"""Strict JSON parsing and lossless JSON serialization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_object(text: Column, field_types: Mapping[str, str] | None = None) -> Column:
    """Parse ``text`` into a struct of ``field_types``, or a map if omitted; null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the text is parsed in an array between two
    sentinel objects. The sentinels contain the input's own hash, so the input cannot forge them.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    item_type = "map<string,variant>"
    if field_types is not None:
        item_type = f"struct<_seal: string, {', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"
    parsed = F.from_json(
        envelope, f"items array<{item_type}>, damage string", _STRICT_JSON_OPTIONS
    )

    def extract_payload(wrapper: Column) -> Column:
        items = F.when(
            wrapper["damage"].isNull() & (F.size(wrapper["items"]) == 3),
            wrapper["items"],
        )
        first_digest, last_digest = (
            items[position]["_seal"].cast("string") for position in (0, 2)
        )
        return F.when(
            (first_digest == last_digest) & (first_digest == digest), items[1]
        )

    # Bind the result to a lambda variable through a one-element array, so the text is parsed only once.
    return F.transform(F.array(parsed), extract_payload)[0]


def parse_string_map(text: Column) -> Column:
    """Parse ``text`` into a map; null unless it is exactly one JSON object with only string values."""

    def to_string_map(fields: Column) -> Column:
        all_strings = F.forall(
            F.map_values(fields),
            lambda value: F.schema_of_variant(value).eqNullSafe("STRING"),
        )
        return F.when(all_strings, fields.cast("map<string,string>"))

    return F.transform(F.array(parse_object(text)), to_string_map)[0]


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, with explicit nulls and full-precision timestamps."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def upsert_json_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Add ``fields`` to the JSON object in ``text``, replacing any of the same name.

    Unless a name conflicts, the original fields are preserved verbatim.
    """
    names = list(fields)
    retained_fields = F.map_filter(
        F.from_json(text, "map<string,variant>"), lambda key, _: ~key.isin(names)
    )
    may_conflict = F.lit(False)
    for name in names:
        may_conflict |= text.contains(f'"{name}"')
    updates_json = to_json_record(
        *(value.alias(name) for name, value in fields.items())
    )

    def append_fields(original: Column) -> Column:
        merged = F.concat(
            F.left(original, F.length(original) - 1),
            F.lit(","),
            F.substr(updates_json, F.lit(2)),
        )
        return F.when(original.contains('"'), merged).otherwise(updates_json)

    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.btrim(text, F.lit(" \t\r\n"))
    )
    # Spark cannot parse nested duplicate keys, so fall back to the raw text. New fields come last and take precedence.
    return F.when(
        may_conflict, append_fields(F.coalesce(F.to_json(retained_fields), trimmed))
    ).otherwise(append_fields(trimmed))
