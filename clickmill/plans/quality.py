"""Data quality checks on topic messages: required fields, constraints, rules, duplicate keys and delivery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.formats import has_format
from clickmill.functions.times import HOUR, period_start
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
from clickmill.sources.messages import (
    MAX_LATENESS,
    is_late,
    is_storable,
    parse,
    storable,
    validate,
    well_formed,
)

# Fields that producers are required to send on each topic.
REQUIRED_FIELDS = {
    CLICKS: ("event_id", "session_id", "timestamp", "event_type"),
    REGISTRATIONS: ("registration_id", "user_id", "email", "timestamp"),
    CONVERSIONS: ("conversion_id", "user_id", "timestamp", "conversion_type"),
}


def check_all_topics(
    dataset: Dataset, check: Callable[[DataFrame, EventKind], DataFrame]
) -> DataFrame:
    """Apply ``check`` to the messages of all three topics and union the results with a ``topic`` column."""
    return union_all(
        check(dataset.messages(kind), kind).select(
            F.lit(kind.topic).alias("topic"), "*"
        )
        for kind in EVENT_KINDS
    )


def required_field_check(messages: DataFrame, kind: EventKind) -> DataFrame:
    """For each required field, count the parseable messages that omit it and those that set it to null."""
    field_counts_sql = ", ".join(
        f"""struct('{key}' AS field,
            count_if(sent IS NOT NULL AND sent.{key} IS NULL) AS absent_count,
            count_if(is_variant_null(sent.{key})) AS null_count)"""
        for key in REQUIRED_FIELDS[kind]
    )
    return (
        parse(messages, REQUIRED_FIELDS[kind])
        .selectExpr(
            "count(*) AS messages",
            "count_if(sent IS NULL) AS unreadable",
            f"array({field_counts_sql}) AS per_key",
        )
        .select("*", F.inline("per_key"))
        .select("field", "messages", "unreadable", "absent_count", "null_count")
    )


def run_required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and null required fields for each topic."""
    return check_all_topics(Dataset(spark, data_dir), required_field_check)


def constraint_violations(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return one row per message and field that violates a table constraint, with the reason."""
    return validate(messages, kind).select(
        "log_offset", F.explode("violations").alias("field", "reason")
    )


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level constraint violations for each rejected message."""
    return check_all_topics(Dataset(spark, data_dir), constraint_violations)


def _rule_violation(field: Field) -> Column | None:
    """Return a column naming the violated rule, or ``None`` if the field has no rule. Missing values pass."""
    value = F.col(field.key)
    if field.symbols:
        return F.when(~value.isin(*field.symbols), "enum")
    if field.type == "timestamp":
        return F.when(value.isNotNull() & F.col(field.name).isNull(), "timestamp")
    if field.type.startswith("decimal"):
        return F.when(F.col("sent")[field.key].try_cast("double") <= 0, "amount")
    rule = {"email": "email", "wallet_address": "wallet"}.get(field.name)
    return F.when(~has_format(field.key, rule), rule) if rule else None


def rule_violations(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return one row per well-formed message and field that violates a data rule. Tables do not enforce these."""
    rules = {field.key: _rule_violation(field) for field in kind.message_fields}
    rule_map = F.create_map(
        *(
            expr
            for key, rule in rules.items()
            if rule is not None
            for expr in (F.lit(key), rule)
        )
    )
    rule_results = well_formed(messages, kind).select(
        "log_offset", F.explode(rule_map).alias("field", "rule")
    )
    return rule_results.filter("rule IS NOT NULL")


def run_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message fields that violate the timestamp, email, wallet, amount or enum rules."""
    return check_all_topics(Dataset(spark, data_dir), rule_violations)


def delivery_quality(
    messages: DataFrame, kind: EventKind, lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Count total, invalid, duplicate, late and early messages per arrival hour.

    Only valid messages count as duplicate, late or early. Messages are parsed once and aggregated with
    grouping sets on hour and ID. An hour's duplicate count is its valid message count minus the number of
    IDs first seen in that hour.
    """
    is_valid = is_storable()
    flagged_messages = validate(messages, kind).select(
        "log_offset",
        period_start("received_at", HOUR).alias("hour"),
        F.when(is_valid, F.col(kind.id_column)).alias("id"),
        is_valid.alias("valid"),
        (is_valid & is_late(lateness)).alias("late"),
        (is_valid & (F.col("ts") > F.col("received_at"))).alias("early"),
    )
    grouped_counts = flagged_messages.groupingSets(
        [["hour"], ["id"]], "hour", "id"
    ).agg(
        F.min_by("hour", "log_offset").alias("hour_start"),
        F.count("*").alias("messages"),
        *(F.count_if(flag).alias(flag) for flag in ("valid", "late", "early")),
    )

    def sum_hourly(count_col: str) -> Column:
        return F.sum(F.when(F.col("hour").isNotNull(), F.col(count_col)))

    return grouped_counts.groupBy("hour_start").agg(
        sum_hourly("messages").alias("messages"),
        (sum_hourly("messages") - sum_hourly("valid")).alias("invalid"),
        (sum_hourly("valid") - F.count("id")).alias("duplicates"),
        sum_hourly("late").alias("late"),
        sum_hourly("early").alias("early"),
    )


def run_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, late and early messages per topic and hour."""
    return check_all_topics(Dataset(spark, data_dir), delivery_quality)


def find_duplicate_keys(df: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Return the values in each of ``key_cols`` that map to more than one distinct ``id_col`` value."""
    key_values = df.unpivot(id_col, key_cols, "key_name", "key_value").dropna()
    return (
        key_values.groupBy("key_name", "key_value")
        .agg(
            F.count_distinct(id_col).alias("owners"), F.count("*").alias("occurrences")
        )
        .filter("owners > 1")
    )


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration IDs, emails and domains shared by multiple users or sites in stored and incoming data."""
    dataset = Dataset(spark, data_dir)
    signups = union_all(
        [
            dataset.registrations,
            storable(dataset.messages(REGISTRATIONS), REGISTRATIONS),
        ]
    )
    sites = union_all([dataset.sites, dataset.site_feed])
    return union_all(
        [
            find_duplicate_keys(signups, ["registration_id", "email"], "user_id"),
            find_duplicate_keys(sites, ["domain"], "site_id"),
        ]
    )
