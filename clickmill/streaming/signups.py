"""Join the live registration and conversion streams to track new users' time to convert.

Either side may arrive arbitrarily late, and conversions may be heavily skewed toward one user. State therefore
holds just one small row per user and per conversion id, and conversions that arrive first are buffered in a table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.model import CONVERSIONS, REGISTRATIONS
from clickmill.operators.joins import semi_join_stored, union_all
from clickmill.plans.funnels import time_to_convert
from clickmill.session import cached
from clickmill.sources.messages import storable
from clickmill.sources.tables import ANALYTICS, PROCESSED, Table
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.job import StreamJob
from clickmill.streaming.key_index import start_stateful_query, read_stored_key_stream

SIGNUP_CONVERSIONS = Table(
    ANALYTICS,
    "signup_conversions",
    "conversion_id string, user_id string, conversion_type string, site_id bigint, elapsed_seconds bigint",
    ("conversion_id",),
)

_PENDING_CONVERSIONS = Table(
    PROCESSED,
    "waiting_conversions",
    "log_offset bigint, conversion_id string, user_id string, ts timestamp, conversion_type string",
)


def _aggregate_join_state(events: DataFrame, matched_keys: DataFrame) -> DataFrame:
    """Count occurrences per conversion id and sign-ups per user as ``ever``, and track each user's first sign-up."""
    user_events = events.selectExpr(
        "user_id",
        "IF(conversion_id IS NULL, struct(log_offset, ts, site_id), NULL) AS signup",
        "IF(conversion_id IS NULL, NULL, log_offset) AS converted_from",
    )
    return (
        union_all([user_events, events.select("conversion_id"), matched_keys])
        .groupBy("user_id", "conversion_id")
        .agg(
            F.expr("count(signup) + count(conversion_id) AS ever"),
            F.min("signup").alias("signup"),
            F.min("converted_from").alias("converted_from"),
        )
    )


def _deduplicate_arrivals(events: DataFrame, state: DataFrame) -> DataFrame:
    """Deduplicate sign-ups by user and conversions by id, dropping any seen in an earlier micro-batch."""
    signup_key_expr = "IF(conversion_id IS NULL, user_id, NULL) AS user_id"
    keyed_events = events.selectExpr(
        signup_key_expr, "conversion_id", "struct(*) AS row"
    )
    first_per_key = (
        union_all([keyed_events, state])
        .groupBy("user_id", "conversion_id")
        .agg(
            F.min_by("row", "row.log_offset").alias("row"),
            F.expr("count(row) = max(ever) AS is_new"),
            F.min("converted_from").alias("waits_from"),
        )
    )
    return first_per_key.filter("is_new AND row IS NOT NULL").select(
        "row.*", "waits_from"
    )


def match_batch(
    warehouse: Warehouse,
    pending_table: Table,
    events: DataFrame,
    state: DataFrame,
    is_retry: bool,
) -> None:
    """Write the sign-up/conversion matches that a batch completes, given the ``state`` of its users and conversion ids."""
    with cached(_deduplicate_arrivals(events, state)) as new_events:
        batch_size, min_pending_offset = new_events.agg(
            F.count("*"), F.min("waits_from")
        ).first()
        if not batch_size:
            return
        conversions = new_events.filter("conversion_id IS NOT NULL").select(
            *pending_table.columns
        )
        signups = state.filter("signup IS NOT NULL").select(
            "user_id", "signup.ts", "signup.site_id"
        )
        unregistered_users = semi_join_stored(
            state.filter("signup IS NULL"), conversions, ["user_id"], batch_size
        )
        warehouse.append(
            pending_table,
            semi_join_stored(conversions, unregistered_users, ["user_id"], batch_size),
            batch_size=batch_size,
        )
        if min_pending_offset is not None:
            pending = warehouse.read(pending_table).filter(
                F.col("log_offset") >= min_pending_offset
            )
            matched_pending = semi_join_stored(
                pending,
                new_events.filter("conversion_id IS NULL"),
                ["user_id"],
                batch_size,
            )
            conversions = conversions.unionByName(matched_pending.distinct())
        with cached(time_to_convert(conversions, signups)) as matches:
            if is_retry:
                warehouse.insert_new(SIGNUP_CONVERSIONS, matches)
            else:
                warehouse.append(
                    SIGNUP_CONVERSIONS, matches, batch_size=matches.count()
                )


def start_signup_conversions(job: StreamJob, warehouse: Warehouse) -> None:
    """Write every conversion that follows its user's streamed sign-up, regardless of arrival order."""
    query_name = "signup-conversions"
    # Pending conversions are part of this job's state. A job with different checkpoints would emit them again.
    pending_table = replace(
        _PENDING_CONVERSIONS, name=f"{_PENDING_CONVERSIONS.name}_{job.id}"
    )
    events = union_all(
        [
            storable(job.messages(REGISTRATIONS), REGISTRATIONS).select(
                "log_offset", "user_id", "ts", "site_id"
            ),
            storable(job.messages(CONVERSIONS), CONVERSIONS).select(
                *_PENDING_CONVERSIONS.columns
            ),
        ]
    )
    start_stateful_query(
        job,
        query_name,
        events,
        lambda df: _aggregate_join_state(
            df, read_stored_key_stream(job, warehouse, SIGNUP_CONVERSIONS)
        ),
        lambda batch_df, state, batch_id: match_batch(
            warehouse,
            pending_table,
            batch_df,
            state,
            job.is_redone(query_name, batch_id),
        ),
    )


def run_stream_signup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registration and conversion streams, and return each conversion's time since sign-up."""
    warehouse = Warehouse.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_signup_conversions(job, warehouse)
    return warehouse.read(SIGNUP_CONVERSIONS)
