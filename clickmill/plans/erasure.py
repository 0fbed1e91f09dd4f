"""Erase users who declined data processing from the warehouse's three event tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.model import CLICKS, CONVERSIONS, EVENT_KINDS, REGISTRATIONS
from clickmill.operators.joins import MAX_BROADCAST_KEYS, salted_lookup_join, union_all
from clickmill.plans.maintenance import import_history
from clickmill.session import run_in_parallel
from clickmill.sources.dataset import Dataset, EventTables
from clickmill.sources.folders import staged
from clickmill.sources.tables import EVENT_TABLES, PROCESSED, Table
from clickmill.sources.warehouse import Warehouse, get_affected_partitions

# Persist session ids so a rerun can still find a user's anonymous clicks after their identified clicks are deleted.
SESSIONS_TO_ERASE = Table(
    PROCESSED, "sessions_to_erase", "session_id string", ("session_id",)
)


def _add_membership_flag(
    df: DataFrame, join_key: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the value of ``join_key`` is in ``ids``.

    ``ids`` must be a materialized single-column table of distinct values.
    """
    lookup = ids.toDF(join_key).withColumn(flag_col, F.lit(True))
    can_broadcast = ids.count() <= MAX_BROADCAST_KEYS
    joined = (
        df.join(F.broadcast(lookup), join_key, "left")
        if can_broadcast
        else salted_lookup_join(df, lookup, join_key, "left")
    )
    return joined.fillna({flag_col: False})


def _rewrite_affected_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame, gone: str, changed: str = "false"
) -> None:
    """Rewrite only partitions with rows matching the delete predicate ``gone`` or the update predicate ``changed``."""
    if partitions := get_affected_partitions(table, df.filter(f"{gone} OR {changed}")):
        warehouse.replace(
            table,
            df.filter(F.col(table.partition).isin(partitions)).filter(f"NOT ({gone})"),
            partitions,
        )


def _erase_clicks(warehouse: Warehouse, users: DataFrame) -> None:
    clicks = _add_membership_flag(
        warehouse.clicks, "user_id", users.filter("user_id != ''"), "own"
    )
    sessions = (
        clicks.filter("own")
        .select("session_id")
        .union(warehouse.read(SESSIONS_TO_ERASE))
    )
    warehouse.replace(SESSIONS_TO_ERASE, sessions.distinct())
    clicks = _add_membership_flag(
        clicks, "session_id", warehouse.read(SESSIONS_TO_ERASE), "beside"
    )
    _rewrite_affected_partitions(
        warehouse,
        EVENT_TABLES[CLICKS],
        clicks,
        gone="own OR beside AND coalesce(user_id, '') = ''",
    )
    warehouse.replace(SESSIONS_TO_ERASE, warehouse.read(SESSIONS_TO_ERASE).limit(0))


def _erase_conversions(warehouse: Warehouse, users: DataFrame) -> None:
    conversions = _add_membership_flag(warehouse.conversions, "user_id", users, "own")
    conversions = _add_membership_flag(
        conversions, "referrer_user_id", users.filter("user_id != ''"), "referred"
    )
    redacted = conversions.withColumn(
        "referrer_user_id", F.expr("IF(referred, NULL, referrer_user_id)")
    )
    _rewrite_affected_partitions(
        warehouse, EVENT_TABLES[CONVERSIONS], redacted, gone="own", changed="referred"
    )


def erase_unconsented_users(warehouse: Warehouse) -> None:
    """Delete the events of users whose ``consent_data`` is false and null out their ids in ``referrer_user_id``.

    Anonymous clicks in their sessions are also deleted. Registrations are deleted last, so a rerun can complete
    an interrupted erasure. The replaced files remain in :meth:`~Warehouse.retired_folders` and must be removed
    separately.
    """
    with staged(
        warehouse.registrations.filter("NOT consent_data").select("user_id")
    ) as users:
        if users.isEmpty():
            return
        tasks = [
            partial(erase, warehouse, users)
            for erase in (_erase_clicks, _erase_conversions)
        ]
        run_in_parallel(warehouse.spark, tasks)
    _rewrite_affected_partitions(
        warehouse,
        EVENT_TABLES[REGISTRATIONS],
        warehouse.registrations,
        gone="consent_data <=> false",
    )


def erasure_report(before: EventTables, after: EventTables) -> DataFrame:
    """Count rows before and after erasure, and conversions whose referrer was nulled, per table and site."""
    stage_dfs = [
        tables.events(kind).selectExpr(
            f"'{kind.table}' AS table_name", "site_id", f"'{stage}' AS stage"
        )
        for stage, tables in (("before", before), ("after", after))
        for kind in EVENT_KINDS
    ]
    referred = before.conversions.filter("referrer_user_id IS NOT NULL")
    changed = after.conversions.filter("referrer_user_id IS NULL").join(
        referred, "conversion_id", "left_semi"
    )
    stage_dfs.append(
        changed.selectExpr(
            f"'{CONVERSIONS.table}' AS table_name", "site_id", "'changed' AS stage"
        )
    )
    return (
        union_all(stage_dfs)
        .groupBy("table_name", "site_id")
        .agg(
            F.expr("count_if(stage = 'before') AS rows_before"),
            F.expr("count_if(stage = 'after') AS rows_after"),
            F.expr(
                "count_if(stage = 'before') - count_if(stage = 'after') AS rows_deleted"
            ),
            F.expr("count_if(stage = 'changed') AS rows_changed"),
        )
    )


def run_erase_unconsented_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who declined data processing from a temporary copy of the tables and return the erasure report."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_history(data, warehouse)
    erase_unconsented_users(warehouse)
    return erasure_report(data, warehouse)
