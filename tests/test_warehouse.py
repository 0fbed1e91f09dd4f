import os
from dataclasses import replace
from pathlib import Path

import pytest

from clickmill.model import CLICKS
from clickmill.operators.filters import filter_since
from clickmill.plans import dashboards, maintenance, sessions, users
from clickmill.sources.dataset import Dataset
from clickmill.sources.tables import (
    ANALYTICS,
    CLICKS_BY_MONTH,
    CORE_TABLES,
    EVENT_TABLES,
    LINEAGE,
    QUARANTINED_SITES,
    SESSION_WINDOWS,
    USER_PROFILES,
    Table,
)
from clickmill.sources.warehouse import Warehouse
from tests.builders import NOW, at, click, frame, registration, write_tables
from tests.support import (
    assert_matches_statement,
    get_physical_plan,
    collect_sorted_tuples,
)

READINGS = Table(
    ANALYTICS,
    "readings",
    "ts timestamp, name string, a int, b int",
    ("ts", "name"),
    "event_date",
)


def read_table_rows(warehouse, table=READINGS):
    return collect_sorted_tuples(warehouse.read(table).select(*table.columns))


def test_insert_new_is_idempotent(spark, warehouse):
    warehouse.insert_new(READINGS, frame(spark, [(NOW, "x", 1, 1)], READINGS.schema))
    for _ in range(2):
        warehouse.insert_new(
            READINGS,
            frame(spark, [(NOW, "x", 2, 2), (at(days=1), "x", 3, 3)], READINGS.schema),
        )
    assert read_table_rows(warehouse) == [(NOW, "x", 1, 1), (at(days=1), "x", 3, 3)]


def test_upsert_matches_null_keys_and_preserves_other_columns_and_partitions(
    spark, warehouse
):
    yesterday_row = (at(days=-1), "x", 0, 0)
    warehouse.append(
        READINGS,
        frame(
            spark, [yesterday_row, (NOW, None, 1, 1), (NOW, "x", 2, 2)], READINGS.schema
        ),
    )
    files = set(warehouse.read(READINGS).inputFiles())
    warehouse.upsert(
        READINGS,
        frame(spark, [(NOW, None, None, 9), (NOW, "y", 3, 3)], READINGS.schema),
        update=["a"],
    )
    assert read_table_rows(warehouse) == [
        yesterday_row,
        (NOW, None, None, 1),
        (NOW, "x", 2, 2),
        (NOW, "y", 3, 3),
    ]
    assert len(files & set(warehouse.read(READINGS).inputFiles())) == 1


def test_append_rejects_missing_key_or_timestamp_column(spark, warehouse):
    df = frame(spark, [(NOW, "x", 1, 1)], READINGS.schema)
    for missing_column in ("ts", "name"):
        with pytest.raises(ValueError, match=f"lack {missing_column}"):
            warehouse.append(READINGS, df.drop(missing_column))


@pytest.mark.parametrize("table", [READINGS, replace(READINGS, partition=None)])
def test_compaction_merges_small_files_and_preserves_rows(spark, warehouse, table):
    for i in range(3):
        warehouse.append(table, frame(spark, [(NOW, str(i), 1, 1)], table.schema))
    rows_before = read_table_rows(warehouse, table)
    warehouse.compact(table, from_files=3)
    assert (
        len(warehouse.read(table).inputFiles()),
        read_table_rows(warehouse, table),
    ) == (1, rows_before)


def test_snapshot_deletes_only_superseded_versions_from_current_run(spark, warehouse):
    table_dir = Path(warehouse.root.path.removeprefix("file:"), "analytics/report")
    Warehouse(spark, warehouse.root.path, warehouse.prefix).snapshot(
        "report", spark.range(1)
    )
    previous_run_paths = set(table_dir.iterdir())
    for size in range(6):
        assert warehouse.snapshot("report", spark.range(size)).count() == size
    assert (
        previous_run_paths < set(table_dir.iterdir())
        and len(set(table_dir.iterdir()) - previous_run_paths) == 3
    )


@pytest.mark.parametrize(
    ("name", "backfill", "table"),
    [
        (
            "session_windows_backfill",
            sessions.backfill_session_windows,
            SESSION_WINDOWS,
        ),
    ],
)
def test_backfill_of_live_tables_is_idempotent(
    spark, warehouse, awkward_dir, name, backfill, table
):
    for _ in range(2):
        backfill(Dataset(spark, awkward_dir).clicks, warehouse)
    assert_matches_statement(
        warehouse.read(table).select(*table.columns), name, awkward_dir
    )


def test_append_does_not_commit_orphaned_files_from_crashed_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "crashed_")
    table = replace(READINGS, partition=None)
    warehouse.create(table)
    orphaned_task_dir = (
        tmp_path
        / "analytics/readings/initial/_temporary/0/task_202501010000_0001_m_000000"
    )
    frame(spark, [(NOW, "lost", 1, 1)], table.schema).write.parquet(
        str(orphaned_task_dir)
    )
    warehouse.append(table, frame(spark, [(NOW, "kept", 2, 2)], table.schema))
    assert read_table_rows(warehouse, table) == [(NOW, "kept", 2, 2)]


def test_read_raises_when_data_exists_without_catalog_entry(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "before_").append(
        READINGS, frame(spark, [(NOW, "x", 1, 1)], READINGS.schema)
    )
    with pytest.raises(ValueError, match="persistent catalog"):
        Warehouse(spark, str(tmp_path), "after_").read(READINGS)


def test_root_supports_relative_path_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "it's 100% odd"), "relative_"
    )
    for table in (READINGS, replace(READINGS, name="plain", partition=None)):
        warehouse.replace(table, frame(spark, [(NOW, "x", 1, 1)], table.schema))
        warehouse.append(table, frame(spark, [(NOW, "y", 2, 2)], table.schema))
        assert read_table_rows(warehouse, table) == [(NOW, "x", 1, 1), (NOW, "y", 2, 2)]
        assert warehouse.retired_folders() == []


def test_failed_refresh_preserves_previous_snapshot(spark, warehouse):
    warehouse.snapshot("report", spark.range(3))
    with pytest.raises(Exception, match="went wrong"):
        warehouse.snapshot(
            "report",
            spark.range(1, numPartitions=1).selectExpr(
                "id + raise_error('went wrong') AS id"
            ),
        )
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.prefix}analytics.report")
    ) == [(0,), (1,), (2,)]


def test_views_are_queryable_by_name_with_all_columns(spark, warehouse, awkward_dir):
    for as_of in (at(days=-1), NOW):
        dashboards.refresh_views(Dataset(spark, awkward_dir), warehouse, as_of)
    dashboards.create_temp_views(Dataset(spark, awkward_dir), NOW)
    for view in dashboards.VIEWS:
        snapshot_df = spark.table(f"{warehouse.prefix}analytics.{view}")
        assert_matches_statement(
            snapshot_df, view.removeprefix("current_"), awkward_dir
        )
        assert_matches_statement(
            spark.table(view), view.removeprefix("current_"), awkward_dir
        )
        assert all(awkward_dir in file for file in spark.table(view).inputFiles())


def test_retention_keeps_rows_at_cutoff_and_retires_only_expired_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "expiring_")
    table = EVENT_TABLES[CLICKS]
    timestamps = [at(days=-95), at(days=-90, microseconds=-1), at(days=-90), NOW]
    warehouse.append(
        table,
        frame(
            spark, [click(i, ts=ts) for i, ts in enumerate(timestamps)], CLICKS.schema
        ),
    )
    maintenance.apply_retention(warehouse, table, NOW)
    files = warehouse.clicks.inputFiles()
    maintenance.apply_retention(warehouse, table, NOW)

    assert collect_sorted_tuples(warehouse.clicks.select("ts")) == [
        (at(days=-90),),
        (NOW,),
    ]
    assert warehouse.clicks.inputFiles() == files
    retired_dirs = [
        Path(folder.removeprefix("file:")) for folder in warehouse.retired_folders()
    ]
    assert [folder.parts[-2:] for folder in retired_dirs] == [
        ("initial", f"event_date=2025-01-{day}") for day in (10, 15)
    ]
    assert all(folder.exists() for folder in retired_dirs)

    warehouse.append(table, frame(spark, [click(9, ts=at(days=-95))], CLICKS.schema))
    assert warehouse.clicks.count() == 3


def test_interrupted_retention_completes_on_next_run(spark, warehouse, monkeypatch):
    table = EVENT_TABLES[CLICKS]
    timestamps = [
        at(days=-92),
        at(days=-91),
        at(days=-90, hours=-1),
        at(days=-90, hours=1),
    ]
    warehouse.append(
        table,
        frame(
            spark, [click(i, ts=ts) for i, ts in enumerate(timestamps)], CLICKS.schema
        ),
    )
    original_sql = spark.sql

    def interrupt_at_cutoff_partition(statement):
        if "2025-01-15" in statement:
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", interrupt_at_cutoff_partition)
        maintenance.apply_retention(warehouse, table, NOW)
    assert warehouse.clicks.count() == 2
    maintenance.apply_retention(warehouse, table, NOW)
    assert collect_sorted_tuples(warehouse.clicks.select("ts")) == [(timestamps[-1],)]


def test_time_filter_prunes_monthly_partitions(spark, warehouse):
    clicks_df = frame(
        spark, [click(1, ts=at(days=-40)), click(2), click(3)], CLICKS.schema
    )
    for _ in range(2):
        maintenance.partition_by_month(clicks_df, warehouse)
    assert warehouse.partitions(CLICKS_BY_MONTH) == ["2025_03", "2025_04"]
    assert collect_sorted_tuples(
        warehouse.read(CLICKS_BY_MONTH).select(CLICKS.columns)
    ) == collect_sorted_tuples(clicks_df)
    partition_filters = get_physical_plan(
        filter_since(warehouse.read(CLICKS_BY_MONTH), NOW)
    ).partition("PartitionFilters")[2]
    assert ">= 2025_04" in partition_filters.splitlines()[0]


def test_warehouse_setup_is_idempotent(spark, warehouse, awkward_dir):
    dataset, states = Dataset(spark, awkward_dir), []
    for _ in range(2):
        reopened = Warehouse(spark, warehouse.root.path, warehouse.prefix)
        maintenance.create_tables(reopened)
        maintenance.load_sites(reopened, dataset.site_feed)
        maintenance.import_history(dataset, reopened, [CLICKS])
        states.append(
            (
                collect_sorted_tuples(reopened.sites),
                read_table_rows(reopened, QUARANTINED_SITES),
                reopened.clicks.count(),
            )
        )
    assert states[0] == states[1]
    assert {reason for *_, reason in states[0][1]} == {
        "token_symbol:length",
        "name:missing",
        "site_id:missing",
    }
    assert all(
        spark.catalog.tableExists(warehouse.name_of(table)) for table in CORE_TABLES
    )


def test_upsert_profiles_updates_rows_and_preserves_created_at(
    spark, warehouse, tmp_path
):
    initial_data = Dataset(
        spark, write_tables(tmp_path / "first", user_registrations=[registration("a")])
    )
    users.upsert_profiles(warehouse, users.user_profiles(initial_data), at(days=-1))
    signups = [registration("a"), registration("b")]
    clicks = [click(1, user_id="a")]
    updated_data = Dataset(
        spark,
        write_tables(
            tmp_path / "second", user_registrations=signups, clickstream_events=clicks
        ),
    )
    risk_df = frame(spark, [("a", 0.9)], "user_id string, risk_score double")
    users.upsert_profiles(warehouse, users.user_profiles(updated_data, risk_df), NOW)
    profiles_df = warehouse.read(USER_PROFILES).select(
        "user_id", "total_sessions", "risk_score", "created_at", "updated_at"
    )
    assert collect_sorted_tuples(profiles_df) == [
        ("a", 1, 0.9, at(days=-1), NOW),
        ("b", 0, 0.5, NOW, NOW),
    ]


def test_failed_summary_does_not_record_lineage(spark, warehouse, awkward_dir):
    failing_step = maintenance.SummaryStep(
        CLICKS, "broken", "Fail", lambda df: df.filter("raise_error('went wrong')")
    )
    with pytest.raises(Exception, match="went wrong"):
        maintenance.write_summaries(
            Dataset(spark, awkward_dir),
            warehouse,
            [maintenance.SUMMARIES[0], failing_step],
        )
    assert collect_sorted_tuples(warehouse.read(LINEAGE).select("target_table")) == [
        ("hourly_metrics",)
    ]
