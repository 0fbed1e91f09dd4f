"""Tests for JDBC writes, run against an embedded relational database."""

from dataclasses import replace

import pytest

from clickmill.model import CLICKS, CONVERSIONS
from clickmill.plans.funnels import conversion_funnel
from clickmill.sources.database import URL_SETTING, Database, RowCountMismatchError
from clickmill.sources.dataset import Dataset
from clickmill.sources.tables import ANALYTICS, Table
from tests.builders import click, frame
from tests.support import collect_sorted_tuples


@pytest.fixture
def database(spark):
    return replace(Database.embedded(spark), retry_seconds=0)


def inject_duplicate_writes(monkeypatch, times):
    """Duplicate the first ``times`` appends to simulate a task being retried after it has committed."""
    original_write, attempts = Database._write, []

    def write_with_duplicates(self, df, table, mode, **options):
        original_write(self, df, table, mode, **options)
        if mode == "append":
            attempts.append(table)
            if len(attempts) <= times:
                original_write(self, df, table, mode, **options)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    return attempts


def test_append_once_is_idempotent_and_preserves_all_columns(
    spark, configure, database, awkward_dir
):
    conversions_df = Dataset(spark, awkward_dir).conversions
    for _ in range(2):
        database.create("conversions", CONVERSIONS.schema)
        database.append_once(conversions_df, "conversions", "first", batch_size=100)
    configure({URL_SETTING: database.url})
    assert collect_sorted_tuples(
        Database.configured(spark).read("conversions", split_by="ts")
    ) == collect_sorted_tuples(conversions_df)


def test_append_once_retries_three_times(spark, database, monkeypatch):
    database.create("numbers", "id bigint")
    attempts = inject_duplicate_writes(monkeypatch, times=3)
    database.append_once(spark.range(3), "numbers", "first", batch_size=2)
    assert len(attempts) == 4
    assert collect_sorted_tuples(database.read("numbers", split_by="id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_append_once_commits_no_rows_when_retries_are_exhausted(
    spark, database, monkeypatch
):
    database.create("numbers", "id bigint")
    inject_duplicate_writes(monkeypatch, times=4)
    with pytest.raises(RowCountMismatchError):
        database.append_once(spark.range(3), "numbers", "first", batch_size=2)
    assert database.read("numbers", split_by="id").isEmpty()


def test_large_append_is_chunked_and_idempotent(spark, database):
    chunked_db = replace(database, slice_rows=10)
    chunked_db.create("numbers", "id bigint")
    for _ in range(2):
        chunked_db.append_once(spark.range(45), "numbers", "first", batch_size=7)
    assert collect_sorted_tuples(
        chunked_db.read("numbers", split_by="id")
    ) == collect_sorted_tuples(spark.range(45))
    assert chunked_db._reader("numbers_deliveries").load().count() == 5


def test_connection_fails_after_five_attempts(spark, monkeypatch):
    original_connect, attempts = Database._connect, []
    monkeypatch.setattr(
        Database, "_connect", lambda self: attempts.append(1) or original_connect(self)
    )
    with pytest.raises(ConnectionError):
        Database(spark, "jdbc:nowhere:", retry_seconds=0).events(CLICKS)
    assert len(attempts) == 5


def test_upsert_matches_null_keys_respects_trailing_spaces_and_preserves_other_columns(
    spark, database
):
    table = Table(
        ANALYTICS, "readings", "id bigint, name string, a double, b int", ("id", "name")
    )
    database.insert_new(
        table, frame(spark, [(1, None, 1.0, 1), (1, "x", 2.0, 2)], table.schema)
    )
    database.upsert(
        table,
        frame(spark, [(1, None, 8.0, 8), (1, "x ", float("nan"), 9)], table.schema),
        ["a"],
    )
    assert collect_sorted_tuples(database.rows_of(table)) == [
        (1, None, 8.0, 1),
        (1, "x", 2.0, 2),
        (1, "x ", None, 9),
    ]
