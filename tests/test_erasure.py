import pytest

from clickmill.model import EVENT_KINDS
from clickmill.plans.erasure import SESSIONS_TO_ERASE, erase_unconsented_users
from clickmill.plans.maintenance import import_history
from clickmill.sources.dataset import Dataset
from tests.builders import at, click, conversion, registration, write_tables
from tests.support import collect_sorted_tuples


def test_erasure_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    export_dir = write_tables(
        tmp_path,
        user_registrations=[
            registration("gone", consent_data=False),
            registration("stays", consent_data=None),
        ],
        conversion_events=[
            conversion(1, "gone"),
            conversion(2, "stays", referrer_user_id="gone"),
        ],
        clickstream_events=[
            click(1, user_id="gone", ts=at(days=-1)),
            click(2),
            click(3, user_id="stays"),
            click(4, user_id="", session_id="another"),
        ],
    )
    import_history(Dataset(spark, export_dir), warehouse)
    original_sql = spark.sql

    def fail_on_second_day(statement):
        if "2025-04-15" in statement:
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_second_day)
        erase_unconsented_users(warehouse)
    assert collect_sorted_tuples(warehouse.clicks.select("user_id")) == [
        (None,),
        ("",),
        ("stays",),
    ]

    erase_unconsented_users(warehouse)
    assert collect_sorted_tuples(warehouse.clicks.select("user_id")) == [
        ("",),
        ("stays",),
    ]
    assert collect_sorted_tuples(warehouse.registrations.select("user_id")) == [
        ("stays",)
    ]
    assert collect_sorted_tuples(
        warehouse.conversions["user_id", "referrer_user_id"]
    ) == [("stays", None)]
    assert warehouse.read(SESSIONS_TO_ERASE).isEmpty()

    files_before = [warehouse.events(kind).inputFiles() for kind in EVENT_KINDS]
    erase_unconsented_users(warehouse)
    assert [warehouse.events(kind).inputFiles() for kind in EVENT_KINDS] == files_before
