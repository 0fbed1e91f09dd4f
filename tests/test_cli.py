import pytest

from clickmill import cli
from clickmill.catalog import discover_queries
from tests.builders import at, click, message, payload, registration, site, write_tables
from tests.support import assert_matches_statement, collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_writes_output_and_respects_as_of(spark, awkward_dir, tmp_path):
    command = ["query", "daily_revenue", "--data", awkward_dir, "--output"]
    cli.main([*command, f"{tmp_path}/now"])
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/now"), "daily_revenue", awkward_dir
    )
    cli.main([*command, f"{tmp_path}/later", "--as-of", "2030-01-01"])
    assert spark.read.parquet(f"{tmp_path}/later").isEmpty()


def test_warehouse_init_ingest_refresh_and_expire_end_to_end(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    export_dir = write_tables(
        tmp_path / "export",
        websites=[site(1)],
        clickstream_events=[click(1, ts=at(days=-100))],
        user_registrations=[registration("a")],
        clickstream_messages=[message(1, payload(click(2)))],
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse", "--prefix", "cli_"]
    as_of_args = ["--as-of", at().isoformat()]
    stream_args = [
        "--replay",
        export_dir,
        "--topics",
        f"{tmp_path}/topics",
        "--checkpoints",
        f"{tmp_path}/checkpoints",
    ]
    cli.main(["init", *warehouse_args, "--data", export_dir])
    cli.main(
        [
            "stream",
            "ingest",
            "events-per-minute",
            *warehouse_args,
            *stream_args,
            "--close",
            "--delay=5",
            "--batch-limit=9",
        ]
    )
    assert collect_sorted_tuples(
        spark.table("cli_analytics.realtime_metrics").select("metric_value")
    ) == [(1.0,)]
    cli.main(["refresh", *cli.REFRESHES, *warehouse_args, *as_of_args])
    cli.main(["compact", *warehouse_args])
    cli.main(["erase", *warehouse_args])
    cli.main(["expire", *warehouse_args, *as_of_args])

    assert collect_sorted_tuples(
        spark.table("cli_raw_data.clickstream_events").select("ts")
    ) == [(at(),)]
    assert collect_sorted_tuples(
        spark.table("cli_analytics.realtime_metrics").select("metric_value")
    ) == [(1.0,), (1.0,)]
    assert collect_sorted_tuples(
        spark.table("cli_analytics.conversion_funnel").select(
            "visitors", "registrations"
        )
    ) == [(1, 1)]
    (expired_partition,) = capsys.readouterr().out.splitlines()
    assert expired_partition.endswith(
        "clickstream_events/initial/event_date=2025-01-05"
    )
