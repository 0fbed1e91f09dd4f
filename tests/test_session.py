from pathlib import Path

import pytest

from clickmill.session import default_settings, run_in_parallel
from clickmill.sources.folders import materialize, staged, work_folder


def test_default_settings_respect_user_config_and_reset_on_outer_exit(spark, configure):
    configure({"example.chosen": "mine"})
    with default_settings(
        spark, {"example.chosen": "default", "example.open": "default"}
    ):
        with default_settings(spark, {"example.open": "default"}):
            pass
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("example.chosen"), spark.conf.get("example.open", None)) == (
        "mine",
        None,
    )


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(5).count, lambda: 1 / 0])


def test_intermediate_data_uses_checkpoint_dir_and_staged_files_are_deleted(spark):
    shared_dir = Path(work_folder(spark, "probe").path.removeprefix("file:")).parent
    assert shared_dir.as_posix() in (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with staged(spark.range(3)) as staged_df:
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (materialize(staged_df), staged_df)
        ]
    assert [(file.is_relative_to(shared_dir), file.exists()) for file in files] == [
        (True, True),
        (True, False),
    ]
