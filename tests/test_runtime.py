"""Tests for scratch directories, temporary Spark settings and concurrent jobs."""

from types import SimpleNamespace

import pytest

from tickertone.runtime import (
    default_setting,
    run_concurrently,
    scratch_folder,
    get_checkpoint_dir,
)


def test_scratch_folder_is_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_default_setting_respects_user_config_and_resets_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, "7"), default_setting(
        spark, configured_key, "99"
    ):
        with default_setting(spark, unset_key, "7"):
            pass
        assert (
            spark.conf.get(unset_key) == "7" and spark.conf.get(configured_key) != "99"
        )
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(2 // divisor), [0, 1, 2])
    assert sorted(results) == [1, 2]
