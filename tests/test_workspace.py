"""Test staging, caching and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from funnelmill import workspace
from funnelmill.session import changed_settings
from tests.support import values


def mock_cluster_session(conf):
    """Return a mock SparkSession on a YARN cluster with the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        workspace.get_shared_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(mock_cluster_session({}))


def test_materialized_dataframe_is_read_from_shared_root(spark):
    staged_df = workspace.materialize(spark.range(3), "numbers")
    shared_root = workspace.get_shared_root(spark).removeprefix("file:")
    assert values(staged_df, "id") == [0, 1, 2]
    assert {shared_root in path for path in staged_df.inputFiles()} == {True}


def test_staging_context_deletes_only_its_own_files_even_on_error(spark):
    def exists(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file://")).exists()

    earlier_df = workspace.materialize(spark.range(1), "earlier")
    with workspace.releasing_stages():
        outer_df = workspace.materialize(earlier_df, "outer")
        with pytest.raises(KeyError), workspace.releasing_stages():
            inner_df = workspace.materialize(outer_df, "inner")
            raise KeyError
        assert exists(outer_df) and not exists(inner_df)
    assert exists(earlier_df) and not exists(outer_df)


def test_dataframe_is_unpersisted_only_by_context_that_cached_it(spark):
    df = spark.range(4)
    with workspace.cached(df):
        with workspace.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_small_cached_result_coalesces_shuffle_partitions(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        with workspace.cached(
            spark.range(100).selectExpr("id % 10").distinct()
        ) as digits_df:
            assert digits_df.rdd.getNumPartitions() == 1
