"""Test materialization, caching and repartitioning of intermediate results."""

from unittest.mock import Mock

import pytest

from offblock.session import (
    CHECKPOINT_DIR_KEY,
    cached,
    materialize,
    create_scratch_dir,
    ensure_parallelism,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert f"{checkpoint_dir.removeprefix('file:').rstrip('/')}/offblock-probe-" in path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(cluster_session, "probe")


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(df) is df
    assert ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        raise KeyError
    assert not df.is_cached
