"""Tests for the checkpoint directory used to store intermediate data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundstrata.session import CHECKPOINT_SETTING, materialize_measured, shared_folder


def test_materializes_to_configured_checkpoint_dir(spark):
    materialized, metrics = materialize_measured(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in materialized.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
