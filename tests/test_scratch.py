"""Storage location and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger.operators.components import connected_components
from skyledger.session import materialize, scratch_tables


def exists(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


@pytest.fixture
def configure(spark, monkeypatch):
    """Mock the session's checkpoint directory (a path or None); the real one cannot be changed."""

    def mock_checkpoint_dir(checkpoint_dir):
        def mock_get(key, *default, original_get=spark.conf.get):
            return (
                checkpoint_dir
                if key == "spark.checkpoint.dir"
                else original_get(key, *default)
            )

        monkeypatch.setattr(spark.conf, "get", mock_get)
        monkeypatch.setattr(
            spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dir
        )

    return mock_checkpoint_dir


def test_materialize_does_not_set_checkpoint_dir(spark, configure, monkeypatch):
    configure(None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert materialize(spark.range(3)).count() == 3


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
        assert exists(scratch_df)
    assert exists(materialized_df) and not exists(scratch_df)


def test_connected_components_keeps_only_final_result_in_checkpoint_dir(
    spark, tmp_path, configure
):
    configure(str(tmp_path))
    edges_df = spark.range(200).selectExpr("id as a", "id + 1 as b")
    labels_df = connected_components(edges_df, edges_per_task=30)
    assert labels_df.select("component").distinct().count() == 1
    assert len(list(tmp_path.glob("*/rows-*"))) == 1
