"""Tests for scratch directory resolution and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

from faturix.runtime import scratch
from faturix.runtime.concurrency import run_concurrently


def make_stub_session(settings):
    return SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_shared_dir_uses_checkpoint_dir_or_falls_back_to_warehouse_dir():
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///tables"}
    assert (
        scratch.get_shared_dir(
            make_stub_session(
                {**warehouse_conf, "spark.checkpoint.dir": "hdfs:///work"}
            )
        )
        == "hdfs:///work"
    )
    assert (
        scratch.get_shared_dir(make_stub_session(warehouse_conf))
        == "hdfs:///tables/faturix-scratch"
    )


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(scratch.materialize(spark.range(4)))
        return intermediate_dfs[0].where("id > 0")

    assert scratch.materialize_result(spark, "test", build_result).count() == 3
    assert not any(
        Path(uri.removeprefix("file:")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )


def test_workspace_deletes_only_its_own_tables_on_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark, "test") as workspace_dir:
        (workspace_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(2))]
        )
        assert workspace_df.count() == 2
        assert all(workspace_dir in path for path in workspace_df.inputFiles())
    assert not Path(workspace_dir.removeprefix("file:")).exists()
    assert outer_df.count() == 3
