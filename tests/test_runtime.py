"""Test session settings, scratch directories, JSON metadata and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from mealmart.runtime import files, scratch
from mealmart.runtime.threads import map_concurrently
from mealmart.session import SETTINGS, build_session


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_deployment_settings_override_defaults(spark, configure):
    overrides = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g"}
    configure(overrides)
    session = build_session()
    assert {name: session.conf.get(name) for name in SETTINGS} == SETTINGS | overrides


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = scratch.new_folder(spark, "outside")
    with scratch.scope(spark):
        scoped_dirs = map_concurrently(
            spark, lambda label: scratch.new_folder(spark, label), "ab"
        )
        assert all(path.startswith(scratch.shared_root(spark)) for path in scoped_dirs)
        assert all(to_local_path(path).is_dir() for path in scoped_dirs)
    assert not any(to_local_path(path).exists() for path in scoped_dirs)
    assert to_local_path(unscoped_dir).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.shared_root(configured_session) == "hdfs:///shared"


def test_truncated_json_metadata_is_treated_as_missing(spark, tmp_path):
    files.write_note(spark, str(tmp_path / "whole.json"), {"city": "Öre"})
    (tmp_path / "half.json").write_text('{"city": ')
    assert files.read_json_metadata(spark, str(tmp_path / "whole.json")) == {
        "city": "Öre"
    }
    assert files.read_json_metadata(spark, str(tmp_path / "half.json")) is None
    assert files.read_json_metadata(spark, str(tmp_path / "absent.json")) is None


def test_concurrent_jobs_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert (
            map_concurrently(spark, context.getLocalProperty, ["owner"] * 3)
            == ["nightly"] * 3
        )
    finally:
        context.setLocalProperty("owner", None)


def test_materialize_deletes_only_superseded_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = scratch.materialize(source_df, "first", supersedes=source_df)
    first_files = first_df.inputFiles()
    second_df = scratch.materialize(first_df, "second", supersedes=first_df)
    assert not any(to_local_path(path).exists() for path in first_files)
    assert source_df.count() == second_df.count() == 3
