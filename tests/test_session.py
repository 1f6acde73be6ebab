from pathlib import Path
from types import SimpleNamespace

import pytest

from forgetide import session
from forgetide.sources.checkpoint import Checkpoint


def test_scratch_paths_are_unique_and_under_configured_shared_dir(spark):
    shared_dir = spark.conf.get(session.SHARED_FOLDER_SETTING)
    assert session.new_scratch_path(spark, "job").startswith(f"{shared_dir}/job-")
    assert session.new_scratch_path(spark, "job") != session.new_scratch_path(
        spark, "job"
    )


def test_scratch_tables_use_shared_storage_and_are_deleted_on_exit(spark):
    shared_dir = Path(session.get_shared_dir(spark))
    original_paths = set(shared_dir.iterdir())
    with session.scratch_tables(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        assert materialized_df.count() == 3 and all(
            str(shared_dir) in path for path in materialized_df.inputFiles()
        )
    assert set(shared_dir.iterdir()) == original_paths


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.adaptive.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    with pytest.raises(ZeroDivisionError), session.session_settings(spark, settings):
        raise ZeroDivisionError
    assert {name: spark.conf.get(name) for name in settings} == original_settings


def test_checkpoint_persists_initial_values_and_rejects_mismatched_job(spark, tmp_path):
    assert Checkpoint(spark, str(tmp_path), table="a").remember("start", lambda: 1) == 1
    assert Checkpoint(spark, str(tmp_path), table="a").remember("start", lambda: 2) == 1
    with pytest.raises(ValueError, match="belongs to a job"):
        Checkpoint(spark, str(tmp_path), table="b")
