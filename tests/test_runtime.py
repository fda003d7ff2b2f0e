from pathlib import Path
from types import SimpleNamespace

import pytest

from keelstar.runtime import (
    materialize,
    run_concurrently,
    scratch_folder,
    temporary_scratch,
)
from keelstar.sources.database import Database


def fake_cluster_session(conf):
    """Return a SparkSession stub with a non-local (YARN) master."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def is_stored(rows):
    return all(
        Path(file.removeprefix("file://")).exists() for file in rows.inputFiles()
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "trial").startswith("hdfs:///shared/keelstar-trial-")


def test_local_scratch_folder_and_in_process_database_are_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_cluster_session({}), "trial")
    with pytest.raises(RuntimeError, match="in-process"):
        Database.in_process(fake_cluster_session({}))


def test_temporary_scratch_removes_only_files_created_in_context(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with temporary_scratch(spark):
        temp_dfs = run_concurrently(
            spark, [lambda: materialize(existing_df, "inside")] * 2
        )
        assert all(map(is_stored, temp_dfs))
    assert not any(map(is_stored, temp_dfs))
    assert is_stored(existing_df)


def test_run_concurrently_raises_error_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
