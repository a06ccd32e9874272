import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from starcast.schemas import USER
from starcast.scratch import (
    CHECKPOINT_DIR,
    materialize_all,
    scratch_scope,
    get_shared_dir,
)
from starcast.sources.outputs import VersionedOutput, publish_table, read_table
from tests.support import assert_rows, session_settings

PREDICTIONS_SCHEMA = "user_id string, business_id string, prediction double"
KEY_VALUE_SCHEMA = "key string, value double"


def test_interrupted_write_is_not_published_and_rerun_replaces_output(spark, tmp_path):
    path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    publish_table(spark.range(3), path)

    def read_with_pyarrow() -> list:
        version_dir = tmp_path / (tmp_path / "_CURRENT").read_text().strip()
        return sorted(pq.read_table(version_dir)["id"].to_pylist())

    def fail_before_commit(version_dir: str):
        spark.range(100, 105).write.parquet(version_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        VersionedOutput(spark, path).publish(fail_before_commit)
    assert_rows(read_table(spark, path), [(0,), (1,), (2,)])
    assert (read_with_pyarrow(), VersionedOutput(spark, path).superseded()) == (
        [0, 1, 2],
        [],
    )
    publish_table(spark.range(7, 8), path)
    assert_rows(read_table(spark, path), [(7,)])
    assert read_with_pyarrow() == [7]
    assert VersionedOutput(spark, path).superseded() == [
        f"{path}/v000001",
        f"{path}/v000002",
    ]
    assert unrelated_file.exists()


def test_scratch_scope_uses_configured_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone-elses").mkdir()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {CHECKPOINT_DIR: str(tmp_path)}), scratch_scope(
            spark
        ):
            materialize_all(spark.range(1), spark.range(2))
            assert len(list(tmp_path.iterdir())) == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone-elses"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
