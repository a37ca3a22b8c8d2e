from pathlib import Path
from types import SimpleNamespace

import pytest

from tideloom.sources.tables import table_path
from tideloom.streaming.sales import DailyUnits
from tideloom.workspace import (
    CHECKPOINT_DIR_CONF_KEY,
    Workspace,
    create_scratch_dir,
    get_shared_dir,
)


def test_scratch_dirs_are_created_under_configured_shared_dir(spark):
    first = Path(create_scratch_dir(spark, "job"))
    second = Path(create_scratch_dir(spark, "job"))
    assert first != second and first.parent == Path(
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY)
    )


def test_cluster_does_not_fall_back_to_local_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_shared_dir(cluster)


def test_workspace_rejects_dir_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "series").write_text("somebody's notes")
    with pytest.raises(FileExistsError):
        Workspace.claim(spark, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["series"]


def test_path_supports_spaces_and_uri_scheme(spark, small_dir, tmp_path):
    sink = DailyUnits(spark, f"file:{tmp_path}/daily units/")
    assert sink.replay(table_path(small_dir, "invoice_lines")).count() > 0
