"""Test that intermediate results are written to the shared checkpoint directory, which must be set on a cluster."""

from types import SimpleNamespace

import pytest

from starmart.scratch import materialize, get_shared_folder


def make_unconfigured_session(master):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_unconfigured_session("local[2]")).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_unconfigured_session("yarn"))
