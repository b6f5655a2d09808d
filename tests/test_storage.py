from pathlib import Path
from types import SimpleNamespace

import pytest

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.errors import LoadError, PartialFailure
from tripdock.frames import cached


def test_listing_is_sorted_and_skips_hidden_files(spark, tmp_path):
    folder = tmp_path / "odd [name] {x}*"
    (folder / "b").mkdir(parents=True)
    for name in ("c", "a", "b/d", "_SUCCESS", ".hidden"):
        (folder / name).write_text("x")
    assert [entry.name for entry in storage.list_entries(spark, str(folder))] == [
        "a",
        "b",
        "c",
    ]
    assert [entry.name for entry in storage.list_files(spark, str(folder))] == [
        "a",
        "d",
        "c",
    ]
    assert list(storage.list_entries(spark, str(folder / "absent"))) == []


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").write_text("x")
    with pytest.raises(KeyError), storage.scratch_folder(
        spark, inside=str(tmp_path)
    ) as scratch:
        Path(scratch.removeprefix("file:"), "draft").write_text("x")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_temp_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify(spark, spark.conf.get("spark.checkpoint.dir"))
    assert storage.parent(storage.new_temp_folder(spark, "test")) == checkpoint_dir


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_concurrent_jobs_inherit_job_group_and_continue_after_failure(spark):
    context = spark.sparkContext

    def run_job(divisor):
        return context.getLocalProperty("spark.jobGroup.id"), 6 // divisor

    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(PartialFailure, match="1 of 3 jobs failed") as exc_info:
            run_jobs_concurrently(spark, run_job, [0, 2, 3, 2])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert exc_info.value.finished == {2: ("nightly", 3), 3: ("nightly", 2)}
