"""Tests for stored tables and Spark session helpers."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltone import runtime
from reeltone.runtime import create_dataframe
from reeltone.sources.stored import (
    OutputFolder,
    StoredTable,
    publish,
    read_published,
    make_sum_merge,
)

SCHEMA = "word STRING, n BIGINT"


def counts(spark, **word_counts):
    return create_dataframe(spark, word_counts.items(), SCHEMA)


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, make_sum_merge("word"))
    assert table.read().collect() == []
    assert table.add(counts(spark, a=1, b=2), batch=0)
    assert not table.add(counts(spark, a=1, b=2), batch=0)
    assert table.add(counts(spark, a=10))
    assert dict(table.read().collect()) == {"a": 11, "b": 2}


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)

    def write_then_fail(path):
        counts(spark, half=1).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError):
        table.folder.commit(0, 0, write_then_fail)
    assert table.read().collect() == []
    table.add(counts(spark, whole=2), batch=0)
    assert dict(table.read().collect()) == {"whole": 2}


def test_compaction_merges_parts_and_preserves_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltone.sources.stored.MERGE_FAN_IN", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, make_sum_merge("word"))
    for batch in range(7):
        table.add(counts(spark, a=1 << batch))
        assert dict(table.read().collect()) == {"a": (2 << batch) - 1}
    assert [(part.first, part.last) for part in table.folder.parts()] == [
        (0, 3),
        (4, 5),
        (6, 6),
    ]


def test_writer_lists_commit_history_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltone.sources.stored.MERGE_FAN_IN", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, make_sum_merge("word"))
    table.add(counts(spark, a=1), batch=0)
    with monkeypatch.context() as patch:
        patch.setattr(
            "reeltone.sources.filesystem.names_in",
            lambda *_: pytest.fail("The history was listed again."),
        )
        assert [table.add(counts(spark, a=1), batch) for batch in (0, 1, 2, 2, 3)] == [
            False,
            True,
            True,
            False,
            True,
        ]
    assert dict(table.read().collect()) == {"a": 4}


def test_publish_supersedes_previous_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(counts(spark, old=1), str(tmp_path))
    publish(counts(spark, new=2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(1).select(F.raise_error("broken").cast("int").alias("n")),
            str(tmp_path),
        )

    assert dict(read_published(spark, str(tmp_path)).collect()) == {"new": 2}
    (superseded_path,) = OutputFolder(spark, str(tmp_path)).superseded()
    assert Path(superseded_path).exists() and (tmp_path / "notes.txt").exists()


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_is_read_from_session_config():
    assert (
        runtime.get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_stub_session(master, None))


def test_task_count_respects_size_bounds():
    task_counts = [
        runtime.task_count(size, least=10, most=100)
        for size in (0, 19, 95, 5000, 10**12)
    ]
    assert task_counts == [1, 1, 8, runtime.TARGET_PARALLELISM, 10**10]


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(runtime.collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        runtime.collect_at_most(spark.range(6), 5, "things")


def test_concurrent_jobs_overlap_preserve_order_and_propagate_errors(spark):
    barrier = threading.Barrier(3, timeout=30)

    def count_rows(n):
        barrier.wait()
        return spark.range(n).count()

    assert runtime.run_concurrently(spark, count_rows, [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda n: 1 / n, [1, 0])
