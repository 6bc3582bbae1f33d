"""Versions of several tables appear whole or not at all."""

import pytest

from plie.session import new_work_dir
from plie.sources.snapshot import Tables, being_written, write_snapshot
from plie.sources.versions import VersionStore


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_commits_replace_buckets_and_repeat_harmlessly(spark):
    store = VersionStore(spark, new_work_dir(spark, "versions"), {"a": ("id",), "b": ("id",)}, buckets=4)
    assert store.latest() is None and store.read("a") is None
    first = spark.createDataFrame([(i, "old") for i in range(20)], "id int, v string")
    assert store.commit(0, {"a": first, "b": first})
    touched = first.where("id = 3")
    held = store.read("a", like=touched)
    assert 0 < held.count() < 20
    changed = held.selectExpr("id", "if(id = 3, 'new', v) AS v")
    assert store.commit(1, {"a": changed})
    want = sorted((i, "new" if i == 3 else "old") for i in range(20))
    assert _rows(store.read("a")) == want and _rows(store.read("b")) == _rows(first)
    # The same number again changes nothing, and earlier versions stay.
    assert not store.commit(1, {"a": first})
    assert _rows(store.read("a")) == want and _rows(store.read("a", number=0)) == _rows(first)


def test_a_stopped_write_is_never_read(spark, monkeypatch):
    store = VersionStore(spark, new_work_dir(spark, "versions"), {"a": ("id",), "b": ("id",)})
    first = spark.createDataFrame([(1, "old")], "id int, v string")
    store.commit(0, {"a": first, "b": first})
    newer = spark.createDataFrame([(1, "new")], "id int, v string")
    with monkeypatch.context() as m:
        m.setattr(store, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.commit(1, {"a": newer, "b": newer})
    assert store.latest() == 0 and _rows(store.read("a")) == _rows(store.read("b")) == [(1, "old")]
    assert store.commit(1, {"a": newer, "b": newer}) and _rows(store.read("a")) == [(1, "new")]


def test_an_unfinished_snapshot_is_refused(spark):
    folder = new_work_dir(spark, "unfinished")
    rows = {"posts": spark.createDataFrame([(1, "u", 1)], "id long, video_url string, created_by long")}
    with pytest.raises(RuntimeError), being_written(spark, folder):
        write_snapshot(rows, folder)
        raise RuntimeError("stopped")
    with pytest.raises(ValueError):
        Tables(spark, folder)
    other = new_work_dir(spark, "finished")
    with being_written(spark, other):
        write_snapshot(rows, other)
    assert Tables(spark, other)["posts"].count() == 1
