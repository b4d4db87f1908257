"""Versioned writes: readers see the newest finished version, an unfinished
write is never read, and a rerun gives the same rows."""

from __future__ import annotations

import os
import uuid

from visitlens.sources import store


def _location(spark) -> str:
    return f"{store.shared_root(spark)}/store-test-{uuid.uuid4().hex[:8]}"


def test_replace_and_read_back(spark):
    loc = _location(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    got = store.replace_table(first, loc)
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(3, "c")], "k INT, v STRING")
    got = store.replace_table(second, loc)
    assert sorted(map(tuple, got.collect())) == [(3, "c")]
    assert len(store.finished_versions(spark, loc)) == 2


def test_unfinished_version_is_ignored(spark):
    loc = _location(spark)
    store.replace_table(spark.createDataFrame([(1, "a")], "k INT, v STRING"), loc)
    # A folder that looks like a newer version but has no completion marker,
    # as a write stopped half way leaves behind.
    local = loc.replace("file:", "")
    os.makedirs(os.path.join(local, "v99999999999999999999-stopped"))
    assert sorted(map(tuple, store.read_current(spark, loc).collect())) == [(1, "a")]


def test_identical_rows_survive_round_trip(spark):
    loc = _location(spark)
    rows = [(1, "a"), (1, "a"), (2, None)]
    got = store.replace_table(spark.createDataFrame(rows, "k INT, v STRING"), loc)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_overlapping_writers_get_their_own_rows(spark, monkeypatch):
    loc = _location(spark)
    first = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    second = spark.createDataFrame([(2, "b")], "k INT, v STRING")
    rows = {}
    clock = store.time.time_ns

    def while_the_first_finishes():
        monkeypatch.setattr(store.time, "time_ns", clock)
        rows["second"] = store.replace_table(second, loc).collect()
        return clock()

    monkeypatch.setattr(store.time, "time_ns", while_the_first_finishes)
    rows["first"] = store.replace_table(first, loc).collect()
    assert [tuple(r) for r in rows["first"]] == [(1, "a")]
    assert [tuple(r) for r in rows["second"]] == [(2, "b")]
    # The write that finished last is current.
    assert [tuple(r) for r in store.read_current(spark, loc).collect()] == [(1, "a")]


def test_old_versions_of_a_session_go(spark):
    """A version can be read, also by a plan made before, until enough newer ones are finished."""
    loc = _location(spark)
    frames = [spark.createDataFrame([(i, "a")], "k INT, v STRING") for i in range(store.KEPT_VERSIONS + 2)]
    open_reader = store.replace_table(frames[0], loc)
    for frame in frames[1:store.KEPT_VERSIONS]:
        store.replace_table(frame, loc)
        assert [r.k for r in open_reader.collect()] == [0]
    oldest = store.finished_versions(spark, loc)[0]
    for frame in frames[store.KEPT_VERSIONS:]:
        store.replace_table(frame, loc)
    left = store.finished_versions(spark, loc)
    assert len(left) == store.KEPT_VERSIONS and oldest not in left
    folders = {name for name in os.listdir(loc.replace("file:", "")) if name.startswith("v")}
    assert folders == set(left)
    assert [r.k for r in store.read_current(spark, loc).collect()] == [store.KEPT_VERSIONS + 1]


def test_versions_of_other_sessions_stay(spark, monkeypatch):
    loc = _location(spark)
    for i in range(2):
        store.replace_table(spark.createDataFrame([(i, "a")], "k INT, v STRING"), loc)
    # As if another session had written them.
    monkeypatch.setattr(store, "_own_versions", set())
    for i in range(2, 5):
        store.write_version(spark.createDataFrame([(i, "a")], "k INT, v STRING"), loc, keep=1)
    assert len(store.finished_versions(spark, loc)) == 3
    old = store.superseded_versions(spark, loc, keep=1)
    assert [spark.read.parquet(path).first().k for path in old] == [0, 1]
