"""Snapshot tables: only committed writes are visible, and commits cannot collide."""

import pytest

from readership import schemas
from readership.plans import landing
from readership.sources import fs
from readership.sources.snapshots import CommitConflict, SnapshotTable


def _frame(spark, ids):
    return spark.createDataFrame([(i, f"/article/{i}", None, "GET", "200 OK", None) for i in ids], schemas.ACCESS_LOG)


def test_replace_and_append_visibility(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    assert table.read().count() == 0 and table.high_water() is None
    table.append(_frame(spark, [1, 2]), id_column="id")
    table.append(_frame(spark, [5]), id_column="id")
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 5] and table.high_water() == 5
    table.replace(_frame(spark, [7, 8]), id_column="id")
    assert sorted(r.id for r in table.read().collect()) == [7, 8] and table.high_water() == 8
    table.append(_frame(spark, []), id_column="id")
    assert table.high_water() == 8


def test_uncommitted_data_is_invisible(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    table.append(_frame(spark, [1]), id_column="id")
    # A write that stopped before its commit: its folder exists but no commit names it.
    _frame(spark, [99]).write.parquet(f"{table.root}/run=v000002-abandoned")
    assert [r.id for r in table.read().collect()] == [1]
    table.append(_frame(spark, [2]), id_column="id")
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_a_second_commit_of_the_same_version_is_refused(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    assert fs.create_exclusive(spark, f"{table.root}/_commits/{1:012d}.json", '{"version": 1, "op": "append", "dir": "x", "rows": 0}')
    assert not fs.create_exclusive(spark, f"{table.root}/_commits/{1:012d}.json", "{}")
    taken = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    taken.commits = lambda: []  # a writer that has not yet seen version 1
    with pytest.raises(CommitConflict):
        taken.append(_frame(spark, [3]), id_column="id")


def test_of_two_overlapping_runs_only_one_lands(spark, scratch, monkeypatch):
    landing.land_new_requests(spark, _frame(spark, [1, 2]), f"{scratch}/t")
    plan = landing.landed_requests

    def overtaken(*args):
        monkeypatch.setattr(landing, "landed_requests", plan)
        landing.land_new_requests(spark, _frame(spark, [3, 4]), f"{scratch}/t")
        return plan(*args)

    monkeypatch.setattr(landing, "landed_requests", overtaken)
    with pytest.raises(CommitConflict):
        landing.land_new_requests(spark, _frame(spark, [3, 4]), f"{scratch}/t")
    assert sorted(r.id for r in landing.read_landed_log(spark, f"{scratch}/t").collect()) == [1, 2, 3, 4]


def test_a_stop_while_committing_leaves_a_readable_table(spark, scratch, monkeypatch):
    table = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    table.append(_frame(spark, [1]), id_column="id")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(fs, "_move", stop)
        with pytest.raises(KeyboardInterrupt):
            table.append(_frame(spark, [2]), id_column="id")
    assert [r.id for r in table.read().collect()] == [1]
    table.append(_frame(spark, [2]), id_column="id")
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_data_with_a_label_is_added_once(spark, scratch):
    rows = spark.range(3)
    table = SnapshotTable(spark, f"{scratch}/labelled", rows.schema)
    for label in ("a", "a", "b", None, None):
        table.append(rows, label=label)
    assert table.read().count() == 12


def test_the_state_of_a_table_with_300_commits_is_read_from_few_files(spark, scratch, monkeypatch):
    table = SnapshotTable(spark, f"{scratch}/t", schemas.ACCESS_LOG)
    made = []
    for version in range(1, 304):
        entry = {"version": version, "op": "append", "dir": f"run={version}", "rows": 0, "high_water": version}
        table._commit(entry, made)
        made.append(entry)
    opened, read_text = [], fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: opened.append(path) or read_text(spark, path))
    assert table.commits() == made and len(opened) == 4
    assert table.append(_frame(spark, [999]), id_column="id")["version"] == 304 and table.high_water() == 999
