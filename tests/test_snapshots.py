"""The snapshot store: switching readers, and removing what it superseded."""

from __future__ import annotations

import os

import pytest

from marten.operators.snapshots import SnapshotStore


def test_only_the_last_snapshots_of_this_store_stay(spark, scratch):
    earlier = SnapshotStore(spark, scratch)
    first = earlier.commit(spark.range(1), label="earlier run")
    store = SnapshotStore(spark, scratch, keep=2)
    made = [store.commit(spark.range(n), label=str(n)) for n in range(2, 6)]
    assert [s.version for s in made] == [2, 3, 4, 5]
    assert store.current() == made[-1] == earlier.current()
    assert store.read().count() == 5
    assert [os.path.exists(s.path) for s in [first, *made]] == [True, False, False, True, True]
    assert len(os.listdir(store.pointer_path)) == 3


def test_a_failed_write_leaves_the_snapshot_current(spark, scratch):
    store = SnapshotStore(spark, scratch, keep=1)
    good = store.commit(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.commit(spark.range(3).selectExpr("raise_error('made to fail') AS id"))
    assert store.current() == good and store.read().count() == 3


def test_the_current_snapshot_cannot_be_given_up(spark, scratch):
    with pytest.raises(ValueError):
        SnapshotStore(spark, scratch, keep=0)
