"""The table store: snapshots committed by a version log, seen by a new store instance."""

from __future__ import annotations

import tempfile

import pytest

from stratus.sources.store import TableStore

SCHEMA = "k INT, v STRING"


def test_committed_snapshot_is_seen_by_a_new_store(spark):
    root = tempfile.mkdtemp(prefix="stratus-store-")
    first = TableStore(spark, root)
    first.write_snapshot(spark.createDataFrame([(1, "a")], SCHEMA), "t")
    first.write_snapshot(spark.createDataFrame([(1, "b"), (2, "c")], SCHEMA), "t")
    again = TableStore(spark, root)
    assert again.current_version("t")[0] == 2
    assert sorted(tuple(r) for r in again.read_snapshot("t", SCHEMA).collect()) == [
        (1, "b"), (2, "c")]


def test_failed_snapshot_write_keeps_the_previous_version(spark):
    root = tempfile.mkdtemp(prefix="stratus-store-")
    store = TableStore(spark, root)
    store.write_snapshot(spark.createDataFrame([(1, "a")], SCHEMA), "t")
    failing = spark.createDataFrame([(1, "x")], SCHEMA).selectExpr(
        "k", "raise_error('refused') AS v")
    with pytest.raises(Exception, match="refused"):
        store.write_snapshot(failing, "t")
    fresh = TableStore(spark, root)
    assert [tuple(r) for r in fresh.read_snapshot("t", SCHEMA).collect()] == [(1, "a")]
    # A retry after the failure commits normally.
    store.write_snapshot(spark.createDataFrame([(2, "b")], SCHEMA), "t")
    assert [tuple(r) for r in TableStore(spark, root).read_snapshot("t", SCHEMA).collect()] == [
        (2, "b")]


def test_append_counts_from_the_write_and_absent_tables_read_empty(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stratus-store-"))
    assert store.read("missing", SCHEMA).count() == 0
    assert store.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "t") == 2
    assert TableStore(spark, store.root).read("t", SCHEMA).count() == 2
