"""Snapshots of a store's state: later reads give the same rows from few batches."""

from __future__ import annotations

from formgrid.session import new_run_dir
from formgrid.sinks.store import SCHEMAS, Store

EVENT = SCHEMAS["events"]


def add(store, batch, *events, commit=True):
    store.write("events", store.spark.createDataFrame(events, EVENT), batch)
    if commit:
        store.commit(batch, "process")


def states(store):
    """The latest status of every file, and how many batches were read for it."""
    rows = store.read("events").collect()
    latest = {r.file_id: r.file_events for r in sorted(rows, key=lambda r: r.seq)}
    return latest, len({r.batch_id for r in rows})


def test_snapshot_and_newer_batches(spark, monkeypatch):
    store = Store(spark, new_run_dir(spark, "snapshots"))
    assert not store.snapshot(every=1) and states(store) == ({}, 0)
    add(store, "a: 1", (1, "Processing", 1), (2, "Processing", 2))
    add(store, "a: 2", (1, "Failed", 3))
    add(store, "cut", (2, "Failed", 4), commit=False)
    assert not store.snapshot(every=3)
    before = states(store)
    assert store.snapshot(every=2) and states(store) == (before[0], 1)
    assert store.next_seq() > 3 and store.is_committed("a: 1")

    add(store, "a: 3", (1, "Success", 5))
    assert states(store) == ({1: "Success", 2: "Processing"}, 2)
    # A snapshot that is cut short before its last step leaves the older one in use.
    write = store.write
    monkeypatch.setattr(store, "write", lambda table, *rest: table != "snapshots" and write(table, *rest))
    store.snapshot(every=1)
    monkeypatch.undo()
    assert states(store) == ({1: "Success", 2: "Processing"}, 2)
    assert store.snapshot(every=1) and states(store) == ({1: "Success", 2: "Processing"}, 1)
    add(store, "cut", (2, "Failed", 6))
    assert states(store) == ({1: "Success", 2: "Failed"}, 2)
    assert not store.snapshot()


def test_missing_tables_are_read_without_python_workers(spark, tmp_path):
    ledger = Store(spark, str(tmp_path)).read("ledger")
    assert ledger.count() == 0
    assert "ExistingRDD" not in ledger._jdf.queryExecution().executedPlan().toString()
