"""Lifecycle of the stateful jobs: replay, crash and restart, failing files, streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from formgrid.plans import pipeline
from formgrid.plans.pipeline import (
    committed_fact_counts,
    ledger_state,
    run_ingest,
    run_process,
)
from formgrid.sinks.store import Store
from formgrid.streaming.jobs import start_ingest_stream, stream_outcomes


class Stopped(RuntimeError):
    """Stands for a job that is killed."""


def stop(monkeypatch, target, name):
    """Make the next steps named ``name`` stop the job, until the patch is undone."""
    def stopped(*args, **kwargs):
        raise Stopped(name)
    monkeypatch.setattr(target, name, stopped)


@pytest.fixture()
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="run-store-"))


def seeds(spark, root):
    return (spark.read.parquet(f"{root}/bucket_objects.parquet"),
            spark.read.parquet(f"{root}/file_registry.parquet"),
            spark.read.parquet(f"{root}/staged_sheets.parquet"))


def fact_rows(store):
    return {t: store.read(t).count() for t in ("mm_bil", "mm_wechsel", "mengen_nv_blindstrom")}


def test_process_replay_adds_nothing(spark, store, tables_small):
    _, ledger, docs = seeds(spark, tables_small)
    first = run_process(spark, store, "p-1", ledger, docs)
    counts = fact_rows(store)
    assert first.where(F.col("status") == "Success").count() == first.count() > 0
    run_process(spark, store, "p-1", ledger, docs)
    assert fact_rows(store) == counts
    again = run_process(spark, store, "p-2", ledger, docs)
    assert again.count() == 0 and fact_rows(store) == counts
    states = {r.file_events for r in ledger_state(store, ledger).where(F.col("file_id").isin(
        [r.file_id for r in first.collect()])).collect()}
    assert states == {"Success"}


def test_crash_between_fact_and_status_writes(spark, store, tables_small, monkeypatch):
    _, ledger, docs = seeds(spark, tables_small)
    pending = [r.file_id for r in ledger.where(F.col("file_events") == "Processing").collect()]
    failing = pending[:2]
    stop(monkeypatch, store, "next_seq")
    with pytest.raises(Stopped):
        run_process(spark, store, "p-1", ledger, docs, failing=failing)
    monkeypatch.undo()
    assert fact_rows(store) == {"mm_bil": 0, "mm_wechsel": 0, "mengen_nv_blindstrom": 0}
    status = run_process(spark, store, "p-1", ledger, docs, failing=failing)
    by_file = {r.file_id: r.status for r in status.collect()}
    assert {f for f, s in by_file.items() if s == "Failed"} == set(failing)
    counts = {r.file_id: r.facts for r in committed_fact_counts(store).collect()}
    assert not set(counts) & set(failing)
    reference = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    run_process(spark, reference, "p-1", ledger, docs, failing=failing)
    assert fact_rows(store) == fact_rows(reference)


def test_ingest_outcomes_registration_and_replay(spark, store, tables_small, monkeypatch):
    raw, ledger, docs = seeds(spark, tables_small)
    stop(monkeypatch, store, "commit")
    with pytest.raises(Stopped):
        run_ingest(spark, raw, store, "i-1", ledger, docs)
    monkeypatch.undo()
    outcomes = run_ingest(spark, raw, store, "i-1", ledger, docs)
    ingested = outcomes.where(F.col("outcome") == "ingested")
    ids = [r.file_id for r in ingested.collect()]
    top = ledger.agg(F.max("file_id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) == top + 1 and max(ids) == top + len(ids)
    assert store.read("ledger").count() == len(ids)
    success = {r.hash for r in ledger.where(F.col("file_events") == "Success").collect()}
    assert not any(r.hash in success for r in ingested.collect())
    replay = run_ingest(spark, raw, store, "i-1", ledger, docs)
    assert sorted(r.file_id for r in replay.where(F.col("outcome") == "ingested").collect()) == sorted(ids)
    assert store.read("ledger").count() == len(ids)
    staged_files = {r.file_id for r in store.read("staged").collect()}
    assert staged_files <= set(ids)
    csv_ids = {r.file_id for r in ingested.where(F.col("extension") == "csv").collect()}
    events = {r.file_id: r.file_events for r in store.read("events").collect()}
    assert all(events.get(f) == "Success" for f in csv_ids)


def test_stream_restart_processes_each_upload_once(spark, tables_small):
    raw, ledger, docs = seeds(spark, tables_small)
    landing = tempfile.mkdtemp(prefix="run-landing-")
    ordered = raw.orderBy("uploaded_at", "object_key").collect()
    third = len(ordered) // 3
    chunks = [ordered[:third], ordered[third:2 * third], ordered[2 * third:]]

    def land(i):
        spark.createDataFrame(chunks[i], raw.schema).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    progress = tempfile.mkdtemp(prefix="run-progress-")
    land(0)
    land(1)
    start_ingest_stream(spark, f"{landing}/part*", store, ledger, docs, progress).awaitTermination()
    first = stream_outcomes(store).count()
    land(2)
    start_ingest_stream(spark, f"{landing}/part*", store, ledger, docs, progress).awaitTermination()
    outcomes = stream_outcomes(store).collect()
    keys = [(r.object_key, r.uploaded_at) for r in outcomes]
    distinct = raw.select("object_key", "uploaded_at").distinct().count()
    assert first < len(outcomes) and len(keys) == len(set(keys)) == distinct
    ingested = [r.hash for r in outcomes if r.outcome == "ingested"]
    assert len(ingested) == len(set(ingested))


def test_batch_metrics(spark, store, tables_small):
    from formgrid.plans.pipeline import ingest_metrics, process_metrics
    raw, ledger, docs = seeds(spark, tables_small)
    outcomes = run_ingest(spark, raw, store, "i-1", ledger, docs)
    metrics = ingest_metrics(store, "i-1")
    assert sum(v for k, v in metrics.items() if k.startswith("files_")) == outcomes.count()
    assert metrics["documents_staged"] == store.read("staged").count() > 0
    run_process(spark, store, "p-1", ledger, docs)
    facts = process_metrics(store, "p-1")
    assert facts["rows_mm_bil"] == store.read("mm_bil").count()


def test_process_stream_restart_matches_batch(spark, tables_small):
    from formgrid.streaming.jobs import start_process_stream, stream_status
    _, ledger, docs = seeds(spark, tables_small)
    landing = tempfile.mkdtemp(prefix="run-ledger-")
    rows = ledger.orderBy("file_id").collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], ledger.schema).coalesce(1).write.parquet(f"{landing}/part0")
    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    progress = tempfile.mkdtemp(prefix="run-progress-")
    start_process_stream(spark, f"{landing}/part*", store, ledger, docs, progress).awaitTermination()
    spark.createDataFrame(rows[half:], ledger.schema).coalesce(1).write.parquet(f"{landing}/part1")
    start_process_stream(spark, f"{landing}/part*", store, ledger, docs, progress).awaitTermination()
    streamed = sorted(tuple(r) for r in stream_status(store).collect())
    reference = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    batch = sorted(tuple(r) for r in run_process(spark, reference, "p-1", ledger, docs).collect())
    assert streamed == batch
    assert len({r[0] for r in streamed}) == len(streamed)


def test_archive_finishes_after_a_crash_past_the_commit(spark, store, tables_small, monkeypatch):
    raw, ledger, docs = seeds(spark, tables_small)
    archive = tempfile.mkdtemp(prefix="run-archive-")
    stop(monkeypatch, pipeline, "archive_batch")
    with pytest.raises(Stopped):
        run_ingest(spark, raw, store, "i-1", ledger, docs, archive_root=archive)
    monkeypatch.undo()
    assert store.read("archive_log").count() == 0
    outcomes = run_ingest(spark, raw, store, "i-1", ledger, docs, archive_root=archive)
    moved = outcomes.where(F.col("outcome").isin("ingested", "duplicate")).count()
    log = store.read("archive_log").collect()
    assert len(log) == moved and all(r.verified for r in log)
    run_ingest(spark, raw, store, "i-1", ledger, docs, archive_root=archive)
    assert store.read("archive_log").count() == moved
