"""A landing folder read as bytes, ingested and archived (files made up for the test)."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from formgrid.plans import ingest as I
from formgrid.sinks.archive import archive_uploads
from formgrid.sources.bucket import scan_folder
from tests.workbooks import build_workbook


def test_landing_folder_ingest_and_archive(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    book = build_workbook({"MM_Bil": {(1, 1): "title", (11, 3): 5}})
    files = {
        "2024/01/a b,ü/NB1_Gas_2024_01.xlsx": book,
        "2024/02/copy/NB1_Gas_2024_01.xlsx": book,
        "2024/02/x/list.csv": b"a,b\n1,2\n",
        "2024/03/x/readme.txt": b"hello",
    }
    for rel, content in files.items():
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)
    raw = scan_folder(spark, landing)
    keys = sorted(r.object_key for r in raw.collect())
    assert keys == sorted(files)
    uploads = I.prepared_uploads(raw)
    ledger = spark.createDataFrame([], "file_id long, file_name string, hash string, file_events string, energy string")
    judged = I.outcomes(I.upload_status(uploads, I.decoded_workbooks(uploads), I.decoded_csvs(uploads)), ledger)
    outcome = {r.object_key: r.outcome for r in judged.collect()}
    assert sorted(outcome.values()) == ["duplicate", "ingested", "ingested", "rejected"]
    archive = tempfile.mkdtemp(prefix="run-archive-")
    log = archive_uploads(raw, I.archive_plan(judged), archive).collect()
    assert len(log) == 3 and all(r.verified for r in log)
    digest = hashlib.sha256(book).hexdigest()
    assert os.path.exists(os.path.join(archive, digest, "NB1_Gas_2024_01.xlsx"))
    assert all(os.path.exists(os.path.join(landing, rel)) for rel in files)
    again = archive_uploads(raw, I.archive_plan(judged), archive).where(F.col("verified")).count()
    assert again == 3


def test_landing_folder_stream_restart(spark):
    from formgrid.sinks.store import Store
    from formgrid.streaming.jobs import start_ingest_stream, stream_outcomes
    landing = tempfile.mkdtemp(prefix="run-landing-")
    book = build_workbook({"MM_Bil": {(1, 1): "title", (11, 3): 5}})

    def land(rel, content):
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)

    ledger = spark.createDataFrame([], "file_id long, file_name string, hash string, file_events string, energy string")
    docs = spark.createDataFrame(
        [], "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string")
    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    progress = tempfile.mkdtemp(prefix="run-progress-")
    land("a/NB1_Gas_2024_01.xlsx", book)
    land("a/notes.txt", b"hello")
    start_ingest_stream(spark, landing, store, ledger, docs, progress, landing_folder=True).awaitTermination()
    land("b/NB1_Gas_2024_01 Kopie.xlsx", book)
    land("b/list.csv", b"a,b\n1,2\n")
    start_ingest_stream(spark, landing, store, ledger, docs, progress, landing_folder=True).awaitTermination()
    got = {r.object_key: r.outcome for r in stream_outcomes(store).collect()}
    assert got == {"a/NB1_Gas_2024_01.xlsx": "ingested", "a/notes.txt": "rejected",
                   "b/NB1_Gas_2024_01 Kopie.xlsx": "duplicate", "b/list.csv": "ingested"}
