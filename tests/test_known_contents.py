"""Contents are decoded once, however often and in however many batches they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formgrid.plans import ingest, pipeline
from formgrid.session import new_run_dir
from formgrid.sinks.store import Store
from tests.test_odd_files import LEDGER, STAGED
from tests.workbooks import build_workbook

START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
BOOK = build_workbook({"MM_Bil": {(11, 3): 1}, "Broken": {(2, 1): ("iso", "soon")}})
TABLE, BLANK = b"a,b\n1,2\n", build_workbook({"S": {(1, 1): "title"}})


def events(spark, files):
    rows = [(key, "x", START + dt.timedelta(minutes=minute), len(content), content)
            for minute, key, content in files]
    return spark.createDataFrame(rows, "object_key string, uploaded_by string, uploaded_at timestamp, "
                                       "size_bytes long, content binary")


def test_contents_are_decoded_once(spark, monkeypatch):
    store = Store(spark, new_run_dir(spark, "contents"))
    ledger, documents = spark.createDataFrame([], LEDGER), spark.createDataFrame([], STAGED)
    decoded = []
    decode = ingest.decode_workbooks
    monkeypatch.setattr(ingest, "decode_workbooks",
                        lambda books, *rest: decoded.append(books.count()) or decode(books, *rest))

    def run(batch, *files):
        found = pipeline.run_ingest(spark, events(spark, files), store, batch, ledger, documents)
        return {r.object_key: (r.outcome, r.reason) for r in found.collect()}

    assert run("1", (1, "a.xlsx", BOOK), (2, "b.xlsx", BOOK), (3, "c.csv", TABLE), (4, "d.xlsx", BLANK),
               (5, "e.txt", TABLE), (6, "f.csv", b"")) == {
        "a.xlsx": ("ingested", None), "b.xlsx": ("duplicate", None), "c.csv": ("ingested", None),
        "d.xlsx": ("rejected", "no data"), "e.txt": ("rejected", "unsupported"), "f.csv": ("rejected", "empty")}
    assert run("2", (7, "g.xlsx", BOOK), (8, "h.xlsx", BLANK), (9, "i.csv", TABLE)) == {
        "g.xlsx": ("duplicate", None), "h.xlsx": ("rejected", "no data"), "i.csv": ("duplicate", None)}
    assert decoded == [2, 0]

    sheets = {(r.object_key, r.sheet_name): r.status for r in store.read("sheet_report").collect()}
    assert sheets == {(key, name): status for key in ("a.xlsx", "b.xlsx", "g.xlsx")
                      for name, status in (("MM_Bil", "read"), ("Broken", "damaged"))} | {
        ("d.xlsx", "S"): "empty", ("h.xlsx", "S"): "empty"}
    damaged = store.read("rejects").where(F.col("sheet_name").isNotNull())
    assert {(r.path, r.reason, r.sheet_name) for r in damaged.collect()} == {
        (key, "damaged sheet", "Broken") for key in ("a.xlsx", "b.xlsx", "g.xlsx")}

    # A content whose file failed is staged anew, so it is decoded again.
    book = store.read("ledger").where("object_key = 'a.xlsx'").first().file_id
    failed = spark.createDataFrame([(book, "Failed", 1 << 60)], "file_id long, file_events string, seq long")
    store.write("events", failed, "3")
    store.commit("3", "process")
    assert run("4", (10, "j.xlsx", BOOK)) == {"j.xlsx": ("ingested", None)}
    assert decoded == [2, 0, 1]
    assert store.read("staged").where("sheet_name = 'MM_Bil'").count() == 2
